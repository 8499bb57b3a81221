"""Arriving invoices, announced once each as soon as no more of their lines have come for a while."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invoicemart.functions.money import revenue
from invoicemart.plans import storage
from invoicemart.plans.incremental import STAGED_ARRIVAL_SCHEMA
from invoicemart.schemas import MONEY
from invoicemart.sources.files import write_table
from invoicemart.streaming.arrivals import EPOCH, ArrivalStream

TOTALS = "invoice_id string, line_count bigint, revenue_net decimal(38,9), first_received_at timestamp_ntz, last_received_at timestamp_ntz"
SETTLED = TOTALS.replace("line_count", "part bigint, line_count")
CLOCK = "received_at timestamp_ntz"


def arrived_parts(rows: DataFrame, quiet_hours: int) -> DataFrame:
    """Join totals of an invoice's lines into parts that lie ``quiet_hours`` or more apart.

    ``rows`` hold totals (see TOTALS), of lines that came together or of parts known
    before. Returns the same columns and step: 1, 2, ... in order of time within the invoice.
    """
    by_time = Window.partitionBy("invoice_id").orderBy("first_received_at", "last_received_at")
    before = F.max("last_received_at").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = before.isNull() | (F.col("first_received_at") >= before + F.make_dt_interval(hours=F.lit(quiet_hours)))
    marked = rows.withColumn("begins", begins.cast("bigint"))
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.withColumn("step", F.sum("begins").over(so_far)).groupBy("invoice_id", "step").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("revenue_net").cast(MONEY).alias("revenue_net"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    )


class SettledInvoiceStream(ArrivalStream):
    """Reads arrivals in order of receipt and stores each settled part of an invoice once.

    Lines of an invoice belong together until ``quiet_hours`` pass without any. Such a part
    is settled when a row received that much later, of any batch, has been seen. Only parts
    still open are carried from one micro-batch to the next. A micro-batch writes its open
    parts, settled parts and clock under its epoch and reads those of earlier epochs, so a
    repeated one writes the same again.
    """

    def __init__(self, spark: SparkSession, source: str, state_dir: str, quiet_hours: int = 72, max_files_per_trigger: int = 16):
        super().__init__(spark, source, state_dir, [], max_files_per_trigger)
        self.quiet_hours = quiet_hours

    def _earlier(self, spark: SparkSession, table: str, schema: str, epoch_id: int, all_epochs: bool = False) -> DataFrame:
        """What the micro-batch before stored, or all before it."""
        path = f"{self.state_dir}/{table}"
        if epoch_id == 0:
            return spark.createDataFrame([], schema)
        stored = spark.read.schema(f"{schema}, {EPOCH} bigint").parquet(path)
        wanted = F.col(EPOCH) < epoch_id if all_epochs else F.col(EPOCH) == epoch_id - 1
        return stored.filter(wanted).drop(EPOCH)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        super().process(batch, epoch_id)
        spark = batch.sparkSession

        def keep(table: str, rows: DataFrame) -> None:
            write_table(rows, f"{self.state_dir}/{table}/{EPOCH}={epoch_id}")

        times = self._earlier(spark, "clock", CLOCK, epoch_id).unionByName(batch.select("received_at"))
        keep("clock", times.agg(F.max("received_at").alias("received_at")))
        now = self._earlier(spark, "clock", CLOCK, epoch_id + 1).first()[0]

        accepted = storage.read_stored(spark, f"{self.accepted_path}/{EPOCH}={epoch_id}", STAGED_ARRIVAL_SCHEMA)
        arrived = accepted.filter(F.col("invoice_id").isNotNull()).groupBy("invoice_id", "received_at").agg(
            F.count("*").alias("line_count"),
            F.coalesce(F.sum(revenue(F.col("quantity"), F.col("unit_price"))), F.lit(0)).cast(MONEY).alias("revenue_net"),
        )
        arrived = arrived.withColumn("first_received_at", F.col("received_at")).withColumnRenamed("received_at", "last_received_at")
        parts = arrived_parts(self._earlier(spark, "open", TOTALS, epoch_id).unionByName(arrived), self.quiet_hours)
        quiet_until = F.col("last_received_at") + F.make_dt_interval(hours=F.lit(self.quiet_hours))
        is_settled = quiet_until <= F.lit(str(now)).cast("timestamp_ntz")
        earlier = self._earlier(spark, "settled", SETTLED, epoch_id, all_epochs=True).groupBy("invoice_id").agg(F.max("part").alias("parts"))
        settled = parts.filter(is_settled).join(earlier, "invoice_id", "left")
        settled = settled.withColumn("part", F.coalesce("parts", F.lit(0)) + F.col("step"))
        keep("settled", settled.select(*spark.createDataFrame([], SETTLED).columns))
        keep("open", parts.filter(~is_settled).drop("step"))

    def result(self) -> DataFrame:
        """All parts settled so far."""
        path = f"{self.state_dir}/settled"
        if not storage.exists(self.spark, path):
            return self.spark.createDataFrame([], SETTLED)
        return self.spark.read.schema(f"{SETTLED}, {EPOCH} bigint").parquet(path).drop(EPOCH)
