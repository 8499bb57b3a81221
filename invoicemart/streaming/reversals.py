"""Cancelled lines matched to the sale they take back, while both are still arriving."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicemart.operators.arrivals import clean_arrivals, first_deliveries
from invoicemart.operators.insights import units_keys
from invoicemart.plans import storage
from invoicemart.schemas import ARRIVAL_SCHEMA
from invoicemart.sources.files import write_table

PRODUCT = ["customer_id", "stock_code"]
LINE = "invoice_id string, customer_id string, stock_code string, invoice_at timestamp_ntz, quantity bigint"
MATCHABLE = "customer_id is not null and stock_code is not null and invoice_at is not null"
DELIVERIES = "batch_id bigint, received_at timestamp, sale_batch_id bigint, sale_received_at timestamp"
OF_SALE = ["sale_batch_id", "sale_received_at"]
MATCH = f"{LINE}, sold_on date, {DELIVERIES}"
# Open sales are many and wait for weeks: they are kept on disk, not in the executors' heap.
ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Each partition has several stores; none of them may reserve disk that it does not fill.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sales_by_key(lines: DataFrame) -> DataFrame:
    """Days on which each customer bought a SKU, once for each key that cancellations can ask for.

    However often a customer buys a product, a cancelled line then meets a few rows a day,
    not every sale. Works on stored lines and on arriving ones, which also keep their delivery.
    """
    delivery = {f"sale_{name}": F.col(name) for name in ("batch_id", "received_at") if name in lines.columns}
    sold = lines.filter(~F.col("is_cancelled") & (F.col("quantity") > 0)).select(
        *[F.col(name).alias(f"sale_{name}") for name in PRODUCT],
        F.explode(units_keys(F.col("quantity"), 1)).alias("sale_key"),
        F.col("invoice_at").cast("date").alias("sold_on"),
        *[column.alias(name) for name, column in delivery.items()],
    )
    return sold.dropDuplicates()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block keep their state in RocksDB."""
    before = {name: spark.conf.get(name, None) for name in ON_DISK}
    try:
        for name, value in ON_DISK.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class CancellationMatchStream:
    """Joins the stream of cancelled lines with the stream of sales and stores the matches.

    A cancelled line matches a day, not after its own and at most ``sale_days`` before it, on
    which the same customer bought at least as many units of the SKU in one line. The sale may
    be received up to ``sale_days`` before the cancellation or ``wait_days`` after it. Both
    streams have a watermark on the time of receipt, so that state older than that is dropped;
    rows may come up to ``disorder_days`` out of order. Sales among ``known_lines`` (cleaned
    lines stored before the first delivery) count as well; a table of them is made once.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str,
        known_lines: DataFrame,
        sale_days: int = 90,
        wait_days: int = 7,
        disorder_days: int = 7,
        max_files_per_trigger: int = 16,
    ):
        self.spark = spark
        self.source = source
        self.state_dir = state_dir
        self.known_lines = known_lines
        self.sale_days = sale_days
        self.wait_days = wait_days
        self.disorder_days = disorder_days
        self.max_files_per_trigger = max_files_per_trigger

    @property
    def known_sales_path(self) -> str:
        return f"{self.state_dir}/known_sales"

    def _arriving_lines(self) -> DataFrame:
        """Cleaned lines of known customers as they arrive, with their watermark."""
        arriving = (
            self.spark.readStream.schema(ARRIVAL_SCHEMA)
            .option("maxFilesPerTrigger", self.max_files_per_trigger)
            .parquet(self.source)
        )
        # Watermarks need a timestamp with time zone; the session's zone is UTC.
        lines = clean_arrivals(arriving).filter(MATCHABLE).withColumn("received_at", F.col("received_at").cast("timestamp"))
        return lines.withWatermark("received_at", f"{self.disorder_days} days")

    def matches(self) -> DataFrame:
        """The stream of matches, several for a line if it could take back several days' sales."""
        lines = self._arriving_lines()
        cancelled = lines.filter(F.col("is_cancelled") & (F.col("quantity") < 0)).select(
            "invoice_id", *PRODUCT, "invoice_at", "quantity", "batch_id", "received_at",
            F.explode(units_keys(-F.col("quantity"), 0)).alias("key"),
        )
        sold_in_time = [
            *[F.col(name) == F.col(f"sale_{name}") for name in (*PRODUCT, "key")],
            F.datediff("invoice_at", "sold_on").between(0, self.sale_days),
        ]
        received_in_time = [
            F.col("sale_received_at") >= F.col("received_at") - F.make_dt_interval(F.lit(self.sale_days)),
            F.col("sale_received_at") <= F.col("received_at") + F.make_dt_interval(F.lit(self.wait_days)),
        ]
        columns = [field.split()[0] for field in MATCH.split(", ")]
        arriving = cancelled.join(sales_by_key(lines), [*sold_in_time, *received_in_time])
        known = cancelled.join(self.spark.read.parquet(self.known_sales_path), sold_in_time)
        return arriving.select(*columns).unionByName(known.select(*columns[: -len(OF_SALE)]), allowMissingColumns=True)

    def run(self, available_now: bool = True):
        """Match all lines that have arrived, then stop (or go on if not ``available_now``)."""
        if not storage.is_complete(self.spark, self.known_sales_path):
            write_table(sales_by_key(self.known_lines.filter(MATCHABLE)), self.known_sales_path)
        with state_on_disk(self.spark):
            writer = (
                self.matches()
                .writeStream.format("parquet")
                .option("path", f"{self.state_dir}/matches")
                .option("checkpointLocation", f"{self.state_dir}/checkpoint")
            )
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
            query = writer.start()
            if available_now:
                query.awaitTermination()
        return query

    def result(self) -> DataFrame:
        """Each cancelled line matched so far, once, with the latest day of sale found for it.

        Only lines of each batch's earliest delivery count, on both sides. Equal lines are
        one row. ``matched_at`` is when both the cancellation and a sale of that day had arrived.
        """
        path = f"{self.state_dir}/matches"
        found = self.spark.createDataFrame([], MATCH)
        if storage.exists(self.spark, path):
            found = self.spark.read.schema(MATCH).parquet(path)
        arrived = self.spark.read.schema(ARRIVAL_SCHEMA).parquet(self.source)
        first = first_deliveries(arrived).withColumn("received_at", F.col("received_at").cast("timestamp"))
        found = found.join(first, first.columns, "left_semi")
        arrived_sales = found.join(first.toDF(*OF_SALE), OF_SALE, "left_semi")
        found = found.filter("sale_batch_id is null").unionByName(arrived_sales)
        matched_at = F.greatest("received_at", "sale_received_at")
        line = [field.split()[0] for field in LINE.split(", ")]
        latest = F.max(F.struct("sold_on", (-F.unix_micros(matched_at)).alias("sooner"))).alias("latest")
        return found.groupBy(*line).agg(latest).select(
            *line,
            F.col("latest.sold_on").alias("sold_on"),
            F.timestamp_micros(-F.col("latest.sooner")).cast("timestamp_ntz").alias("matched_at"),
        )
