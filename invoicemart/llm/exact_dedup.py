"""Exact deduplication as a stream with keyed state on disk.

Every text is reduced to a digest. A stream over the digests keeps, per digest and for
ever, the identifier of the row that stays, the file it came from, and how many rows had
it. The state lives in RocksDB and is backed up to the shared folder, so later deliveries
can be compared with everything seen before, and a lost executor loses nothing. Equal
digests only suggest equal texts: the full bytes are compared before a row is dropped. For
that, state that outlasts a call also holds each delivery's distinct texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicemart.llm.storage import read_table, rows_with_keys, shared_dir, stage

# State on disk; without space set aside in advance, which for many small states is most of it,
# and with one bound for the memory of all states in an executor.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _content(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Identifier, text (NULL as empty), digest and the file that holds the text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", text.alias("text"), digest(text).alias("digest"), F.input_file_name().alias("file"))


def update_registry(spark: SparkSession, state_dir: str) -> DataFrame:
    """Take the deliveries under ``state_dir/digests`` not seen yet into the keyed state.

    Returns the groups so far: digest, keep (identifier and file of the row that stays)
    and group_size. Calling it again with nothing new changes nothing.
    """

    def save(groups: DataFrame, batch: int) -> None:
        groups.write.mode("overwrite").parquet(f"{state_dir}/groups/batch={batch}")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (
            spark.readStream.schema("doc_id bigint, digest string, file string")
            .parquet(f"{state_dir}/digests/*")
            .groupBy("digest")
            .agg(F.max(F.struct("doc_id", "file")).alias("keep"), F.count("*").alias("group_size"))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{state_dir}/state")
            .trigger(availableNow=True)
            .foreachBatch(save)
            .start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    schema = "digest string, keep struct<doc_id: bigint, file: string>, group_size bigint, batch int"
    changes = spark.read.schema(schema).option("basePath", f"{state_dir}/groups").parquet(f"{state_dir}/groups")
    newest = F.max(F.struct("batch", "keep", "group_size")).alias("newest")
    return changes.groupBy("digest").agg(newest).select("digest", "newest.keep", "newest.group_size")


def _texts_of_all_deliveries(texts: DataFrame, folder: str, delivery: str) -> DataFrame:
    """Store a delivery's distinct texts, and return those of every delivery with one of its digests."""
    texts.write.parquet(f"{folder}/{delivery}")
    stored = texts.sparkSession.read.schema(texts.schema)
    digests = stored.parquet(f"{folder}/{delivery}").select("digest").distinct()
    return (
        stored.parquet(f"{folder}/*")
        .join(digests, "digest", "left_semi")
        .groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )


def exact_duplicates(
    docs: DataFrame, state_dir: str | None = None, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """For each row of ``docs``: which row of its group of equal texts stays.

    Texts are equal when their bytes are; NULL counts as the empty text. The largest
    doc_id stays. Returns doc_id, keep_id, group_size, kept and digest, one row per input
    row; rows that share both id and text are one document delivered several times and
    carry the same answer. Other columns of ``docs`` are ignored. An empty table gives an
    empty result.

    With a ``state_dir`` of an earlier call, ``docs`` are a further delivery: its rows are
    compared with all earlier ones. Without one, a fresh folder under
    ``spark.checkpoint.dir`` is used.
    """
    spark = docs.sparkSession
    lasting = state_dir is not None
    state_dir = state_dir or shared_dir(spark, "exact-dedup")
    content = _content(docs, digest)
    delivery = shared_dir(spark, "delivery").rpartition("/")[2]
    content.drop("text").write.parquet(f"{state_dir}/digests/{delivery}")
    # Stored, so that the join below can split a digest that very many rows share.
    groups = stage(update_registry(spark, state_dir), "groups")
    rows = spark.read.schema("doc_id bigint, digest string").parquet(f"{state_dir}/digests/{delivery}")

    # Copies meet in their own task first, so a text crosses the network once per task.
    texts = content.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    if lasting:
        texts = _texts_of_all_deliveries(texts, f"{state_dir}/texts", delivery)
    clashes = texts.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest")
    answer = rows.join(groups, "digest").select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", "digest")
    if not clashes.isEmpty():
        apart = texts.join(clashes, "digest", "left_semi")
        split = content.join(apart, ["digest", "text"]).select("doc_id", "keep_id", "group_size", "digest")
        answer = answer.join(clashes, "digest", "left_anti").unionByName(split)
    return answer.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were."""
    kept = exact_duplicates(docs).where("kept").groupBy("doc_id", "digest").agg(F.count("*").alias("rows"))
    unique = rows_with_keys(docs, {"doc_id": F.col("doc_id"), "digest": sha256(F.coalesce("text", F.lit("")))}, kept)
    if kept.where("rows > 1").isEmpty():
        return unique
    return unique.dropDuplicates(["doc_id", "text"])


def exact_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in the documents table, one row per document."""
    found = exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumnRenamed("digest", "text_sha256")
