"""Streams of Parquet files, and tables of what they add up to so far.

A streaming aggregate changes some of its keys with every micro-batch. Their
current rows are appended to a plain Parquet table together with the number of the
batch; the newest row of a key is its present state. A batch repeated after a
restart appends the same rows again, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructType

from orderlens.sources.files import exists, is_directory

# Input of one micro-batch: a stopped run repeats no more than this.
BATCH_BYTES = 32 << 30
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH = "_batch"


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None):
    """A streaming read of a Parquet table stored as one file or as a folder of files.

    Files are taken in arrival (modification time) order, ``files_per_batch`` at a
    time or else about ``BATCH_BYTES``.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*map(str, limit))
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent)


def run_available(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process everything that has arrived, then stop.

    State goes to RocksDB, so it may outgrow the executors' memory, unless the
    session names another state store.
    """
    chosen = spark.conf.get(STATE_STORE, None)
    if chosen is None:
        spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        if chosen is None:
            spark.conf.unset(STATE_STORE)
    query.awaitTermination()


def keep_changes(updates: DataFrame, path: str, checkpoint: str) -> None:
    """Append the rows that each micro-batch of ``updates`` changed to the table at ``path``."""
    run_available(
        updates.sparkSession,
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda rows, batch: rows.withColumn(BATCH, F.lit(batch).cast("long")).write.mode("append").parquet(path))
        .option("checkpointLocation", checkpoint),
    )


def changes_schema(schema: StructType) -> StructType:
    """Columns of a table written by :func:`keep_changes` from rows of ``schema``."""
    return StructType([*schema.fields]).add(BATCH, LongType())


def newest(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType, among: DataFrame | None = None) -> DataFrame:
    """The present row of each key of a table written by :func:`keep_changes`, or of the keys in ``among`` alone."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    changes = spark.read.schema(changes_schema(schema)).parquet(path)
    if among is not None:
        changes = changes.join(among, list(keys), "left_semi")
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
