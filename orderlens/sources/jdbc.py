"""Publishing tables to a relational database over JDBC.

Connection settings (URL, user, password, driver) always come from the caller;
nothing here stores or prints them. Each table is dropped and recreated
(``overwrite`` without truncate), written by the executors in parallel
batches, and its row count is read back from the database.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

EXPORT_SCHEMA = "table_name string, rows_written bigint, rows_in_database bigint"


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    connection: Mapping[str, str],
    batch_size: int = 10_000,
) -> int:
    """Replace ``table`` with ``df``; returns the rows written.

    Column types, full-length text included, are those of Spark's dialect for the database.
    """
    options = {
        **connection,
        "url": url,
        "dbtable": table,
        "truncate": "false",
        "batchsize": str(batch_size),
    }
    observation = Observation()
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(
        "jdbc"
    ).options(**options).save()
    return int(observation.get["rows"])


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    connection: Mapping[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table, split into ``num_partitions`` range queries on a numeric key.

    Without a partition column the table is read by a single query.
    """
    reader = spark.read.format("jdbc").options(**connection, url=url, dbtable=table)
    if partition_column is not None:
        reader = reader.options(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions or 1),
        )
    return reader.load()


def count_table(spark: SparkSession, url: str, table: str, connection: Mapping[str, str]) -> int:
    """Rows in a database table, counted by the database."""
    counted = (
        spark.read.format("jdbc")
        .options(**connection, url=url, query=f"SELECT COUNT(*) AS n FROM {table}")
        .load()
    )
    return int(counted.first()[0])


def export_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    url: str,
    connection: Mapping[str, str],
) -> DataFrame:
    """Write each table and confirm its count; a mismatch raises."""
    rows = []
    for name, df in tables.items():
        written = write_table(df, url, name, connection)
        stored = count_table(spark, url, name, connection)
        if stored != written:
            raise RuntimeError(f"{name}: wrote {written} rows but the database holds {stored}")
        rows.append((name, written, stored))
    return spark.createDataFrame(rows, EXPORT_SCHEMA)
