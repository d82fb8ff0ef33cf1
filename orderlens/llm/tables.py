"""Reading text tables and taking bounded training samples from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import new_run_dir

_SLOTS = 1_000_003


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the ids that models never learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows of ``df``, chosen by a hash of ``key``; all rows if there are fewer.

    The same rows are chosen on every evaluation, so a lost task can be repeated.
    """
    rows = df.select(key).count()
    if rows <= limit:
        return df
    chosen = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(_SLOTS))
    return df.where(chosen < F.lit(int(_SLOTS * limit / rows)))


def sample_of_each(df: DataFrame, key: str, group: str, limit: int, least: int = 50) -> tuple[DataFrame, dict[str, float]]:
    """About ``limit`` rows of ``df`` by a hash of ``key``, but of each ``group`` about ``least`` or all it has.

    Also returns the share of rows taken from each group. Rows without a group are left out.
    """
    df = df.where(F.col(group).isNotNull())
    counts = {r[group]: r["count"] for r in df.groupBy(group).count().collect()}
    rows = sum(counts.values())
    if rows <= limit:
        return df, dict.fromkeys(counts, 1.0)
    # A group of up to twice ``least`` rows is taken whole, so that chance cannot leave it out.
    rates = {g: 1.0 if n <= 2 * least else max(limit / rows, least / n) for g, n in counts.items()}
    rate = F.element_at(F.create_map(*(F.lit(x) for pair in rates.items() for x in pair)), F.col(group))
    chosen = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(_SLOTS))
    return df.where(chosen < rate * _SLOTS), rates


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in a new folder under the shared root, and read back.

    Later steps start from the files, so a lost executor costs no more than the
    step at hand. The folder is left to the cluster's retention of that root.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
