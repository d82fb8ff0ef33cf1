"""Publishing sets of tables so readers never see a half-written set.

A :class:`Publication` writes each table of a set into a folder of its own,
``<root>/versions/<version>-<attempt>/<name>``, that no earlier run used, and
then appends one commit record per table under ``<root>/_commits``. Readers
resolve the newest committed version, so a run that stops part-way leaves the
previous set in place and a rerun simply commits a newer one. Nothing is ever
deleted or overwritten: replacing a table means committing a newer version. A
table may consist of parts, each in a folder of its own; a version that replaces
some of them refers to the old folders of the others.
Row counts come from ``observe`` on the writes themselves, not a second scan.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from orderlens.sources.files import exists

COMMIT_SCHEMA = "version string, table_name string, rows bigint, path string, fmt string"
COUNTS_SCHEMA = "table_name string, rows bigint"


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{time.time_ns():020d}"


def write_counted(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str,
) -> int:
    """Write ``df`` to the new folder ``path`` and return the number of rows written."""
    observation = Observation()
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).options(**options).save(path)
    return int(observation.get["rows"])


class Publication:
    """One version of a set of tables under ``root``, visible once committed."""

    def __init__(self, spark: SparkSession, root: str, version: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = version or new_version()
        self.folder = f"{self.root}/versions/{self.version}-{uuid.uuid4().hex[:8]}"
        self.records: list[tuple[str, str, int, str, str]] = []

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        fmt: str = "parquet",
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> int:
        rows = write_counted(df, self.location(name), fmt, partition_by, **options)
        self.records.append((self.version, name, rows, self.location(name), fmt))
        return rows

    def replace_parts(self, name: str, df: DataFrame, part: str, former: Sequence[Row]) -> None:
        """Write the parts of table ``name`` that ``df`` holds, and take over all others of ``former``.

        ``part`` is a column whose values can stand in folder names; it isn't stored with
        the rows. ``former`` are the records of the version to replace parts of.
        """
        df.write.mode("errorifexists").partitionBy(part).parquet(self.location(name))
        written = {f"{part}={r[part]}": r["count"] for r in self.read(name).groupBy(part).count().collect()}
        kept = [(r["path"], r["rows"]) for r in former if r["path"].rsplit("/", 1)[1] not in written]
        for path, rows in [*kept, *((f"{self.location(name)}/{folder}", rows) for folder, rows in written.items())]:
            self.records.append((self.version, name, rows, path, "parquet"))

    def take_over(self, records: Sequence[Row]) -> None:
        """Make folders that another publication wrote a part of this one."""
        self.records += [(self.version, r["table_name"], r["rows"], r["path"], r["fmt"]) for r in records]

    def read(self, name: str) -> DataFrame:
        """A table written by this publication (for reuse before the commit)."""
        return self.spark.read.parquet(self.location(name))

    def commit(self) -> DataFrame:
        """Make the set visible; returns (table_name, rows)."""
        record = self.spark.createDataFrame(self.records, COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").json(
            f"{self.root}/_commits/{self.version}-{self.folder.rsplit('-', 1)[1]}"
        )
        return self.counts()

    def counts(self) -> DataFrame:
        rows: dict[str, int] = {}
        for _, name, count, _, _ in self.records:
            rows[name] = rows.get(name, 0) + count
        return self.spark.createDataFrame(list(rows.items()), COUNTS_SCHEMA)


def committed(spark: SparkSession, root: str) -> DataFrame | None:
    """All commit records under ``root``, or None before the first commit."""
    if not exists(spark, f"{root}/_commits"):
        return None
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(f"{root}/_commits/*/*.json")
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, root: str) -> str | None:
    records = committed(spark, root)
    if records is None:
        return None
    row = records.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def is_committed(spark: SparkSession, root: str, version: str) -> bool:
    records = committed(spark, root)
    if records is None:
        return False
    return records.where(F.col("version") == version).limit(1).count() > 0


def newest_records(spark: SparkSession, root: str, name: str) -> list[Row]:
    """The records of table ``name`` in its newest committed version; one for each part."""
    records = committed(spark, root)
    rows = records.where(F.col("table_name") == name).collect() if records is not None else []
    last = max((r["version"] for r in rows), default=None)
    return [r for r in rows if r["version"] == last]


def published_paths(spark: SparkSession, root: str, name: str) -> list[tuple[str, str]]:
    """(version, path) of every committed copy of table ``name``, oldest first."""
    records = committed(spark, root)
    if records is None:
        return []
    rows = records.where(F.col("table_name") == name).select("version", "path").collect()
    return sorted((r["version"], r["path"]) for r in rows)


def publish(
    spark: SparkSession, root: str, tables: dict[str, DataFrame], version: str | None = None
) -> DataFrame:
    """Write ``tables`` as one new version and commit it; returns (table_name, rows)."""
    publication = Publication(spark, root, version)
    for name, df in tables.items():
        publication.write(name, df)
    return publication.commit()


def read_published(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """The newest committed copy of ``name`` (or the one of ``version``)."""
    copies = published_paths(spark, root, name)
    if version is not None:
        copies = [c for c in copies if c[0] == version]
    if not copies:
        raise FileNotFoundError(f"no committed {name} under {root}")
    return spark.read.parquet(*[path for v, path in copies if v == copies[-1][0]])


def read_set(spark: SparkSession, root: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """Tables ``names`` from one committed version (the newest), so they agree."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return {name: read_published(spark, root, name, version) for name in names}


def register_views(spark: SparkSession, root: str, names: Sequence[str], prefix: str = "") -> None:
    """Expose the newest committed copies of ``names`` as temporary views for Spark SQL."""
    for name, df in read_set(spark, root, names).items():
        df.createOrReplaceTempView(prefix + name)
