"""Scans of the raw shop extracts with their declared schemas.

Each table is stored as ``<source_dir>/<table>.parquet`` (a file or a folder of
part files). Reads never infer types: the schema of every file is checked against
the declared one first, so a drifted extract fails loudly instead of silently
turning a column to null.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.schemas import SOURCE_TABLES


class SchemaMismatchError(ValueError):
    """A stored table does not have the columns and types it is declared with."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def schema_differences(found: StructType, declared: StructType) -> list[str]:
    """Column-level differences between a file schema and a declared one.

    Nullability is not compared: Parquet writers mark most columns nullable.
    """
    problems = []
    found_types = {f.name: f.dataType for f in found.fields}
    declared_names = {f.name for f in declared.fields}
    for field in declared.fields:
        if field.name not in found_types:
            problems.append(f"missing column {field.name}")
        elif found_types[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    for name in found_types:
        if name not in declared_names:
            problems.append(f"undeclared column {name}")
    return problems


def _stored_columns(uri: str) -> list[str]:
    """Column names in the footer of one Parquet file."""
    import pyarrow.parquet as pq
    from pyarrow.fs import FileSystem

    system, path = FileSystem.from_uri(uri)
    with system.open_input_file(path) as file:
        return pq.read_schema(file).names


def files_lacking_columns(spark: SparkSession, files: Sequence[str], columns: Sequence[str]) -> list[tuple[str, str]]:
    """(column, a file without it) for each of ``columns`` that some of the Parquet ``files`` lack.

    Tasks read the footers and nothing else. Where files lie in a store that only
    Spark can open, it is asked for the schema of each instead.
    """

    def lacking(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(c, uri) for uri in batch["uri"] for c in set(columns) - set(_stored_columns(uri))]
            yield pd.DataFrame(found, columns=["column", "uri"])

    try:
        _stored_columns(files[0])
    except (OSError, ValueError, NotImplementedError):
        with ThreadPoolExecutor(16) as pool:
            schemas = pool.map(lambda uri: spark.read.parquet(uri).columns, files)
        return sorted({c: uri for uri, names in zip(files, schemas) for c in set(columns) - set(names)}.items())
    tasks = min(len(files), 10 * spark.sparkContext.defaultParallelism)
    listed = spark.createDataFrame([(uri,) for uri in files], "uri string").repartition(tasks)
    found = listed.mapInPandas(lacking, "column string, uri string").groupBy("column").agg({"uri": "min"})
    return sorted(map(tuple, found.collect()))


def table_differences(spark: SparkSession, path: str, declared: StructType) -> list[str]:
    """Differences between the schema of any file of the table at ``path`` and the declared one."""
    table = spark.read.parquet(path)
    files = table.inputFiles()
    problems = schema_differences(table.schema, declared)
    if problems or len(files) < 2:
        return problems
    try:  # finds other types and columns that were not declared, but takes missing ones for null
        problems = schema_differences(spark.read.option("mergeSchema", True).parquet(path).schema, declared)
    except Py4JJavaError as error:
        return [f"files differ: {error.java_exception.getMessage()}"]
    lacking = files_lacking_columns(spark, files, declared.fieldNames())
    return problems + [f"missing column {column} in {uri}" for column, uri in lacking]


# (application id, path, declared schema) already checked in this process.
_VERIFIED: set[tuple[str, str, str]] = set()


def read_table(
    spark: SparkSession, path: str, schema: StructType, name: str | None = None
) -> DataFrame:
    """Read a Parquet table with ``schema``, failing if any of its files differs from it.

    Files are checked once per table and application; one replaced by an
    incompatible one later still fails when columns of another type are read.
    """
    key = (spark.sparkContext.applicationId, path, schema.json())
    if key not in _VERIFIED:
        problems = table_differences(spark, path, schema)
        if problems:
            raise SchemaMismatchError(f"{name or path}: " + "; ".join(problems))
        _VERIFIED.add(key)
    return spark.read.schema(schema).parquet(path)


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw extract table by name from ``source_dir``."""
    return read_table(spark, table_path(source_dir, name), SOURCE_TABLES[name], name)


class ShopTables:
    """The raw extracts of one shop, read lazily on first use."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    @cached_property
    def customers(self) -> DataFrame:
        return read_source(self.spark, self.source_dir, "shop_customers")

    @cached_property
    def products(self) -> DataFrame:
        return read_source(self.spark, self.source_dir, "shop_products")

    @cached_property
    def orders(self) -> DataFrame:
        return read_source(self.spark, self.source_dir, "shop_orders")

    @cached_property
    def order_items(self) -> DataFrame:
        return read_source(self.spark, self.source_dir, "shop_order_items")

    @cached_property
    def status_feed(self) -> DataFrame:
        return read_source(self.spark, self.source_dir, "order_status_feed")

    @cached_property
    def order_archive(self) -> DataFrame:
        return read_source(self.spark, self.source_dir, "shop_order_archive")

    def path(self, name: str) -> str:
        return table_path(self.source_dir, name)
