"""Exact, distributed 1-based ranks.

``row_number()`` over a window without ``partitionBy`` moves every row into a
single task. Here rows are range-partitioned on the sort key instead, each
range is sorted in its own task, and the position inside a range comes from
``monotonically_increasing_id`` (range index in the high bits, position in the
low 33 bits). The few per-range row counts are prefix-summed into offsets and
joined back. The range assignment is materialised with ``checkpoint()`` so the
sampled range bounds cannot change between the two uses of the data.

Ties must be broken by the caller: the sort key has to be unique within a group
(for customers: the measure, then ``customer_id``), which also lets a hot value
held by a third of all rows spread over many ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import and_, itemgetter

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from orderlens.functions.rfm import first_rank
from orderlens.session import ensure_checkpoint_dir

FEW_ROWS = 10_000  # of which the keys are collected to find one of them
KEY_RANGES = 1_000

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def exact_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    *,
    group_by: Sequence[str] = (),
    rank_col: str = "rank",
    count_col: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row within its group.

    ``order_by`` must be a unique key within each group (add an id as the
    last column); ``group_by`` columns must not be null. ``count_col``, if given,
    receives the number of rows of the group. Without ``ranges`` the session's
    shuffle partitioning applies and adaptive execution may merge adjacent
    small ranges, which keeps them in order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [*(F.col(g) for g in group_by), *(F.col(c) if isinstance(c, str) else c for c in order_by)]
    by_range = df.repartitionByRange(ranges, *keys) if ranges else df.repartitionByRange(*keys)
    ranged = (
        by_range
        .sortWithinPartitions(*keys)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_range", F.shiftright("_pos", _LOCAL_BITS))
        .withColumn("_local", F.col("_pos").bitwiseAND(F.lit(_LOCAL_MASK)))
    )
    spans = ranged.groupBy("_range", *group_by).agg(
        F.count(F.lit(1)).alias("_span_rows"), F.min("_local").alias("_span_first")
    )
    by_group = Window.partitionBy(*group_by)
    spans = spans.withColumn(
        "_before",
        F.coalesce(
            F.sum("_span_rows").over(
                by_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    if count_col:
        spans = spans.withColumn(count_col, F.sum("_span_rows").over(by_group).cast("long"))
    if not group_by:
        # One row per range: bounded by ``ranges``, safe to broadcast.
        spans = F.broadcast(spans)
    ranked = ranged.join(spans, on=["_range", *group_by], how="inner")
    ranked = ranked.withColumn(
        rank_col, (F.col("_before") + F.col("_local") - F.col("_span_first") + 1).cast("long")
    )
    return ranked.drop("_pos", "_range", "_local", "_span_rows", "_span_first", "_before")


def running_sum(df: DataFrame, order_by: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one. ``order_by`` must be a unique key.

    Rows are dealt out in ranges, as for :func:`exact_rank`, and each range adds the sum of those before it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        .withColumn("_pos", F.monotonically_increasing_id()).checkpoint().withColumn("_range", F.shiftright("_pos", _LOCAL_BITS))
    )
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    sums = ranged.groupBy("_range").agg(F.sum(value).alias("_sum")).select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_range").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(F.broadcast(sums), "_range")
    return summed.withColumn(name, F.col("_before") + F.col("_inside")).drop("_pos", "_range", "_inside", "_before")


@dataclass
class _Cut:
    """The row at which a quartile begins: the ``place``-th by key of those with ``value`` and a key from low to high."""

    group: tuple
    value: object
    place: int
    rows: int
    low: int
    high: int


def _quartile_cuts(counts: Sequence[Row], groups: int) -> list[_Cut]:
    """Where the second to fourth quartile of each group begin, from (group, value, rows, least key, greatest key)."""
    cuts = []
    for group, values in groupby(sorted(map(tuple, counts)), key=lambda r: r[:groups]):
        values = list(values)
        n, before = sum(r[groups + 1] for r in values), 0
        starts = [first_rank(quartile, n) for quartile in (2, 3, 4)] if n > 1 else []
        for *_, value, rows, low, high in values:
            cuts += [_Cut(group, value, start - before, rows, low, high) for start in starts if before < start <= before + rows]
            before += rows
    return cuts


def _among(df: DataFrame, cuts: Sequence[_Cut], span: Sequence[str], key: str) -> DataFrame:
    """(cut, low, key) of the rows that each cut may be; the few cuts are sent to every task."""
    kinds = [df.schema[c].dataType.simpleString() for c in span]
    wanted = df.sparkSession.createDataFrame(
        [(i, *c.group, c.value, c.low, c.high) for i, c in enumerate(cuts)],
        ", ".join(["_cut int", *(f"{c} {kind}" for c, kind in zip(span, kinds)), "_low bigint", "_high bigint"]),
    )
    joined = df.select(*span, key).join(F.broadcast(wanted), list(span))
    return joined.where(F.col(key).between(F.col("_low"), F.col("_high"))).select("_cut", "_low", "_high", key)


def rank_quartiles(df: DataFrame, value: str, key: str, group_by: Sequence[str] = (), name: str = "quartile") -> DataFrame:
    """Add ``name``: the quartile (see ``quartile_bucket``) of each row's rank by (``value``, ``key``) in its group.

    Nothing is sorted: three rows of each group tell where its quartiles begin. ``value``
    has few different values, such as a number of days, so their counts say which value a
    quartile begins at. Where in it, is found by counting rows per range of ``key`` (an
    integer, unique in its group) in ever narrower ranges. Neither is null.
    """
    ensure_checkpoint_dir(df.sparkSession)
    span = [*group_by, value]
    stored = df.checkpoint()
    counts = stored.groupBy(*span).agg(F.count(F.lit(1)), F.min(key), F.max(key)).collect()
    cuts = _quartile_cuts(counts, len(group_by))
    while wide := [c for c in cuts if c.rows > FEW_ROWS and c.low < c.high]:
        width = F.ceil((F.col("_high") - F.col("_low") + 1) / KEY_RANGES)
        part = F.floor((F.col(key) - F.col("_low")) / width)
        parts = _among(stored, wide, span, key).groupBy("_cut", part.alias("_part")).agg(F.count(F.lit(1)), F.min(key), F.max(key))
        for number, ranges in groupby(sorted(map(tuple, parts.collect())), key=itemgetter(0)):
            for _, _, rows, low, high in ranges:
                if wide[number].place <= rows:
                    wide[number].rows, wide[number].low, wide[number].high = rows, low, high
                    break
                wide[number].place -= rows
    open_cuts = [c for c in cuts if c.low < c.high and c.place > 1]
    keys: list[list[int]] = [[] for _ in open_cuts]
    for row in _among(stored, open_cuts, span, key).collect() if open_cuts else ():
        keys[row["_cut"]].append(row[key])
    for cut, found in zip(open_cuts, keys):
        cut.low = sorted(found)[cut.place - 1]
    begun: dict[tuple, Column] = {}
    for cut in cuts:
        after = (F.col(value) > F.lit(cut.value)) | ((F.col(value) == F.lit(cut.value)) & (F.col(key) >= cut.low))
        begun[cut.group] = begun.get(cut.group, F.lit(1)) + after.cast("int")
    quartile = F.lit(1)  # also that of a single row
    for group, number in begun.items():
        inside = reduce(and_, (F.col(c) == F.lit(g) for c, g in zip(group_by, group)), F.lit(True))
        quartile = F.when(inside, number).otherwise(quartile)
    return stored.withColumn(name, quartile)
