"""Exact ranks equal a plain sort on random inputs with many ties and groups."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.functions.rfm import quartile_bucket
from orderlens.operators import ranking
from orderlens.operators.ranking import exact_rank, rank_quartiles

ROWS = st.lists(
    st.tuples(st.integers(0, 3), st.integers(-2, 2)), min_size=0, max_size=60
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=ROWS, ranges=st.integers(1, 6))
def test_rank_matches_sort(spark, values, ranges):
    rows = [(i, g, v) for i, (g, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "id bigint, g int, v int")
    got = {
        r["id"]: (r["rank"], r["n"])
        for r in exact_rank(df, ["v", "id"], group_by=["g"], count_col="n", ranges=ranges).collect()
    }
    expected = {}
    for group in {g for _, g, _ in rows}:
        members = sorted((v, i) for i, g, v in rows if g == group)
        for position, (_, i) in enumerate(members, start=1):
            expected[i] = (position, len(members))
    assert got == expected


def quartiles_by_sorting(df, group_by):
    ranked = exact_rank(df, ["v", "id"], group_by=group_by, count_col="n")
    return sorted(map(tuple, ranked.select("id", quartile_bucket("rank", "n")).collect()))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=ROWS)
def test_quartiles_match_sorted_ranks(spark, values):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(values)], "id bigint, g int, v int")
    assert sorted(map(tuple, rank_quartiles(df, "v", "id", ["g"]).select("id", "quartile").collect())) == quartiles_by_sorting(df, ["g"])


def test_quartiles_within_one_common_value(spark, monkeypatch):
    """Ranges of keys are narrowed several times, with ids that are far apart and crowded in places."""
    monkeypatch.setattr(ranking, "FEW_ROWS", 20)
    monkeypatch.setattr(ranking, "KEY_RANGES", 7)
    df = spark.range(3000).select((F.col("id") * F.col("id") * F.col("id")).alias("id"), F.when(F.col("id") % 9 == 0, 1).otherwise(999).alias("v"))
    assert sorted(map(tuple, rank_quartiles(df, "v", "id").select("id", "quartile").collect())) == quartiles_by_sorting(df, [])
