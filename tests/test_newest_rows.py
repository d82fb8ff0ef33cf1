"""Tables of changed rows: the newest row of a key counts, and repeated batches change nothing."""

from pyspark.sql import functions as F

from orderlens.streaming.tables import BATCH, keep_changes, newest


def test_newest_row_of_each_key(spark, scratch):
    schema = spark.createDataFrame([], "k bigint, v string").schema
    assert newest(spark, f"{scratch}/t", ["k"], schema).collect() == []
    # Batches as a stream would append them; the last one is repeated after a restart.
    for batch, rows in enumerate([[(1, "a"), (2, "b")], [(2, "c"), (3, None)], [(3, "e")], [(3, "e")]]):
        marked = spark.createDataFrame(rows, schema).withColumn(BATCH, F.lit(min(batch, 2)).cast("long"))
        marked.write.mode("append").parquet(f"{scratch}/t")
    assert sorted(map(tuple, newest(spark, f"{scratch}/t", ["k"], schema).collect())) == [(1, "a"), (2, "c"), (3, "e")]
    some = spark.createDataFrame([(2,), (9,)], "k bigint")
    assert [tuple(r) for r in newest(spark, f"{scratch}/t", ["k"], schema, among=some).collect()] == [(2, "c")]


def test_changes_of_a_stream_are_kept(spark, scratch):
    for part in ([1, 2, 2], [2, 3]):
        spark.createDataFrame([(k,) for k in part], "k bigint").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        counts = spark.readStream.schema("k bigint").parquet(f"{scratch}/in").groupBy("k").count()
        keep_changes(counts, f"{scratch}/t", f"{scratch}/checkpoint")
    assert sorted(map(tuple, newest(spark, f"{scratch}/t", ["k"], counts.schema).collect())) == [(1, 1), (2, 3), (3, 1)]
