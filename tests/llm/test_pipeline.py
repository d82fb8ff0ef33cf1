"""What each stage of the corpus pipeline keeps, on documents made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import language, mixing, pages, passages, toxicity

ITEM = "A farmer, as Carla told us, has 14 goats and sells 5 of them at the market before noon on Sunday"
# Names that the operators use inside or return.
CLASHING = ["score", "copies", "rate", "tokens", "fp", "fingerprint", "component_id", "component", "key", "window", "pos", "words", "item_id", "file", "start", "_copy"]


def prose(draw, letters, count=80):
    said = ["".join(draw.choice(letters) for _ in range(draw.randint(2, 8))) for _ in range(count)]
    return " ".join(said).capitalize() + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good prose in two languages, shouted junk, copies, a benchmark item, null and empty texts, repeated rows."""
    draw = random.Random(5)
    rows = [(i, prose(draw, "aeilmnorst" if i % 4 else "bdgkpuvwyz"), "en" if i % 4 else "de") for i in range(160)]
    rows += [(i, "CLICK!!! $$$ " * 30 + str(i), "en") for i in range(160, 240)]
    rows += [(300, rows[1][1], "en"), (301, rows[1][1], "en"), (302, f"{prose(draw, 'aeilmnorst')} {ITEM}. {prose(draw, 'aeilmnorst')}", "en")]
    rows += [(303, f"{prose(draw, 'aeilmnorst')} {ITEM.replace('14', '30').replace('Carla', 'Peter')}.", "en")]
    rows += [(400, None, None), (401, "", "en"), (5, rows[5][1], "en")]
    docs = spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 160), 0) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_good_pages_stay_and_junk_goes(spark, docs, tables):
    kept = corpus_pipeline.keep_good_pages(spark, docs, tables)
    assert kept.columns == docs.columns
    assert set(range(160)) | {300, 302, 303} <= set(ids(kept)) and not set(range(160, 240)) & set(ids(kept))


def test_one_of_each_group_of_copies_stays(spark, docs, tables):
    prose_only = docs.where("doc_id < 160 or doc_id >= 300")
    kept = ids(corpus_pipeline.drop_near_duplicates(spark, prose_only, tables))
    assert set(range(160)) <= set(kept) and {302, 303} <= set(kept) and not {300, 301, 401} & set(kept) and 400 in kept


def test_documents_with_benchmark_items_go(spark, docs, tables):
    assert ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, tables)) == [i for i in ids(docs) if i not in (302, 303)]


def test_mixing_repeats_the_rarer_language_and_drops_nothing(spark, docs, tables):
    given = docs.where("doc_id < 160").dropDuplicates(["doc_id"])
    mixed = corpus_pipeline.mix_languages(spark, given, tables)
    assert mixed.columns == docs.columns and set(ids(mixed)) == set(range(160))
    copies = {r["lang"]: r["count"] for r in mixed.groupBy("lang").count().collect()}
    assert copies["en"] >= 120 and copies["de"] >= 40


def test_mixing_rejects_unknown_domains(docs):
    labelled = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    with pytest.raises(ValueError, match="xx"):
        mixing.mixing_rates(docs, labelled, {"en": 1, "xx": 1})
    assert mixing.present({"en": 1, "xx": 1}, labelled) == {"en": 1}


def test_tokens_are_written_for_every_document(spark, docs, tables):
    assert ids(corpus_pipeline.write_tokens(spark, docs, tables)) == ids(docs)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables_and_clashing_columns(spark, docs, tables, name, stage):
    assert stage(spark, docs.limit(0), tables).collect() == []
    more = docs.select("*", *(F.lit("own").alias(c) for c in CLASHING))
    kept = stage(spark, more, tables)
    assert ids(kept) == ids(stage(spark, docs, tables))
    if stage is not corpus_pipeline.write_tokens:
        assert kept.columns == more.columns and kept.where("score != 'own' or copies != 'own' or component != 'own'").count() == 0


OPERATORS = {
    "language": lambda d: language.identify(d, language.fit(d)),
    "toxicity": lambda d: toxicity.score(d, toxicity.fit(d.withColumn("toxic", F.lit(0)))),
    "passages": passages.repeated_passages,
    "without repeats": lambda d: passages.without_repeats(d, passages.repeated_passages(d)),
    "pages": lambda d: d.select("doc_id", pages.extracted("text").alias("main")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_take_empty_tables_and_clashing_columns(docs, name):
    more = docs.select("*", *(F.lit("own").alias(c) for c in CLASHING))
    assert OPERATORS[name](more.limit(0)).count() == 0
    assert ids(OPERATORS[name](more)) == ids(OPERATORS[name](docs))
