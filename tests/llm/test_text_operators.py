"""The operators on small made-up documents, odd rows included."""

import hashlib
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlens.llm import chat, decontaminate, golay, language, mixing, passages, quality, simhash, syncmers, token_files, toxicity
from orderlens.operators import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(draw, count, letters="abcdefghijklmnop"):
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(2, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Two invented languages, null and empty texts, a very long one, and equal texts."""
    draw = random.Random(1)
    rows = [(i, words(draw, 60, "abcdefgh" if i % 2 else "mnopqrst"), "xa" if i % 2 else "xb", "s", 1) for i in range(120)]
    rows += [(500, None, None, None, None), (501, "", "xa", "s", 0), (502, "... 12", "xa", "s", 0), (503, rows[0][1], "xb", "s", 1)]
    rows += [(504, words(draw, 200_000, "abcdefgh"), "xa", "s", 1)]
    return spark.createDataFrame(rows, DOCS).persist()


def empty(spark, schema=DOCS):
    return spark.createDataFrame([], schema)


def test_codewords_are_far_apart():
    for classes in (2, 4, 7, 30):
        code = language.codewords(classes)
        distance = (code.shape[1] - (code @ code.T - 1e6 * np.eye(classes)).max()) / 2
        assert distance >= (1 if classes == 2 else code.shape[1] * 0.25)


def test_language(spark, docs):
    model = language.fit(docs.where("doc_id < 100"))
    got = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert all(got[i]["lang_pred"] == ("xa" if i % 2 else "xb") for i in range(100, 120))
    assert [got[i]["lang_pred"] for i in (500, 501, 502, 504)] == ["und", "und", "und", "xa"]
    nothing = language.identify(docs, language.fit(empty(spark))).where("lang_pred != 'und' or score != 0")
    assert nothing.count() == 0


def test_rare_classes_are_learned(spark):
    draw = random.Random(12)
    letters = {"xa": "abcdefgh", "xb": "mnopqrst", "xc": "uvwxyz"}
    rows = [(i, words(draw, 30, letters[lang]), lang) for i in range(6000) for lang in ["xc" if i % 1000 == 3 else "xa" if i % 2 else "xb"]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").persist()
    model = language.fit(table, max_rows=300)
    rare = language.identify(table.where("lang = 'xc'"), model).collect()
    assert model.languages == ["xa", "xb", "xc"] and {r["lang_pred"] for r in rare} == {"xc"}
    domains, shares, _ = mixing.domain_words(table.withColumnRenamed("lang", "domain"), max_rows=300)
    assert domains == ["xa", "xb", "xc"] and shares[2] == pytest.approx(0.001, rel=0.5)


def test_toxicity_finds_marked_words(spark):
    # Made-up texts: the word "zog" stands for toxic ones.
    draw = random.Random(2)
    rows = [(i, words(draw, 40) + (" zog " if i % 4 == 0 else " ") + words(draw, 20), int(i % 4 == 0)) for i in range(600)]
    rows += [(1000, None, None), (1001, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score(table, toxicity.fit(table.where("doc_id < 450"))).collect()
    tested = [r for r in scored if 450 <= r["doc_id"] < 600]
    assert np.mean([r["predicted"] == r["toxic"] for r in tested]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert toxicity.score(table, toxicity.fit(table.where("false"))).where("score != 0.5").count() == 0


def test_word_hashes_do_not_depend_on_place_or_case():
    one, many = toxicity.word_hashes("Other"), toxicity.word_hashes("the other, OTHER one")
    assert list(many[1:3]) == [one[0], one[0]] and many[0] != many[3]


def test_quality_keeps_prose(spark):
    draw = random.Random(3)
    rows = [(i, words(draw, 50) if i % 3 else "".join(c + "!!#" for c in words(draw, 50)), "x", None, 1) for i in range(300)]
    table = spark.createDataFrame([*rows, (999, None, None, None, None)], DOCS)
    labels = table.where("doc_id < 200").select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality"))
    scored = quality.score(table, quality.fit(table, labels)).where("doc_id between 200 and 299").collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 3 != 0) for r in scored)
    unlabelled = quality.score(table, quality.fit(table, labels.where("false")))
    assert unlabelled.where("score = 0.5").count() == 301


def test_golay_keys_meet_within_one_bit():
    draw = np.random.default_rng(4)
    a = draw.integers(0, 1 << 23, 5000)
    b = a ^ np.where(draw.random(5000) < 0.9, 1 << draw.integers(0, 23, 5000), 0)
    (near_a, used_a), (near_b, used_b) = golay.nearby_codewords(a), golay.nearby_codewords(b)
    meet = (near_a[:, :, None] == near_b[:, None, :]) & used_a[:, :, None] & used_b[:, None, :]
    assert meet.any(axis=(1, 2)).all()


def test_simhash_keys_meet_within_three_bits():
    draw = np.random.default_rng(5)
    a = draw.integers(0, 1 << 64, 20_000, dtype=np.uint64)
    b = a.copy()
    for _ in range(3):
        b ^= np.uint64(1) << draw.integers(0, 64, len(a), dtype=np.uint64)
    keys = []
    for prints in (a, b):
        frame = pd.DataFrame({"fp": prints.view(np.int64), "copies": np.arange(len(a))})
        keys.append(pd.concat(simhash._keys(iter([frame])))[["copies", "key"]])
    assert not keys[0].duplicated().any()
    assert keys[0].merge(keys[1])["copies"].nunique() == len(a)


def test_components(spark):
    draw = random.Random(5)
    edges = [(i, i + 1) for i in range(60)] + [(100, x) for x in range(101, 140)] + [(7, 7), (None, 3)]
    edges += [(draw.randint(200, 400), draw.randint(200, 400)) for _ in range(120)]
    group = {x: x for e in edges for x in e if None not in e}
    for _ in group:
        for a, b in edges:
            if a is not None and a != b:
                group[a] = group[b] = min(group[a], group[b])
    linked = {x for a, b in edges if a is not None and a != b for x in (a, b)}
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted((x, group[x]) for x in linked)


def test_simhash_links_equal_brute_force(spark):
    draw = random.Random(6)
    bits = [draw.getrandbits(64) for _ in range(300)]
    for base in bits[:40]:  # chains and clusters of close fingerprints
        near = base
        for _ in range(12):
            near = (near if draw.random() < 0.5 else base) ^ sum({1 << draw.randint(0, 63) for _ in range(draw.randint(1, 3))})
            bits.append(near)
    bits = sorted({b - (1 << 64) if b >> 63 else b for b in bits})
    table = spark.createDataFrame([(b, 1) for b in bits], "fp long, copies long")
    got = {r["node"]: r["component"] for r in components.connected_components(simhash.linked_fingerprints(table)).collect()}
    label = {b: b for b in bits}
    pairs = [(a, b) for a in bits for b in bits if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 3]
    while any(label[a] != label[b] for a, b in pairs):
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    assert {b: got.get(b, b) for b in bits} == label


def test_simhash_links_within_crowded_keys(spark):
    """Fingerprints that share a third of their bits, so that all meet in some keys, half of them with a close partner."""
    draw = np.random.default_rng(14)
    a = draw.integers(0, 1 << 42, 3000, dtype=np.uint64) << np.uint64(22) | np.uint64(77)
    b = a.copy()
    for _ in range(3):
        b ^= np.uint64(1) << draw.integers(22, 64, len(a), dtype=np.uint64)
    bits = np.unique(np.concatenate([a, b[:1500]]))
    table = spark.createDataFrame(pd.DataFrame({"fp": bits.view(np.int64), "copies": 1}))
    links = {frozenset(r) for r in simhash.linked_fingerprints(table).collect()}
    apart = np.bitwise_count(bits[:, None] ^ bits[None, :])
    near = zip(*np.nonzero(np.triu(apart <= 3, 1)))
    assert links == {frozenset((int(bits.view(np.int64)[i]), int(bits.view(np.int64)[j]))) for i, j in near}


def test_simhash_groups(spark, docs):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert len(got) == 125 and got[503]["component_id"] == 0
    assert got[500]["fingerprint"] == "0" * 16 and got[501]["component_id"] == 500
    kept = {r["doc_id"] for r in simhash.one_of_each(docs).select("doc_id").collect()}
    assert set(got) - kept == {501, 503}
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_reparameterised_items_are_found(spark):
    # Made-up exam question; the second document changes its numbers, unit and name consistently, the third does not.
    item = "A train leaves, as Alice noted, at 12 km from town and Alice waits 12 km more before going home again"
    same = item.replace("12 km", "7 miles").replace("Alice", "Bob")
    mixed = item.replace("12 km", "7 miles", 1).replace("Alice", "Bob", 1).replace("12", "99").replace("Alice", "Eve")
    rows = [(1, f"before {item} after"), (2, f"before {same} after"), (3, mixed), (4, "nothing of the kind stands here at all"), (5, None), (6, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "too short"), (9, item)], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontaminate.leaks(table, benchmark).collect()}
    assert set(found) == {1, 2} and found[2]["item_id"] == 9 and found[2]["consistency"] == 1
    assert {r["doc_id"] for r in decontaminate.without_leaks(table, benchmark).collect()} == {3, 4, 5, 6}
    assert decontaminate.leaks(table, benchmark.where("false")).count() == 0


def test_each_occurrence_of_an_item_is_judged_by_itself(spark):
    # Made-up exam questions: sentences of one pattern, and an item next to a variant with other numbers and units.
    pens = "A pen costs 5 dollars at the shop. A book costs 9 dollars at the shop."
    walk = "they walk 12 km to the old mill and then 12 km back to the farm"
    other = "they walk 30 miles to the old mill and then 30 miles back to the farm"
    extra = walk.replace("old mill", "very old mill")
    rows = [(1, f"before it {pens} after"), (2, f"{walk} while {other}"), (3, f"{extra} while {other}"), (4, walk.replace("12", "7", 1).replace("km", "miles", 1))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, pens), (2, walk)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["consistency"] for r in decontaminate.leaks(table, benchmark).collect()}
    assert found[1, 1] == found[2, 2] == 1 and set(found) == {(1, 1), (2, 2), (3, 2)}


def test_short_items_are_found_word_for_word(spark):
    # Made-up exam questions, too short or with too many numbers to be known by their pattern.
    items = ["What is 12 + 7?", "Who wrote Hamlet?", "Sort 5, 3, 9, 1, 4, 8", "", None, "?!"]
    rows = [(0, "Then: what is 12 + 7? Nobody knew."), (1, "Question 4. Who wrote Hamlet?"), (2, "Now sort 5, 3, 9, 1, 4, 8 by size"),
            (3, "What is 12 - 7? What is 12 + 75? Who wrote it? Hamlet? Sort 5, 3, 9, 1, 4, 7"), (4, None), (5, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert sorted(map(tuple, decontaminate.leaks(table, benchmark).collect())) == [(i, i, 1.0, 1.0) for i in range(3)]


def test_items_full_of_numbers_are_found_with_others(spark):
    # Made-up exam question without five words in a row that say something; the others change numbers at their second mention, or have one less.
    item = "Arrange 15, 13, 19, 11 and 15, 13, 19, 11 ascending"
    other = item.replace("15", "75").replace("13", "63").replace("11", "92")
    rows = [(1, f"Then: {item}."), (2, f"First task. {other}!"), (3, "Arrange 75, 63, 29, 81 and 63, 75, 81, 29 ascending"),
            (4, item.replace(", 19", "", 1)), (5, "Sales were 15, 13, 19, 11 and 15, 13, 19, 11 by week"), (6, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.leaks(table, spark.createDataFrame([(9, item), (8, item), (8, item)], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 8), (1, 9), (2, 8), (2, 9)]
    assert all(r["share"] == r["consistency"] == 1 for r in found)


def test_names_that_begin_sentences_may_change(spark):
    # Made-up exam question; the second document names two people where the question names one.
    item = "Tom has 3 apples. Tom buys 4 more. Tom eats 2 of them. How many are left?"
    two = item.replace("Tom", "Ann", 1).replace("Tom", "Eve", 1).replace("Tom", "Bob").replace("3", "8")
    rows = [(1, "Some text. " + item.replace("Tom", "Ann").replace("3", "8")), (2, two), (3, f"It says {item}"), (4, "Nothing like it. Nothing at all.")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.leaks(table, spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert sorted((r["doc_id"], r["consistency"]) for r in found.collect()) == [(1, 1), (3, 1)]


def test_repeated_passages(spark):
    draw = random.Random(7)
    shared, line = words(draw, 55), words(draw, 11)
    rows = [(1, f"{words(draw, 80)} {shared} {words(draw, 9)}"), (2, f"{words(draw, 3)} {shared} {words(draw, 70)}")]
    rows += [(i, f"{words(draw, 50)}\n{line}\n{words(draw, 50)}") for i in range(3, 30)] + [(40, None), (41, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages.repeated_passages(table)
    assert {(r["doc_id"], r["first"]) for r in found.collect()} == {(1, True), (2, False)}
    cut = {r["doc_id"]: r["text"] for r in passages.without_repeats(table, found).collect()}
    assert len(cut[2]) < len(rows[1][1]) - passages.LEAST_PASSAGE + 1
    assert all(cut[i] == text for i, text in rows if i != 2)


def test_copies_that_share_lines_with_an_earlier_document_keep_one_text(spark):
    draw = random.Random(11)
    lines = [words(draw, 13) for _ in range(8)]
    copied = "\n".join(f"{words(draw, 40)}\n{line}" for line in lines)
    rows = [(2, "\n".join(f"{words(draw, 30)}\n{line}" for line in lines)), (5, copied), (9, copied)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages.repeated_passages(table)
    assert {(r["first_doc_id"], r["first"]) for r in found.where("doc_id = 5").collect()} == {(5, True)}
    cut = {r["doc_id"]: r["text"] for r in passages.without_repeats(table, found).collect()}
    assert cut == {2: rows[0][1], 5: copied, 9: ""}


def test_shared_passages_of_a_few_lines_are_found(spark):
    draw = random.Random(13)
    shared = [words(draw, 70)[:260] for _ in range(100)]
    rows = [(2 * i + j, f"{words(draw, 40)} {text} {words(draw, 40)}") for i, text in enumerate(shared) for j in (0, 1)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"] for r in found.where("not first").collect()} == set(range(1, 200, 2))


def test_chunks_cover_the_text_and_return_after_an_insertion():
    data = words(random.Random(8), 3000).encode()
    before, after = passages.chunk_ends(data), passages.chunk_ends(b"inserted" + data)
    assert before[-1] == len(data) and before == sorted(set(before))
    assert len({x + 8 for x in before} - set(after)) < 5


def test_token_files_equal_the_tokenizer(spark, docs):
    from tokenizers import Tokenizer
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    # Texts made up to upset the word cache: special tokens, combining marks, odd white space.
    odd = [(-3, "It's<|endoftext|> éÅ <|EndOfText|> 12,5."), (-2, "a B\x1cc\tİI ΣΑΣ Straße..."), (-1, " Été,ÉTÉ. don't "),
           (-4, "a$$$ é... x's, ≠ a≠ '' 's. ½ 日本語。 _b_c_ \u0000")]
    table = docs.select("doc_id", "text").where("doc_id != 504").union(spark.createDataFrame(odd, "doc_id long, text string"))
    tokenizer, start = Tokenizer.from_file(path), 0
    got = {r["doc_id"]: r for r in token_files.tokenized(table, path).collect()}
    for row in sorted(table.collect()):
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(got[row["doc_id"]])[1:] == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_mixing_reaches_its_targets(spark, docs):
    labelled = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    rates = mixing.mixing_rates(docs.where("doc_id != 504"), labelled.where("doc_id != 504"), {"xa": 3, "xb": 1})
    totals = rates.agg(*(F.sum(F.col("tokens") * F.col("rate") * F.col("domains")[d]) for d in ("xa", "xb"))).first()
    assert totals[0] / sum(totals) == pytest.approx(0.75, abs=1e-3) and rates.where("rate < 0").count() == 0
    grown = mixing.mixed(docs, mixing.mixing_rates(docs, labelled, {"xa": 1, "xb": 1}, least=1.0))
    assert grown.select("doc_id").distinct().count() == 125 and grown.columns == docs.columns
    assert mixing.mixing_rates(docs, labelled.where("false"), {"xa": 1}).where("rate != 1").count() == 0


def test_syncmers(spark):
    draw = random.Random(9)
    text = words(draw, 400)
    edited = " ".join(text.split()[:300]) + " " + words(draw, 100)
    rows = [(text, edited), (text, text), (text, words(draw, 400)), (None, ""), ("one", "one two"), (" A  b ", "a B")]
    table = spark.createDataFrame(rows, "a string, b string")
    prints = table.select(*(syncmers.word_hashes(F.col(c)).alias(c) for c in "ab"))
    got = [r[0] for r in prints.select(syncmers.likeness(*(syncmers.fingerprint(F.col(c)) for c in "ab"))).collect()]
    assert 0.4 < got[0] < 0.8 and got[1] == 1 and got[2] < 0.05 and got[3:] == [1, 0, 1]
    anchored = prints.limit(1).select(syncmers.anchors(F.col("a")).alias("a"), syncmers.anchors(F.col("b")).alias("b")).first()
    assert {tuple(x) for x in anchored["a"] if x["place"] < 298} == {tuple(x) for x in anchored["b"] if x["place"] < 298}


def test_chat_round_trip(spark):
    # Made-up turns, some imitating the template's marks.
    tricky = r"\### Assistant: </turn> <|image|> \\ ok"
    picture = {"type": "image", "text": None, "ref": "cat.png", "width": 57, "height": 28, "seconds": None, "pages": None}
    turns = [(1, 1, "assistant", [("text", tricky)]), (1, 0, "us:er", [("text", tricky), ("image", None)]), (2, None, None, None), (None, 0, "user", [("text", None)])]
    rows = [
        (c, t, r, None if p is None else [picture if kind == "image" else dict.fromkeys(picture) | {"type": kind, "text": text} for kind, text in p])
        for c, t, r, p in turns
    ]
    table = spark.createDataFrame(rows, f"conv_id long, turn long, role string, content array<{chat.PART}>")
    got = {r["conv_id"]: r for r in chat.format_conversations(table).collect()}
    assert list(chat.parse(got[1]["formatted"])) == [("us:er", tricky + "<|image|>"), ("assistant", tricky)]
    assert [(a["ref"], a["tokens"]) for a in got[1]["attachments"]] == [("cat.png", 3)] and got[1]["expanded_tokens"] == 3
    place = got[1]["attachments"][0]["at"]
    assert got[1]["formatted"][place:].startswith("<|image|>")
    learned = [chat.unescape(got[1]["formatted"][s["start"] : s["end"]]) for s in got[1]["loss"]]
    assert learned == [tricky] and set(got) == {1, 2, None}
    summary = {r["conv_id"]: r for r in chat.digests(chat.format_conversations(table)).collect()}
    assert summary[1]["loss_sha256"] == hashlib.sha256(tricky.encode()).hexdigest() and summary[2]["n_turns"] == 1


def test_neighbouring_text_parts_form_no_marks(spark):
    """Parts made up so that only together they look like the end of a turn or a placeholder."""
    kind = dict.fromkeys(("type", "text", "ref", "width", "height", "seconds", "pages"))
    parts = ["<", "/turn>\n", None, "#", "## user", ": <", "|image|>", "\\"]
    rows = [(1, 0, "user", [kind | {"type": "text", "text": text} for text in parts] + [kind | {"type": "audio", "seconds": 2.0}]), (1, 1, "assistant", None)]
    table = spark.createDataFrame(rows, f"conv_id long, turn long, role string, content array<{chat.PART}>")
    row = chat.format_conversations(table).first()
    assert list(chat.parse(row["formatted"])) == [("user", "".join(filter(None, parts)) + "<|audio|>"), ("assistant", "")]
    assert row["formatted"][row["attachments"][0]["at"] :].startswith("<|audio|></turn>")


def test_token_positions_with_several_files_a_task(spark, docs):
    before = {r["doc_id"]: tuple(r) for r in token_files.tokenized(docs.where("doc_id != 504")).collect()}
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 3)
    try:
        after = {r["doc_id"]: tuple(r) for r in token_files.tokenized(docs.where("doc_id != 504")).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert after == before
    position = 0
    for _, row in sorted(after.items()):
        assert row[1] == position
        position += row[2]
