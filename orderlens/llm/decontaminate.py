"""Benchmark items leaked into documents, also with other numbers, names or units.

Both sides become templates: numbers, the units after them and names inside
sentences turn into typed placeholders. A looser template also takes the
capitalised first words of sentences for names. Windows of template words are matched
through a hash join. Where an item has placeholders, their fillers must also
change consistently: if the item says 12 twice, the document must repeat
whatever it put there. Each occurrence in a document is judged by itself, and
one that passes is enough. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import read, stored

WINDOW = 5
LEAST_SHARE = 0.8
LEAST_PLAIN_WORDS = 3
MOST_SLOTS = 2  # in a window that is looked for
SHIFT = 4  # words that an occurrence may gain or lose on the way and still be followed as one
# Benchmark windows up to this number are sent to every task (about 50 MB); more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

UNITS = (
    "km|cm|mm|m|kg|mg|g|lb|lbs|oz|ml|l|mph|kmh|ft|in|miles|meters|metres|inches|feet|pounds|grams|litres|liters|"
    "hours|hour|minutes|minute|seconds|second|days|day|weeks|week|months|month|years|year|"
    "dollars|dollar|euros|euro|cents|cent|percent|degrees|usd|eur"
)
OCCURRENCE = ["doc_id", "item_id", "loose", "alignment"]
_MARK = "\u0001"
_NAME_SLOT, _FIRST_WORD = _MARK + "n", _MARK + "s"
_NO_UNIT = _MARK + "u"  # follows a number without a unit
# A capital inside a sentence: after a word, or after a comma or semicolon.
_NAME = r"\p{Lu}(?<=[\p{L}\p{N},;] .)\p{L}+"
# Other capitalised words mostly begin a sentence: names or not, so they are tried as both.
_FIRST = r"(?<![\p{L}\p{N}])\p{Lu}\p{L}+"
_NUMBER = r"(\d+(?:[.,:/]\d+)*)(?:\s?((?:" + UNITS + r")\b|[%€$£]))?"
_PUNCTUATION = r"[^\p{L}\p{N}\s.,%€$£" + _MARK + r"]+|[.,](?!\d)"

# Words and numbers, and signs beside a number: 12 + 7 is not 12 - 7.
_SIGN = r"[-+*/=<>^\u00d7\u00f7\u2212]"
_EXACT_WORD = r"\p{L}[\p{L}\p{M}]*|\p{N}+(?:[.,:/]\p{N}+)*|(?<=\p{N}\s?)" + _SIGN + "|" + _SIGN + r"(?=\s?\p{N})"


def marked(text: Column) -> Column:
    """The text in lower case without punctuation, each slot marked by type and followed by its filler."""
    names = F.regexp_replace(F.coalesce(text, F.lit("")), _NAME, _MARK + "n$0")
    names = F.regexp_replace(names, _FIRST, _MARK + "s$0")
    numbers = F.regexp_replace(names, "(?i)" + _NUMBER, f" {_MARK}d$1 {_MARK}u$2 ")
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(numbers, _PUNCTUATION, " ")), r"\s+", " "))


def template(marked_text: Column, loose: bool = False) -> Column:
    """Marked text with the fillers taken out, word for word in the same places.

    Capitalised words that begin a sentence stay, or are names too if ``loose``.
    """
    firsts = F.replace(marked_text, F.lit(_FIRST_WORD), F.lit(_NAME_SLOT if loose else ""))
    return F.regexp_replace(firsts, _MARK + r"(.)\S*", _MARK + "$1")


def _windows(df: DataFrame, key: str, text: str, *keep: str) -> DataFrame:
    """(``key``, ``keep``, pos, windows): two hashes for every ``WINDOW`` words in a row, of the strict and the loose template."""
    slotted = df.select(key, *keep, marked(F.col(text)).alias("slotted"))
    words = slotted.select(key, *keep, *(F.split(template(F.col("slotted"), loose), " ").alias(name) for name, loose in (("strict", False), ("loose", True))))
    places = F.when(F.size("strict") >= WINDOW, F.sequence(F.lit(0), F.size("strict") - WINDOW))
    hashes = F.transform(places, lambda i: F.array(*(F.xxhash64(*(F.get(name, i + j) for j in range(WINDOW))) for name in ("strict", "loose"))))
    return words.select(key, *keep, F.posexplode(hashes).alias("pos", "windows"))


def _telling_windows(items: DataFrame) -> DataFrame:
    """(item_id, loose, item_pos, window, slots) for the windows of items that say enough to identify them."""
    filled = items.withColumn("filled", F.split(marked(F.col("item")), " "))
    windows = _windows(filled, "item_id", "item", "filled").withColumnRenamed("pos", "item_pos")
    windows = windows.select("item_id", "filled", "item_pos", F.posexplode("windows").alias("loose", "window"))

    def is_plain(word: Column) -> Column:
        return ~word.startswith(_MARK) | (word.startswith(_FIRST_WORD) & (F.col("loose") == 0))

    def plain(words: Column) -> Column:
        return F.size(F.filter(words, is_plain))

    part = F.slice("filled", F.col("item_pos") + 1, WINDOW)
    return (
        windows.withColumn("slots", F.size(F.filter(part, lambda w: ~is_plain(w) & (w != _NO_UNIT))))
        .where((F.col("slots") <= MOST_SLOTS) & (plain(part) >= WINDOW - MOST_SLOTS - 1) & (plain(F.col("filled")) >= LEAST_PLAIN_WORDS))
        .drop("filled")
    )


def _verbatim(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id) where a document has all words, numbers and signs of an item in a row."""
    def words(text: str) -> Column:
        return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_EXACT_WORD), F.lit(0))

    def pieces(size: int) -> Column:
        places = F.when(F.size("words") >= size, F.sequence(F.lit(0), F.size("words") - size)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.struct(i.alias("pos"), F.xxhash64(*(F.get("words", i + j) for j in range(size))).alias("piece")))

    sought = items.select("item_id", words("item").alias("words")).where(F.size("words") > 0)
    sought = stored(sought.withColumn("size", F.least(F.size("words"), F.lit(WINDOW))), "benchmark-short-items")
    sizes = sorted(r["size"] for r in sought.select("size").distinct().collect())
    if not sizes:
        return sought.select(F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "item_id")
    own = F.coalesce(*(F.when(F.col("size") == size, pieces(size)) for size in sizes))
    wanted = sought.select("item_id", F.size(own).alias("pieces"), F.explode(own).alias("p")).select("item_id", "pieces", "p.piece", F.col("p.pos").alias("item_pos"))
    given = docs.where("doc_id is not null").select("doc_id", words("text").alias("words"))
    given = given.select("doc_id", F.explode(F.concat(*map(pieces, sizes))).alias("p")).select("doc_id", "p.*")
    hits = given.join(wanted, "piece").select("doc_id", "item_id", "pieces", "item_pos", (F.col("pos") - F.col("item_pos")).alias("shift"))
    whole = hits.distinct().groupBy("doc_id", "item_id", "shift", "pieces").agg(F.count("item_pos").alias("n")).where("n = pieces")
    return whole.select("doc_id", "item_id").distinct()


def _slots(df: DataFrame, key: str, text: str, value: str) -> DataFrame:
    """(``key``, at, ``value``, first) for every placeholder with its filler; ``first`` for those of the loose template alone."""
    words = df.select(key, F.posexplode(F.split(marked(F.col(text)), " ")).alias("at", value)).where(F.col(value).startswith(_MARK))
    return words.withColumn("first", F.col(value).startswith(_FIRST_WORD)).withColumn(value, F.replace(value, F.lit(_FIRST_WORD), F.lit(_NAME_SLOT)))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item it contains.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns doc_id,
    item_id, ``share`` (of the item's template windows found in its most consistent
    occurrence, at least ``LEAST_SHARE``) and ``consistency`` (share of slots filled
    alike throughout it, at least as high; 1 without slots). Windows of mostly
    placeholders identify nothing and are ignored. Items without any other window are
    found where their whole template stands, if ``LEAST_PLAIN_WORDS`` of it are plain words, with slots
    filled as consistently; others, such as those of fewer than ``WINDOW`` words, only where they stand word
    for word. An item of one word is thus found wherever that word is. Null and empty
    texts match nothing. Rows without an id are ignored; repeated rows change nothing.
    """
    items = benchmark.where("item_id is not null").select("item_id", F.col("text").alias("item")).dropDuplicates(["item_id"])
    item_slots = stored(_slots(items, "item_id", "item", "filler").where(F.col("filler") != _NO_UNIT), "benchmark-slots")
    sought = stored(_telling_windows(items), "benchmark-windows")
    verbatim = _verbatim(docs, items.join(sought, "item_id", "left_anti"))
    patterns = stored(_whole_patterns(items.join(sought, "item_id", "left_anti")), "benchmark-patterns")
    wanted = sought.unionByName(patterns.select("item_id", F.lit(0).alias("loose"), "item_pos", "window", F.lit(None).cast("int").alias("slots")))
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_WINDOWS else wanted
    given = _windows(docs.where("doc_id is not null"), "doc_id", "text").select("doc_id", "pos", F.explode(F.array_distinct("windows")).alias("window"))
    hits = stored(given.join(wanted, "window").select("doc_id", "item_id", "loose", "pos", "item_pos", "slots").distinct(), "benchmark-hits")
    sizes = sought.groupBy("item_id", "loose").agg(F.countDistinct("item_pos").alias("windows"))
    placed = hits.where("slots is not null").withColumn("alignment", F.explode(_alignments(F.col("pos") - F.col("item_pos"))))
    # Stored, so that its small size is known and texts need not be shuffled to meet it.
    matched = stored(
        placed.select(*OCCURRENCE, "item_pos").distinct().groupBy(*OCCURRENCE).agg(F.count("item_pos").alias("n"))
        .join(sizes, ["item_id", "loose"]).withColumn("share", F.col("n") / F.col("windows")).where(F.col("share") >= LEAST_SHARE)
        .select(*OCCURRENCE, "share"),
        "benchmark-occurrences",
    )
    whole = stored(_whole_occurrences(docs, hits.where("slots is null"), patterns), "benchmark-whole-occurrences")
    slotted = placed.where("slots > 0").join(matched, OCCURRENCE, "left_semi").select(*OCCURRENCE, "pos", "item_pos").union(whole)
    matched = matched.union(whole.select(*OCCURRENCE, F.lit(1.0)).distinct())
    return (
        matched.join(_consistency(docs.join(matched.select("doc_id").distinct(), "doc_id", "left_semi"), slotted, item_slots), OCCURRENCE, "left")
        .withColumn("consistency", F.coalesce("consistency", F.lit(1.0)))
        .where(F.col("consistency") >= LEAST_SHARE)
        .select("doc_id", "item_id", "share", "consistency")
        .unionByName(verbatim.select("*", F.lit(1.0).alias("share"), F.lit(1.0).alias("consistency")))
        .groupBy("doc_id", "item_id").agg(F.max(F.struct("consistency", "share")).alias("best"))
        .select("doc_id", "item_id", "best.share", "best.consistency")
    )


def _whole_patterns(items: DataFrame) -> DataFrame:
    """(item_id, item_pos, window, pattern) for items mostly of numbers: all template words, and the window with most plain ones.

    No window says enough there, but all words together do if some are plain.
    """
    words = items.select("item_id", "item", F.split(template(marked(F.col("item"))), " ").alias("pattern"))

    def plain(part: Column) -> Column:
        return F.size(F.filter(part, lambda w: ~w.startswith(_MARK)))

    windows = _windows(words.where(plain(F.col("pattern")) >= LEAST_PLAIN_WORDS), "item_id", "item", "pattern")
    said = plain(F.slice("pattern", F.col("pos") + 1, WINDOW))
    best = windows.groupBy("item_id").agg(F.max_by(F.struct("pos", "windows", "pattern"), F.struct(said, -F.col("pos"))).alias("b"))
    return best.select("item_id", F.col("b.pos").alias("item_pos"), F.get("b.windows", F.lit(0)).alias("window"), "b.pattern")


def _whole_occurrences(docs: DataFrame, hits: DataFrame, patterns: DataFrame) -> DataFrame:
    """``OCCURRENCE``, pos and item_pos of all windows where a document has the whole pattern around a hit."""
    begun = hits.where("pos >= item_pos").join(patterns.select("item_id", "pattern"), "item_id")
    # Stored, so that its small size is known and texts need not be shuffled to meet it.
    begun = stored(begun.select("doc_id", "item_id", "pattern", (F.col("pos") - F.col("item_pos")).alias("begin")), "benchmark-pattern-hits")
    given = docs.join(begun.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", F.split(template(marked(F.col("text"))), " ").alias("words"))
    same = begun.join(given, "doc_id").where(F.slice("words", F.col("begin") + 1, F.size("pattern")) == F.col("pattern"))
    alignment = F.struct(F.lit("exact").alias("kind"), F.col("begin").cast("long").alias("at"))
    places = F.explode(F.sequence(F.lit(0), F.size("pattern") - WINDOW)).alias("item_pos")
    found = same.select("doc_id", "item_id", F.lit(0).alias("loose"), alignment.alias("alignment"), "begin", places)
    return found.select(*OCCURRENCE, (F.col("begin") + F.col("item_pos")).alias("pos"), "item_pos").distinct()


def _alignments(shift: Column) -> Column:
    """The ways to read a hit as part of one occurrence of the item, given its distance from the item's own place.

    Hits at exactly the same distance, hits within ``SHIFT`` words of each other (in
    overlapping bands), and all hits in the document, for items spread over it.
    """
    band = F.floor(shift / SHIFT)
    return F.array(*(
        F.struct(F.lit(kind).alias("kind"), at.cast("long").alias("at"))
        for kind, at in (("exact", shift), ("near", band), ("near", band - 1), ("anywhere", F.lit(0)))
    ))


def _consistency(docs: DataFrame, hits: DataFrame, item_slots: DataFrame) -> DataFrame:
    """``OCCURRENCE`` and consistency: how often a filler of the item has its usual counterpart there."""
    places = hits.select(
        *OCCURRENCE, "pos", "item_pos", F.explode(F.sequence(F.lit(0), F.lit(WINDOW - 1))).alias("j")
    ).select(*OCCURRENCE, (F.col("item_pos") + F.col("j")).alias("at"), (F.col("pos") + F.col("j")).alias("doc_at"))
    pairs = (
        places.distinct().join(item_slots, ["item_id", "at"]).where("loose = 1 or not first").drop("first")
        .join(_slots(docs, "doc_id", "text", "given").withColumnRenamed("at", "doc_at"), ["doc_id", "doc_at"])
    )
    counts = pairs.groupBy(*OCCURRENCE, "filler", "given").agg(F.count("at").alias("n"))
    usual = counts.groupBy(*OCCURRENCE, "filler").agg(F.max("n").alias("most"), F.sum("n").alias("all"))
    return usual.groupBy(*OCCURRENCE).agg((F.sum("most") / F.sum("all")).alias("consistency"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without doc_id are kept."""
    return docs.join(leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return leaks(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
