"""Token ids of documents in Parquet files made for training readers.

Each row holds one document's ids as a list, in ascending doc_id order. Ids are
dictionary-encoded (delta-encoded where a row group has too many different
ones); row groups are small and carry page indexes, so a reader can fetch the
token counts alone, or the ids of a few documents, without the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import read
from orderlens.session import new_run_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
CACHED_WORDS = 1_000_000
ROWS_AT_ONCE = 1000
PARQUET = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
}

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Letters for which lower case and the tokenizer's other normalisation are the same thing, then marks that make tokens of their own.
_PLAIN = re.compile(rf"([{_LETTERS}]+)([!-/:-@\[-`{{-~]*)")


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words seen before.

    For byte-level tokenizers that ignore case, drop white space and never merge
    across it or between letters and marks, the ids of a text are those of its words in a row.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.full = Tokenizer.from_str(definition)
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {ord(c): spell(c)[0][0] for c in map(chr, range(256)) if _PLAIN.fullmatch(c)}
        self.specials = [t.content.lower() for t in self.full.get_added_tokens_decoder().values()]
        self.words: dict[bytes, bytes] = {}

    def _ids(self, word: str) -> bytes:
        """The ids of a word as 32-bit integers in a row."""
        plain = _PLAIN.fullmatch(word)
        if not plain:
            return array("i", self.full.encode(word, add_special_tokens=False).ids).tobytes()
        letters, marks = plain.groups()
        if marks:
            return self._known(letters.encode()) + self._known(marks.encode())
        return array("i", [t.id for t in self.full.model.tokenize(letters.lower().translate(self.spelling))]).tobytes()

    def _known(self, word: bytes) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            ids = self.words[word] = self._ids(word.decode("utf-8", "replace"))
        return ids

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """The ids of each text, followed by ``end_id``. Null texts count as empty."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        texts = pc.fill_null(texts, "")
        lower = pc.ascii_lower(texts)
        for special in self.specials:  # lower case could turn some of these texts into a special token
            lower = pc.if_else(pc.match_substring(lower, special, ignore_case=True), texts, lower)
        split = pc.ascii_split_whitespace(lower)
        words = split.flatten().dictionary_encode()
        ids = [self._known(word) for word in words.dictionary.cast(pa.binary()).to_pylist()]
        bounds = np.cumsum([0, *(len(x) // 4 for x in ids)])
        per_word = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        taken = per_word.take(words.indices)
        ends = np.concatenate([[0], np.cumsum(np.diff(bounds)[words.indices.to_numpy()])])[split.offsets.to_numpy()]
        values = np.insert(taken.flatten().to_numpy(), ends[1:], end_id)
        return pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends)), pa.int32()), pa.array(values, pa.int32()))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write the ids of ``docs`` (doc_id, text) to the new folder ``path``.

    Columns: doc_id, ``offset`` (ids of earlier documents of the same task),
    ``n_tokens`` and ``token_ids``; each document ends with ``end_id``. Null texts
    count as empty. Rows without doc_id come first; rows with equal ids are all kept.
    The tokenizer file is read here and sent to the tasks.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written = _encoder(definition), 0
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                ids = encoder.encode(part["text"], end_id)
                offsets = ids.offsets.to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(offsets[:-1] + written), pa.array(np.diff(offsets)), ids],
                    ["doc_id", "offset", "n_tokens", "token_ids"],
                )
                written += int(offsets[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered.mapInArrow(encode, f"doc_id {kind}, offset long, n_tokens long, token_ids array<int>").write.options(**PARQUET).parquet(path)


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, ``start`` (ids of all documents before it), n_tokens and ids_crc32, read from token files.

    The checksum covers a document's ids as little-endian 32-bit integers.
    """
    files = spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("file"))
    # A task may have written several files, and their names need not sort like their documents.
    totals = files.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("least"), F.min("offset").alias("first"))
    before = Window.partitionBy().orderBy("least", "first").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    bases = totals.select("file", (F.coalesce(F.sum("total").over(before), F.lit(0)) - F.col("first")).alias("base"))

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["token_ids"]
            values, bounds = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].astype("<i4", copy=False)) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["file"], batch["offset"], batch["n_tokens"], pa.array(sums, pa.int64())],
                ["doc_id", "file", "offset", "n_tokens", "ids_crc32"],
            )

    kind = files.schema["doc_id"].dataType.simpleString()
    summed = files.mapInArrow(checksums, f"doc_id {kind}, file string, offset long, n_tokens long, ids_crc32 long")
    return summed.join(bases, "file").select("doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def tokenized(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` as token files under the shared root and describe what they hold."""
    path = new_run_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return token_positions(docs.sparkSession, path)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's ids stand in the token files, their number and checksum."""
    return tokenized(read(spark, source_dir, "documents"))
