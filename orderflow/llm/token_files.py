"""Token files: Parquet with one list of token ids for each document.

Ids are dictionary encoded (bit-packed), row groups and pages are kept small,
and Parquet's page indexes let a reader fetch the tokens of a few documents,
or only the counts, without touching the rest.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.hashing import text_pieces
from orderflow.work import broadcast_if_small

CACHED_WORDS = 700_000
"""Encoded words that one Python worker remembers before it starts afresh."""

LAYOUT = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "true",
    "compression": "zstd",
}

SCHEMA = "doc_id long, n_tokens long, part int, before long, ids array<int>"


_LETTERS, _WHITE = (np.isin(np.arange(256), list(chars)) for chars in (ascii_letters.encode(), b" \t\n\v\f\r"))


def marks_apart(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Puts a space before each full stop or comma that ends a word, so that the word is known without it.

    Takes and returns the bytes of several texts and their starts with the final end.
    """
    at = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    at = at[_LETTERS[data[at - 1]] & ~np.isin(at, starts)]
    at = at[_WHITE[np.append(data, 32)[at + 1]] | np.isin(at + 1, starts)]
    return np.insert(data, at, 32), starts + np.searchsorted(at, starts)


class WordTokenizer:
    """Encodes texts word by word, each distinct word once.

    This needs a tokenizer that lower-cases, and whose tokens span neither
    white space nor a letter and a punctuation mark.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.cached: dict[bytes, bytes] = {}

    def _ids(self, words: list[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """The ids of every word; words of a-z alone need no normalisation or splitting."""
        other = []
        for word in words:
            if word.isalpha() and word.islower():
                yield word, [token.id for token in self.tokenizer.model.tokenize(word.decode())]
            else:
                other.append(word)
        found = self.tokenizer.encode_batch_fast([word.decode() for word in other], add_special_tokens=False)
        yield from zip(other, (e.ids for e in found))

    def encode(self, column: pa.Array) -> Iterator[bytes]:
        """The ids of each text, packed as little-endian 32-bit integers."""
        for _, _, data, starts in text_pieces(column):
            data, starts = marks_apart(data, starts)
            joined, starts = data.tobytes(), starts.tolist()
            texts = [joined[a:b] for a, b in zip(starts, starts[1:])]
            texts = [(t.lower() if t.isascii() else t).split() for t in texts]
            if len(self.cached) > CACHED_WORDS:
                self.cached.clear()
            new = list(set().union(*texts).difference(self.cached))
            self.cached.update((word, array("i", ids).tobytes()) for word, ids in self._ids(new))
            for words in texts:
                yield b"".join(map(self.cached.__getitem__, words))


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each Python worker, kept from task to task."""
    return WordTokenizer(definition)


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Writes the ids of every whole text, each followed by ``end_id``, in ascending order of id.

    ``tokenizer_path`` is a definition for the tokenizers library, on the
    machine that starts the job; its tokens must not span white space.
    Special tokens are not added.  File k holds ids that all come before
    those of file k + 1.  Each row also says which file it is in (part) and
    how many tokens come before it there.

    Null and empty texts get ``end_id`` alone.  Rows with equal ids are
    ordered by text, rows with a null id come first, other columns are left
    out, and an empty table makes an empty one.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, before, part = word_tokenizer(definition), 0, TaskContext.get().partitionId()
        for batch in batches:
            ids = [np.append(np.frombuffer(i, "<i4"), np.int32(end_id)) for i in words.encode(batch["text"])]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int64)
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate([np.zeros(0, np.int32), *ids]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], np.diff(ends), np.full(len(ids), part, np.int32), before + ends[:-1], lists],
                names=["doc_id", "n_tokens", "part", "before", "ids"])
            before += int(ends[-1])

    (documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
     .repartitionByRange(F.asc("doc_id")).sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, SCHEMA).write.options(**LAYOUT).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Reads token files with ``start``, the number of tokens of all documents before each one.

    Columns that the caller does not select are not read.
    """
    rows = spark.read.schema(SCHEMA).parquet(path)
    # one row for each file
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    whole = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = parts.select("part", (F.sum("size").over(whole) - F.col("size")).alias("base"))
    return rows.join(broadcast_if_small(parts), "part").select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids")
