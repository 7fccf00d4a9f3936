"""Removal of passages that repeat across texts, found as runs of sentences and as runs of words.

Runs of whole sentences find short repeats.  Long ones may begin and end
anywhere, so every run of ``passage_words`` words counts too.  One row for
each word would be far more than the text itself; so a first pass over the
texts finds out which runs can repeat at all, and only these become rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.hashing import mix, powers, text_pieces, word_hashes
from orderflow.work import WorkTables, broadcast_if_small

_WHITE, _ENDS, _CLOSES = (np.isin(np.arange(256), list(chars)) for chars in (b" \t\n\v\f\r", b".!?", b"\"')]"))

FILTER_BITS = 28
"""Size of the table of hashes that repeat, as a power of two.  It is the same for any
corpus (32 MB); when it fills up, more runs become rows, but the result is the same."""

BUCKET_BITS = 15
"""Spark's bitmaps have 2 ** 15 bits each."""


class Runs(NamedTuple):
    """Runs of words: hash, text, first byte and end byte within the text."""
    hashes: np.ndarray
    text: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, which: np.ndarray) -> Runs:
        return Runs(*(column[which] for column in self))


class Words:
    """The words of a piece of the text column, with hashes of any run of them."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        self.data, self.starts = data, starts
        self.hashes, self.at, bounds = word_hashes(data, starts, unspaced=True)
        self.text = np.repeat(np.arange(len(starts) - 1), np.diff(bounds))
        up, self._down = powers(len(self.hashes) + 1)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * up[:len(self.hashes)])])

    def run(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The hashes of the runs from word a up to, but without, word b."""
        return mix((self._sums[b] - self._sums[a]) * self._down[a] + (b - a).astype(np.uint64))

    def runs_of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every run of n words, and whether it lies in one text."""
        a = np.arange(max(0, len(self.hashes) - n + 1))
        return self.run(a, a + n), self.text[a] == self.text[a + n - 1]


def sentence_ends(data: np.ndarray) -> np.ndarray:
    """Where sentences end: after end marks (and closing quotes or brackets) before white space, after those of Chinese and Japanese, and after a line's end."""
    white = np.append(_WHITE[data], False)
    marks = np.flatnonzero(_ENDS[data]) + 1
    closing = np.flatnonzero(_CLOSES[data])
    new = np.diff(closing, prepend=-2) != 1
    first, after = closing[new], closing[np.append(new[1:], True)[:len(new)]] + 1
    closed = after[(first > 0) & _ENDS[data[first - 1]]]
    wide = np.flatnonzero((data[:-2] == 0xE3) | (data[:-2] == 0xEF))
    one, two, three = (data[wide + k] for k in range(3))
    wide = wide[(one == 0xE3) & (two == 0x80) & (three == 0x82) | (one == 0xEF) & (two == 0xBC) & ((three == 0x81) | (three == 0x9F))]
    return np.concatenate([marks[white[marks]], closed[white[closed]], wide + 3, np.flatnonzero(data == 10) + 1])


def capitals(data: np.ndarray) -> np.ndarray:
    """Capital letters after white space, where a run may also begin or end, as pasted passages often follow half a sentence.

    They do not count as ends of sentences.
    """
    at = np.flatnonzero(_WHITE[data[:-1]]) + 1
    letter, second = data[at], np.append(data, np.uint8(0))[at + 1]
    return at[(letter >= 65) & (letter <= 90) | (letter == 0xC3) & (second >= 0x80) & (second <= 0x9E)]


def sentence_runs(words: Words, sentences: int, least_words: int) -> Runs:
    """The shortest runs that start, or end, at each sentence or capital letter and have ``sentences`` ends of sentences and ``least_words`` words.

    Case and white space make no difference, and sentences without words don't count.
    """
    starts = words.starts
    ends = np.zeros(len(words.data) + 1, bool)
    ends[starts] = ends[sentence_ends(words.data)] = True
    cut = ends.copy()
    cut[capitals(words.data)] = True
    cuts = np.flatnonzero(cut)
    counts = np.searchsorted(words.at, cuts)  # words before each cut
    full = np.flatnonzero(counts[1:] > counts[:-1])
    low, high = counts[full], counts[full + 1]
    text = np.searchsorted(starts, cuts[full], side="right") - 1
    each = np.arange(len(full))
    ended = np.cumsum(np.append(0, ends[cuts[full + 1]]))  # sentences that end before each part
    ahead = np.maximum(np.searchsorted(high, low + least_words), np.searchsorted(ended, ended[:-1] + sentences) - 1)
    back = np.minimum(np.searchsorted(low, high - least_words, side="right"), np.searchsorted(ended, ended[1:] - sentences, side="right")) - 1
    first = np.concatenate([each[ahead < len(full)], back[back >= 0]])
    last = np.concatenate([ahead[ahead < len(full)], each[back >= 0]])
    inside = text[first] == text[last]
    first, last = np.divmod(np.unique(first[inside] * len(full) + last[inside]), max(1, len(full)))
    of = text[first]
    return Runs(words.run(low[first], high[last]), of, cuts[full[first]] - starts[of], cuts[full[last] + 1] - starts[of])


def word_runs(words: Words, n: int, which: np.ndarray) -> Runs:
    """The runs of n words that begin at the given words."""
    white = np.append(np.flatnonzero((words.data == 32) | (words.data >= 9) & (words.data <= 13)), len(words.data))
    last = which + n - 1
    ends = np.minimum(white[np.searchsorted(white, words.at[last])], np.append(words.at, len(words.data))[last + 1])
    text = words.text[which]
    # mixed once more, as a run of sentences with the same words begins at another byte
    return Runs(mix(words.run(which, which + n)), text, words.at[which] - words.starts[text], ends - words.starts[text])


def _extremes(values: np.ndarray, n: int, of) -> np.ndarray:
    """The least (or greatest) of every n consecutive values."""
    size = 1
    while size < n:
        step = min(size, n - size)
        values = of(values[:-step], values[step:]) if len(values) > step else values[:0]
        size += step
    return values


class Marks:
    """Short runs of words that stand for all longer ones around them.

    A third of a passage's length is the length of a mark.  Of the marks in
    each half of a passage the one with the least hash is chosen, so equal
    passages have equal marks: one can only repeat if both its marks do.
    """

    def __init__(self, words: Words, passage_words: int):
        length = max(1, passage_words // 3)
        self.hashes, self.inside = words.runs_of(length)
        marks = passage_words - length + 1
        self.reach = (marks + 1) // 2
        self.apart = marks - self.reach
        self.least = _extremes(self.hashes, self.reach, np.minimum)

    def chosen(self) -> np.ndarray:
        """The hashes of all marks that are chosen somewhere, once for each place."""
        if not len(self.least):
            return self.least
        edge = np.zeros(self.reach - 1, np.uint64)
        most = _extremes(np.concatenate([edge, self.least, edge]), self.reach, np.maximum)
        return self.hashes[(most == self.hashes) & self.inside]

    def of_passages(self, passages: int) -> tuple[np.ndarray, np.ndarray]:
        """The two marks of each of the first passages."""
        return self.least[:passages], self.least[self.apart:self.apart + passages]


def _in_filter(repeated: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return (repeated[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _repeated_hashes(hashes: DataFrame) -> np.ndarray:
    """A bitmap of the leading FILTER_BITS bits of all hashes (run, n) that occur more than once."""
    repeated = hashes.groupBy("run").agg(F.sum("n").alias("n")).where("n > 1")
    bit = F.shiftrightunsigned("run", 64 - FILTER_BITS)
    maps = (repeated.select(F.shiftright(bit, BUCKET_BITS).alias("bucket"), bit.bitwiseAND((1 << BUCKET_BITS) - 1).alias("bit"))
            .repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow())
    found = np.zeros((1 << FILTER_BITS - BUCKET_BITS, 1 << BUCKET_BITS - 3), np.uint8)
    for bucket, bits in zip(maps["bucket"].to_pylist(), maps["bits"]):
        found[bucket] = np.frombuffer(bits.as_buffer(), np.uint8)
    return found.reshape(-1)


def _merged(text: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans in order, with those that touch or overlap made one."""
    if not len(low):
        return text, low, high
    order = np.lexsort((low, text))
    text, low, high = text[order].astype(np.int64), low[order], high[order]
    reach = np.maximum.accumulate((text << 32) + high)
    new = np.flatnonzero(np.append(True, (text[1:] << 32) + low[1:] > reach[:-1]))
    return text[new], low[new], reach[np.append(new[1:], len(low)) - 1] & 0xFFFFFFFF


def _ranks(ids: pa.Array, content: pa.Array) -> np.ndarray:
    """The order of texts by id, nulls first, and content; equal ones have the same rank."""
    keys = np.stack([content.to_numpy(), ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_valid().to_numpy(zero_copy_only=False).astype(np.int64)])
    order = np.lexsort(keys)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(np.append(False, (keys[:, order[1:]] != keys[:, order[:-1]]).any(axis=0)))
    return ranks


def _without(text: str, spans: np.ndarray) -> str:
    """The text without the bytes of the spans, each first byte * 2 ** 32 + end byte."""
    data, kept, at = text.encode(), [], 0
    _, lows, highs = _merged(np.zeros(len(spans), np.int64), spans >> 32, spans & 0xFFFFFFFF)
    for low, high in zip(lows.tolist(), highs.tolist()):
        kept.append(data[at:low])
        at = high
    return b"".join([*kept, data[at:]]).decode()


def remove_repeated_spans(documents: DataFrame, work: WorkTables, sentences: int = 3, least_words: int = 12,
                          passage_words: int = 51, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Removes every run of sentences or words that an earlier place in the corpus has too.

    Runs of ``sentences`` or more consecutive sentences with at least
    ``least_words`` words count, and all runs of ``passage_words`` or more
    words, wherever they begin and end.  The first and the last sentence of a
    run may be cut off at a capital letter.  The first place of a run, by id and
    position, keeps it; all that any other place covers is removed.  What is
    around it stays byte for byte.  In scripts without spaces between words
    each ideograph or kana is a word.

    Null texts stay null and empty ones empty; a text of repeated runs alone
    becomes empty, so of equal texts the one with the smallest id is left.
    A text is known by its id and its content: rows that repeat both are one
    text and edited alike, and rows that share an id, or have none, but differ
    in text are texts of their own.  Rows with a null id come first.  All
    columns and rows stay; ``removed_bytes`` is new and replaces a column of
    that name.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                             F.xxhash64(text_column).alias("content"))
    # all that can repeat in a later copy of a whole text does, so copies need no comparison
    copies = work.keep(texts.groupBy("content").agg(F.min(F.struct("id")).alias("first"), F.max(F.struct("id")).alias("last"))
                       .where("first != last").select("content", "first"))
    texts = (texts.join(broadcast_if_small(copies), "content", "left")
             .select("id", "text", "content", (F.col("first").isNotNull() & ~F.struct("id").eqNullSafe(F.col("first"))).alias("copy")))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, starts in text_pieces(batch["text"]):
                words = Words(data, starts)
                found, n = np.unique(np.concatenate([sentence_runs(words, sentences, least_words).hashes, Marks(words, passage_words).chosen()]),
                                     return_counts=True)
                yield pa.RecordBatch.from_arrays([found.view(np.int64), n.astype(np.int64)], names=["run", "n"])

    repeated = _repeated_hashes(texts.where("not copy").select("text").mapInArrow(hashes, "run long, n long"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, rows, data, starts in text_pieces(batch["text"]):
                ids, content = batch["id"].slice(row, rows), batch["content"].slice(row, rows)
                copy = batch["copy"].slice(row, rows).to_numpy(zero_copy_only=False)
                words = Words(data, starts)
                whole = sentence_runs(words, sentences, least_words)
                whole = whole.where(copy[whole.text] | _in_filter(repeated, whole.hashes))
                inside = words.text[:max(0, len(words.text) - passage_words + 1)] == words.text[passage_words - 1:]
                one, two = Marks(words, passage_words).of_passages(len(inside))
                which = np.flatnonzero(inside)
                which = which[copy[words.text[which]] | _in_filter(repeated, one[which]) & _in_filter(repeated, two[which])]
                found = Runs(*map(np.concatenate, zip(whole, word_runs(words, passage_words, which))))

                # of the places in this piece only the first of each run is compared with others
                known = found.where(copy[found.text])
                found = found.where(~copy[found.text])
                rank = _ranks(ids, content)[found.text]
                order = np.lexsort((found.low, rank, found.hashes))
                found, rank = found.where(order), rank[order]
                new = np.append(True, found.hashes[1:] != found.hashes[:-1])[:len(order)]
                first = np.flatnonzero(new)[np.cumsum(new) - 1]
                later = (rank != rank[first]) | (found.low != found.low[first])
                text, low, high = _merged(*(np.concatenate([a, b[later]]) for a, b in zip(known[1:], found[1:])))
                found = found.where(new)
                of = np.concatenate([text, found.text])
                # what is known to repeat has a hash of its own
                own = mix(content.to_numpy().view(np.uint64)[text] + low.astype(np.uint64))
                spans = (np.append(low, found.low).astype(np.int64) << 32) + np.append(high, found.high).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [np.append(own, found.hashes).view(np.int64), ids.take(pa.array(of)), content.take(pa.array(of)), spans,
                     pa.array(np.arange(len(of)) < len(text))], names=["run", "id", "content", "span", "repeats"])

    places = texts.mapInArrow(runs, "run long, id long, content long, span long, repeats boolean")
    place = F.struct("id", "content", F.shiftright("span", 32).alias("low"))
    spans = (places.withColumn("first", F.min(place).over(Window.partitionBy("run")))
             .where(F.col("repeats") | ~place.eqNullSafe(F.col("first")))
             .groupBy(F.col("id").alias("_of"), F.col("content").alias("_content")).agg(F.collect_list("span").alias("_spans")))
    kept = documents.drop("removed_bytes")
    same = kept[id_column].eqNullSafe(F.col("_of")) & (F.xxhash64(kept[text_column]) == F.col("_content"))
    marked = kept.join(spans, same, "left").drop("_of", "_content")
    at, spans_at, names = kept.columns.index(text_column), len(kept.columns), [*kept.columns, "removed_bytes"]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, cuts = batch.column(at), batch.column(spans_at)
            after = pa.array([_without(t.as_py(), c.values.to_numpy()) if c.is_valid else t.as_py() for t, c in zip(before, cuts)], before.type)
            columns = batch.columns[:-1]
            columns[at] = after
            size = pa.compute.binary_length
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.compute.subtract(size(before), size(after)).cast(pa.int64()).fill_null(0)], names=names)

    return marked.mapInArrow(remove, kept.withColumn("removed_bytes", F.lit(0).cast("long")).schema)
