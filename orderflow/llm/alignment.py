"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both cut a text at the spaces between words, so every distinct word is
aligned once per worker and texts are put together from their words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHED_LETTERS = 4_000_000
"""A worker starts its cache of words afresh when they come to so many letters."""

ROWS_AT_ONCE = 200

_WORD_ENDS = re.compile(r"(?<=\S) ")
_WIDE_SPACE = re.compile(r"(?:^|\s) ")

# words whose letters every tokenizer takes for letters, with a full stop or comma
_LETTERS = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")

_SIDE = 1 << 32
"""Token counts are added up as n_a * _SIDE + n_b."""

_UNKNOWN = -1 << 70
"""Makes a text's token count negative if one of its words can't be aligned."""


def coalesce_intervals(starts: np.ndarray, ends: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orders intervals by start and numbers the groups that overlap; a group ends where no interval goes on.

    Returns the order (within a group by side, then start) and the groups in that order.
    """
    order = np.lexsort((side, starts))
    reached = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), dtype=bool)
    breaks[1:] = starts[order][1:] >= reached[:-1]
    group = np.cumsum(breaks) - 1
    within = np.lexsort((starts[order], side[order], group))
    return order[within], group[within]


class Aligner:
    """Aligns a byte-level BPE (side A, a definition for the tokenizers library) with a sentencepiece model (side B)."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("a piece of the sentencepiece model spans several words")
        self.size_b = len(pieces)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lone_space = [self.b.piece_to_id("▁")]
        # byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on
        hidden = [*range(33), *range(127, 161), 173]
        self.letters_a = {byte: 256 + k for k, byte in enumerate(hidden)}
        self.marks_a = {mark: self.a.token_to_id(mark) for mark in ".,"}
        self.lengths_a = np.zeros(max(self.a.get_vocab().values()) + 1, dtype=np.int64)
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            self.lengths_a[i] = len(token)
        self.lengths_b = np.array([len(x) for x in self.bytes_b], dtype=np.int64)
        self.names = [f"{i}{mark}" for i in range(max(len(self.lengths_a), self.size_b)) for mark in ",|;"]
        self.known: dict[str, tuple[str, bytes, int]] = {}
        self.letters = 0

    def byte_level_ids(self, words: list[str]) -> list[list[int]]:
        """The A tokens of each word with a space before it; letters with a final mark need no cutting rules."""
        plain = [_LETTERS.fullmatch(word) for word in words]
        other = [e.ids for e in self.a.encode_batch_fast([" " + w for w, m in zip(words, plain) if not m], add_special_tokens=False)]
        rest, tokenize = iter(other), self.a.model.tokenize
        return [[t.id for t in tokenize(" ".translate(self.letters_a) + m[1].encode().decode("latin-1").translate(self.letters_a))]
                + ([self.marks_a[m[2]]] if m[2] else []) if m else next(rest) for m in plain]

    def learn(self, words: list[str]) -> None:
        """Aligns words, each taken with a space before it."""
        of_b = [ids if w else self.lone_space for w, ids in zip(words, self.b.encode(words, num_threads=1))]
        joined = b"".join(map(self.bytes_b.__getitem__, chain.from_iterable(of_b)))
        if joined != " ".join(["", *words]).encode():
            good = []
            for k, (word, ids) in enumerate(zip(words, of_b)):
                if b"".join([self.bytes_b[i] for i in ids]) == b" " + word.encode():
                    good.append(k)
                else:
                    self.known[word] = ("", b"", _UNKNOWN)
            words, of_b = [words[k] for k in good], [of_b[k] for k in good]
        if not words:
            return
        of_a = self.byte_level_ids(words)
        sizes_a, sizes_b = (np.fromiter(map(len, of), np.int64, len(of)) for of in (of_a, of_b))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(of), np.int64, sizes.sum()) for of, sizes in ((of_a, sizes_a), (of_b, sizes_b)))
        ends_a, ends_b = np.cumsum(self.lengths_a[ids_a]), np.cumsum(self.lengths_b[ids_b])
        ids, ends = np.concatenate([ids_a, ids_b]), np.concatenate([ends_a, ends_b])
        side = np.repeat([0, 1], [len(ids_a), len(ids_b)])
        starts = ends - np.concatenate([self.lengths_a[ids_a], self.lengths_b[ids_b]])
        order, group = coalesce_intervals(starts, ends, side)
        ids, side = ids[order], side[order]
        # the last tokens of each side in a group end together
        last = np.ones(len(ids), dtype=bool)
        last[:-1] = (group[1:] != group[:-1]) | (side[1:] != side[:-1])
        links = ids[last & (side == 0)] * self.size_b + ids[last & (side == 1)]
        marks = np.where(~last, 0, np.where(side == 0, 1, 2))
        parts = list(map(self.names.__getitem__, (3 * ids + marks).tolist()))
        stops = np.cumsum(sizes_a + sizes_b)
        groups = (8 * (group[stops - 1] + 1)).tolist()
        packed, at, link = links.astype("<i8").tobytes(), 0, 0
        for word, stop, next_link, count in zip(words, stops.tolist(), groups, (sizes_a * _SIDE + sizes_b).tolist()):
            self.known[word] = ("".join(parts[at:stop]), packed[link:next_link], count)
            at, link = stop, next_link

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, str, bytes]]:
        """For each text: number of A and of B tokens, groups as text, and links."""
        split = [(_WORD_ENDS.split(text) if _WIDE_SPACE.search(text) else text.split(" ")) if text else [] for text in texts]
        if self.letters > CACHED_LETTERS:
            self.known.clear()
            self.letters = 0
        new = list(set().union(*split).difference(self.known))
        if new:
            self.letters += sum(map(len, new)) + 4 * len(new)
            self.learn(new)
        for words in split:
            groups, links, counts = zip(*map(self.known.__getitem__, words)) if words else ((), (), ())
            total = sum(counts)
            yield (*divmod(total, _SIDE), "".join(groups)[:-1], b"".join(links)) if total >= 0 else (0, 0, "", b"")


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """One for each Python worker, kept from task to task."""
    return Aligner(definition, model)


def align_tokens(documents: DataFrame, byte_level_path: str, pieces_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encodes every whole text with two tokenizers and groups the tokens that cover the same bytes.

    Side A encodes a space and the text with a byte-level BPE of the
    tokenizers library, side B the text with a sentencepiece model that adds
    the space itself.  Both files are read on the machine that starts the job.
    Groups end wherever tokens of both sides end, and are written as
    ``a1,a2|b1;a3|b2,b3`` in decimal ids.  ``links`` holds, for each group, the
    A and B token that end together, packed as 64-bit integers a * size of B + b.

    Returns doc_id, n_a, n_b, groups and links, a row for each input row;
    other columns are left out.  Null and empty texts, and texts that the
    sentencepiece model doesn't reproduce, have no tokens.
    """
    with open(byte_level_path, encoding="utf-8") as file:
        definition = file.read()
    with open(pieces_path, "rb") as file:
        model = file.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = aligner(definition, model)
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(first, ROWS_AT_ONCE)
                found = list(zip(*words.align(rows["text"].to_pylist())))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.string()),
                     pa.array(found[3], pa.binary())], names=["doc_id", "n_a", "n_b", "groups", "links"])

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(align, "doc_id long, n_a long, n_b long, groups string, links binary")


def _links(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The links of all rows, and where each row's begin (with the final end); nothing is copied."""
    column = rows["links"].cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], "<i8")[column.offset:column.offset + len(column) + 1] // 8
    data = np.frombuffer(column.buffers()[2] or b"", "<i8", ends[-1])
    return data[ends[0]:], ends - ends[0]


def link_support(aligned: DataFrame, pieces_path: str) -> DataFrame:
    """Replaces ``links`` by how well the whole corpus supports them: n_links, n_best, count_sum.

    A pair's count is the number of links that hold it in all rows; ``n_best``
    counts links with the highest count of their B token, ties included, and
    ``count_sum`` adds up the counts.  ``aligned`` is read twice, so it should be stored.

    Two tokens end together only if the bytes of one end with those of the
    other.  The letters of both vocabularies therefore bound the number of
    different pairs, whatever the corpus, and their counts are sent to every task.
    """
    from sentencepiece import SentencePieceProcessor

    size_b = SentencePieceProcessor(model_file=pieces_path).get_piece_size()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE * 5):
                own, n = np.unique(_links(batch.slice(first, ROWS_AT_ONCE * 5))[0], return_counts=True)
                pairs, at = np.unique(np.concatenate([pairs, own]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

    table = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    order = np.argsort(pairs := table["pair"].to_numpy())
    pairs, counts = pairs[order], table["n"].to_numpy()[order]
    highest = np.zeros(size_b, np.int64)
    np.maximum.at(highest, pairs % size_b, counts)
    sent = aligned.sparkSession.sparkContext.broadcast((pairs, counts, counts == highest[pairs % size_b]))
    kept = [c for c in aligned.columns if c != "links"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = sent.value
        for whole in batches:
            for first in range(0, len(whole), ROWS_AT_ONCE * 5):
                batch = whole.slice(first, ROWS_AT_ONCE * 5)
                links, ends = _links(batch)
                at = np.searchsorted(pairs, links)
                sums = [np.diff(np.concatenate([[0], np.cumsum(x[at])])[ends]) for x in (best, counts)]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(np.diff(ends)), *map(pa.array, sums)],
                                                 names=[*kept, "n_links", "n_best", "count_sum"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in aligned.dtypes if name != "links")
    return aligned.mapInArrow(look_up, f"{schema}, n_links long, n_best long, count_sum long")
