"""Byte-level BPE encoding and decoding of text columns.

A text is cut into pieces without regular expressions.  Every code point has
a class, and every class a transition function between the few states of the
cutting rules.  Composing such functions is associative, so equal blocks of a
batch are scanned side by side, their functions are combined, and a second
scan finds each piece's start.  The pieces then go through cached pair
merging.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.hashing import text_pieces

CACHED_PIECES = 100_000
"""Merged pieces that one Python worker remembers before it starts afresh."""

BATCH_ROWS = 250
"""Rows that are encoded or decoded at a time, which bounds what a worker holds besides one long text."""

NO_MERGE = 1 << 30

# classes of code points; SHORT and LONG are apostrophes that open 's 't 'm 'd and 're 've 'll
LETTER, NUMBER, OTHER, BLANK, SPACE, SHORT, LONG, END = range(8)
# states: what the last code point leaves open for the next one
FRESH, AFTER_BLANK, IN_LETTERS, IN_NUMBERS, IN_OTHER, ONE_MORE, TWO_MORE = range(7)

WHITE_SPACE = [9, 10, 11, 12, 13, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _rules() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether a piece starts, by class * 8 + state.  White space has its own rule for starts."""
    step = np.zeros((8, 8), np.uint8)
    start = np.zeros((8, 8), bool)
    for kind, state in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHER), (SHORT, IN_OTHER), (LONG, IN_OTHER)):
        step[kind] = state
        start[kind] = True
        start[kind, [AFTER_BLANK, state]] = False
    for kind, state in ((SHORT, ONE_MORE), (LONG, TWO_MORE)):
        opens = start[kind]
        step[kind, opens] = state
    step[LETTER, [ONE_MORE, TWO_MORE]] = FRESH, ONE_MORE
    start[LETTER, [ONE_MORE, TWO_MORE]] = False
    step[BLANK] = AFTER_BLANK
    return step.ravel(), start.ravel()


STEP, START = _rules()
_STATES = np.arange(8, dtype=np.uint8)


@cache
def _class_table() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = SPACE
    table[32] = BLANK
    return table


def _classes(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of every code point; ``ends`` are the places of the separators between texts."""
    kinds = _class_table()[points]
    kinds[ends] = END
    quotes = np.flatnonzero(points == ord("'"))
    if len(quotes):
        after = np.concatenate([points, np.zeros(2, points.dtype)])
        one, two = after[quotes + 1], after[quotes + 2]
        kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        kinds[quotes[pairs]] = LONG
    return kinds


def piece_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Marks the code points with which a piece (or a separator) starts."""
    kinds = _classes(points, ends)
    blocks = max(1, int(len(kinds) ** 0.5) // 4)
    width = -(-len(kinds) // blocks)
    grid = np.full(blocks * width, END, np.uint8)
    grid[:len(kinds)] = kinds
    grid = np.ascontiguousarray(grid.reshape(blocks, width).T) * np.uint8(8)

    functions = np.tile(_STATES, (blocks, 1))
    for row in grid:
        functions = STEP[row[:, None] + functions]
    reach = 1
    while reach < blocks:  # each block's function becomes that of all blocks up to it
        functions[reach:] = np.take_along_axis(functions[reach:], functions[:-reach], axis=1)
        reach *= 2
    state = np.concatenate([[np.uint8(FRESH)], functions[:-1, FRESH]])
    starts = np.empty(grid.shape, bool)
    for at, row in enumerate(grid):
        row = row + state
        starts[at] = START[row]
        state = STEP[row]
    starts = starts.T.ravel()[:len(kinds)]

    # a run of white space is one piece, but its last character goes by itself or with what follows
    space = (kinds == BLANK) | (kinds == SPACE)
    first = space.copy()
    first[1:] &= ~space[:-1]
    last = space.copy()
    last[:-1] &= ~space[1:] & (kinds[1:] != END)
    return starts | first | last | (kinds == END)


def _merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merges the neighbours of lowest rank, leftmost first, until none are left."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    end = list(range(1, size + 1))  # of the part that starts here; 0 once it is merged away
    before = list(range(-1, size - 1))
    queue = [(ranks[pair], i, i + 2) for i in range(size - 1) if (pair := piece[i:i + 2]) in ranks]
    heapq.heapify(queue)
    while queue:
        _, at, to = heapq.heappop(queue)
        middle = end[at]
        if not middle or middle >= size or end[middle] != to:
            continue
        end[at], end[middle] = to, 0
        if to < size:
            before[to] = at
            if (pair := piece[at:end[to]]) in ranks:
                heapq.heappush(queue, (ranks[pair], at, end[to]))
        if (left := before[at]) >= 0 and (pair := piece[left:to]) in ranks:
            heapq.heappush(queue, (ranks[pair], left, to))
    return [ranks[piece[at:to]] for at, to in enumerate(end) if to]


class Vocabulary:
    """Token bytes by id, and cached merging by rank.

    The tables for merging are made when a text is first encoded, so a worker
    that only decodes does without them.
    """

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.cached: dict[bytes, bytes] = {}

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of ids that merge, as one number each and in order, and what they merge into."""
        ranks, size = self.ranks, len(self.sizes)
        found = ((ranks[token[:cut]] * size + ranks[token[cut:]], rank) for token, rank in ranks.items()
                 for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks)
        pairs, merged = np.fromiter(found, np.dtype((np.int64, 2))).T
        order = np.argsort(pairs)
        return pairs[order], merged[order]

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids that pairs of ids merge into, or NO_MERGE."""
        pairs, merged = self.merges
        keys = left * len(self.sizes) + right
        at = np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)
        return np.where(pairs[at] == keys, merged[at], NO_MERGE)

    def _merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """Merges pairs in many short pieces at once, one merge in every piece a round."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        pair = np.full(len(ids), NO_MERGE)  # what each id and the next one of its piece merge into
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        pair[inner] = self._joined(ids[inner], ids[inner + 1])
        done = []
        while len(ids):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat((pair << 32) | np.arange(len(ids)), first)
            open_ = best >> 32 != NO_MERGE
            at = best[open_] & 0xFFFFFFFF
            ids[at] = pair[at]
            keep = np.repeat(open_, np.diff(first, append=len(ids)))
            done.append((owner[~keep], ids[~keep]))
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            owner, ids, pair = owner[keep], ids[keep], pair[keep]
            for left in (at, at[at > 0] - 1):
                more = left[left < len(ids) - 1]
                pair[left] = NO_MERGE
                more = more[owner[more] == owner[more + 1]]
                pair[more] = self._joined(ids[more], ids[more + 1])
        owner, ids = map(np.concatenate, zip(*done))
        packed = ids[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(owner, minlength=len(pieces)) * 4).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, pieces: set[bytes]) -> None:
        """Puts the ids of new pieces into the cache."""
        short = [p for p in pieces if len(p) <= 64]
        if short:
            self.cached.update(zip(short, self._merge_all(short)))
        self.cached.update((p, np.array(_merge(p, self.ranks), "<u4").tobytes()) for p in pieces if len(p) > 64)

    def encode(self, column: pa.Array) -> Iterator[bytes]:
        """The ids of each text, packed as little-endian 32-bit integers."""
        for _, rows, data, starts in text_pieces(column):
            joined = np.insert(data, starts[1:], 0)  # a separator after every text
            begins = np.flatnonzero((joined & 0xC0) != 0x80)
            ends = np.searchsorted(begins, starts[1:] + np.arange(rows))
            text = joined.tobytes()
            points = np.frombuffer(text.decode("utf-8").encode("utf-32-le"), np.uint32)
            marks = np.flatnonzero(piece_starts(points, ends))
            at = begins[marks].tolist()
            pieces = list(map(text.__getitem__, map(slice, at, [*at[1:], len(text)])))
            if len(self.cached) > CACHED_PIECES:
                self.cached.clear()
            self._learn(set(pieces).difference(self.cached))
            low = 0
            for high in np.searchsorted(marks, ends).tolist():
                yield b"".join(map(self.cached.__getitem__, pieces[low:high]))
                low = high + 1

    def offsets(self, ids: bytes) -> bytes:
        """Where each token starts in the text's bytes, packed as little-endian 64-bit integers."""
        sizes = self.sizes[np.frombuffer(ids, "<u4")]
        return (np.cumsum(sizes) - sizes).astype("<i8").tobytes()

    def decode(self, ids: bytes, offsets: bytes) -> bytes:
        """The bytes of the tokens: each goes to its offset."""
        ids, offsets = np.frombuffer(ids, "<u4"), np.frombuffer(offsets, "<i8")
        sizes = self.sizes[ids]
        from_to = np.repeat(self.begins[ids] - offsets, sizes)
        from_to += np.arange(len(from_to))
        return self.bytes[from_to].tobytes()


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    """One vocabulary for each Python worker, kept from task to task."""
    return Vocabulary(rank_file)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, rank_path: str, text_column: str = "text") -> DataFrame:
    """Adds the token ids of every whole text and the offset of each token.

    ``rank_path`` is a file of base64 tokens with their ranks, on the machine
    that starts the job.  Special tokens are ordinary text.  A null or empty
    text has no ids.  All columns and rows stay as they are; the new columns
    ids (little-endian unsigned 32-bit) and offsets (little-endian 64-bit, in
    bytes of the text) are binary and replace columns of those names.
    """
    ranks = _read(rank_path)
    kept = documents.drop("ids", "offsets")
    at, names = kept.columns.index(text_column), [*kept.columns, "ids", "offsets"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks)
        for batch in _small(batches):
            ids = list(words.encode(batch.column(at)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.binary()), pa.array(map(words.offsets, ids), pa.binary())],
                names=names)

    schema = kept.withColumns({"ids": F.lit(None).cast("binary"), "offsets": F.lit(None).cast("binary")}).schema
    return kept.mapInArrow(encode, schema)


def decode_tokens(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Adds the bytes that the columns ids and offsets stand for, as the binary column decoded.

    Rows without ids or offsets get null; all other columns stay.
    """
    ranks = _read(rank_path)
    kept = encoded.drop("decoded")
    ids_at, offsets_at = kept.columns.index("ids"), kept.columns.index("offsets")
    names = [*kept.columns, "decoded"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks)
        for batch in _small(batches):
            pairs = zip(batch.column(ids_at).to_pylist(), batch.column(offsets_at).to_pylist())
            decoded = [None if ids is None or offsets is None else words.decode(ids, offsets) for ids, offsets in pairs]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=names)

    return kept.mapInArrow(decode, kept.withColumn("decoded", F.lit(None).cast("binary")).schema)
