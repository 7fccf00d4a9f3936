"""Language-model scores by a hierarchical Pitman-Yor model of words.

Every word is a customer in the restaurant of the word before it, and each word
has a restaurant of its own.  A table there sends one customer to the parent
restaurant that all share, whose own parent knows every word equally well.
Seating is sampled by Gibbs, and predictions are averaged over samples.

Pairs of words are dealt out to cells, by both words, so that no frequent word
fills a cell.  Whatever concerns a word alone is kept at its desk.  Cells report
their tables to the desks, learn from them what all others have seated, and seat
their pairs anew.  Texts are scored in chunks that ask cells and desks once for
each of their pairs and words.  Answers come in the order of the question, so
that they need not name the words again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.hashing import text_pieces, word_hashes
from orderflow.work import WorkTables

CHUNK_ROWS = 8192
"""Documents that are scored together; their distinct words and texts fit in one task."""

END = np.uint64(0x656E64)
"""Stands for the end of a text, and for what comes before its first word."""

ROUNDS, SWEEPS, BURN_IN, STRENGTH = 3, 8, 3, 1.0

LISTS = {"words": pa.int64(), "befores": pa.int64(), "counts": pa.int64(), "steps": pa.int32(),
         "dishes": pa.float32(), "tables": pa.float32(), "above": pa.float32(), "sums": pa.float64()}
LETTER = ("receiver long, sender long, words array<long>, befores array<long>, counts array<long>, steps array<int>, "
          "dishes array<float>, tables array<float>, above array<float>, sums array<double>")
"""What chunks (from 0 on), cells and desks (below 0) send each other; a letter to oneself is what one keeps."""


@dataclass(frozen=True)
class Grid:
    """Deals pairs of words to side * side cells, and words to as many desks."""

    side: int

    def cells(self, words: np.ndarray, befores: np.ndarray) -> np.ndarray:
        side = np.uint64(self.side)
        return -1 - (words % side * side + befores % side).astype(np.int64)

    def desks(self, words: np.ndarray) -> np.ndarray:
        return -1 - self.side ** 2 - (words % np.uint64(self.side ** 2)).astype(np.int64)

    def at_desk(self) -> Column:
        return F.col("receiver") < -self.side ** 2

    def in_cell(self) -> Column:
        return F.col("receiver").between(-self.side ** 2, -1)


def letters(receivers: np.ndarray | int, senders: np.ndarray | int, bounds: np.ndarray, **lists: np.ndarray) -> pa.RecordBatch:
    """One row for each receiver, with its part of every list; lists that are not given are empty."""
    n = len(bounds) - 1
    return _batch(receivers, senders, n, {x: (values, bounds) for x, values in lists.items()})


def kept(owner: int, **lists: np.ndarray | list) -> pa.RecordBatch:
    """A letter to oneself, whose lists may differ in length."""
    return _batch(owner, owner, 1, {x: (np.asarray(values), [0, len(values)]) for x, values in lists.items()})


def _batch(receivers: np.ndarray | int, senders: np.ndarray | int, n: int, lists: dict) -> pa.RecordBatch:
    columns = [pa.array(np.broadcast_to(x, n).astype(np.int64)) for x in (receivers, senders)]
    for name, kind in LISTS.items():
        values, bounds = lists.get(name, (np.zeros(0), np.zeros(n + 1)))
        values = values.view(np.int64) if values.dtype == np.uint64 else values.astype(kind.to_pandas_dtype())
        columns.append(pa.ListArray.from_arrays(pa.array(np.asarray(bounds, np.int32)), pa.array(values)))
    return pa.RecordBatch.from_arrays(columns, names=["receiver", "sender", *LISTS])


def read(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column one after another, and where each row's begin (with the final end)."""
    column = table[name].combine_chunks()
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy()
    offsets = column.offsets.to_numpy()
    return values.view(np.uint64) if name in ("words", "befores") else values, offsets - offsets[0]


def by_receiver(receivers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal receivers together, the distinct ones, and where each begins in it (with the final end)."""
    order = np.argsort(receivers, kind="stable")
    ordered = receivers[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
    return order, ordered[first], np.append(first, len(ordered))


def answered(replies: pa.Table, name: str, order: np.ndarray) -> np.ndarray:
    """What the receivers of letters that were sent in this order have answered, for each item."""
    values = np.empty(len(order))
    values[order] = read(replies.sort_by("sender"), name)[0]
    return values


def positions(steps: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Undoes :func:`steps_between`."""
    total = np.cumsum(steps, dtype=np.int64)
    return total - np.repeat(np.append(0, total)[bounds[:-1]], np.diff(bounds))


def steps_between(at: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rising positions as differences within each row, which are small and take little space."""
    steps = np.diff(at, prepend=0)
    first = bounds[:-1][np.diff(bounds) > 0]
    steps[first] = at[first]
    return steps


def distinct(values: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values, all from 0 to below ``top``, and where each value stands among them.

    Sorting numbers that hold value and place is much faster than sorting places by value.
    """
    bits = len(values).bit_length()
    if top << bits > 1 << 63:
        return np.unique(values, return_inverse=True)
    packed = np.sort(values << bits | np.arange(len(values)))
    order, ordered = packed & (1 << bits) - 1, packed >> bits
    new = np.append(True, ordered[1:] != ordered[:-1])
    at = np.empty(len(values), np.int64)
    at[order] = np.cumsum(new) - 1
    return ordered[new], at


class ChunkPairs:
    """The tokens of some texts, their distinct words, and the distinct pairs of a word and the one before it."""

    def __init__(self, columns: Iterator[pa.Array]):
        tokens, sizes = [], []
        for column in columns:
            for _, rows, data, starts in text_pieces(column):
                words, _, bounds = word_hashes(data, starts)
                tokens.append(np.insert(words, bounds[1:], END))
                sizes.append(np.diff(bounds) + 1)
        self.sizes = np.concatenate(sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.words, self.word_at = np.unique(np.concatenate(tokens), return_inverse=True)
        before = np.roll(self.word_at, 1)
        before[self.starts] = np.searchsorted(self.words, END)
        pairs, self.pair_at = distinct(self.word_at * len(self.words) + before, len(self.words) ** 2)
        self.word, self.before = np.divmod(pairs, len(self.words))


def ask(documents: DataFrame, grid: Grid) -> DataFrame:
    """Letters of each chunk (chunk, text, learns) to cells and desks: its pairs and words, and how often they stand in training texts."""
    def whole_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
        held, chunk = [], None
        for batch in batches:
            chunks = batch["chunk"].to_numpy()
            _, first = np.unique(chunks, return_index=True)
            for start, end in zip(first, np.append(first[1:], len(chunks))):
                if held and chunks[start] != chunk:
                    yield chunk, pa.Table.from_batches(held)
                    held = []
                chunk = chunks[start]
                held.append(batch.slice(start, end - start))
        if held:
            yield chunk, pa.Table.from_batches(held)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, rows in whole_chunks(batches):
            own = ChunkPairs(rows["text"].chunks)
            learned = np.repeat(rows["learns"].to_numpy(), own.sizes)
            words, befores = own.words[own.word], own.words[own.before]
            order, cells, bounds = by_receiver(grid.cells(words, befores))
            yield letters(cells, chunk, bounds, words=words[order], befores=befores[order],
                          counts=np.bincount(own.pair_at, learned, len(words))[order])
            order, desks, bounds = by_receiver(grid.desks(own.words))
            yield letters(desks, chunk, bounds, words=own.words[order], counts=np.bincount(own.word_at, learned, len(own.words))[order])

    return documents.select("chunk", "text", "learns").mapInArrow(asked, LETTER)


def count(asked: DataFrame, grid: Grid) -> DataFrame:
    """Cells count pairs, desks count words, and both keep what each chunk asked for as positions in their sorted lists.

    Cells keep the counts of all pairs, but the words only of those that occur
    more than once: a pair that occurs once has one table in any case.  They
    report to the desks in how many restaurants a word is served, and how many
    words are served in its own.
    """
    def counted(letter: pa.Table) -> pa.Table:
        owner = letter["receiver"][0].as_py()
        (words, bounds), (befores, _), (seen, _) = (read(letter, x) for x in ("words", "befores", "counts"))
        befores = befores if len(befores) else np.zeros(len(words), np.uint64)
        order = np.lexsort((befores, words))
        words, befores = words[order], befores[order]
        new = np.append(True, (words[1:] != words[:-1]) | (befores[1:] != befores[:-1]))
        at = np.empty(len(order), np.int64)
        at[order] = np.cumsum(new) - 1
        words, befores, counts = words[new], befores[new], np.bincount(at, seen).astype(np.int64)
        result = [letters(owner, letter["sender"].to_numpy(), bounds, steps=steps_between(at, bounds))]
        if owner < -grid.side ** 2:
            result.append(kept(owner, words=words, counts=counts, sums=[counts.sum(), np.count_nonzero(counts), 0, 0]))
        else:
            often, known = counts > 1, counts > 0
            result.append(kept(owner, words=words[often], befores=befores[often], counts=counts,
                               sums=[0, 0, np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)]))
            result.append(report(owner, grid, words[known], befores[known], np.ones(np.count_nonzero(known))))
        return pa.Table.from_batches(result)

    return asked.groupBy("receiver").applyInArrow(counted, LETTER)


def report(cell: int, grid: Grid, words: np.ndarray, befores: np.ndarray, tables: np.ndarray) -> pa.RecordBatch:
    """Letters of a cell to the desks of its words: tables at which the word is served, and tables in its restaurant."""
    names, at = np.unique(np.concatenate([words, befores]), return_inverse=True)
    order, desks, bounds = by_receiver(grid.desks(names))
    dishes, own = (np.bincount(x, tables, len(names)) for x in (at[:len(words)], at[len(words):]))
    return letters(desks, cell, bounds, words=names[order], dishes=dishes[order], tables=own[order])


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Seats the customers of each dish one after another and returns the tables they take.

    ``pull`` is the weight of a new table.  From the seventeenth customer on,
    an eighth of those seated so far come at once and see the same tables.
    """
    tables = np.minimum(customers, 1)
    seated = tables.copy()
    left = np.flatnonzero(customers > seated)
    while len(left):
        now, open_ = seated[left], tables[left]
        come = np.minimum(np.maximum(1, now // 8), customers[left] - now)
        tables[left] = open_ + draw.binomial(come, pull[left] / (now - discount * open_ + pull[left]))
        seated[left] = now + come
        left = left[customers[left] > seated[left]]
    return tables


@dataclass(frozen=True)
class Totals:
    """All tokens and words of the training texts, the discounts, and customers and tables of the parent restaurant."""

    tokens: int
    words: int
    discount: float
    parent_discount: float
    customers: float
    tables: float

    def new_parent_table(self) -> float:
        """The weight of a new table in the parent for one word; one word that was never seen is reckoned with."""
        return (STRENGTH + self.parent_discount * self.tables) / (self.words + 1)

    def parent_share(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """The parent's probability of words with so many customers and tables there."""
        return (customers - self.parent_discount * tables + self.new_parent_table()) / (STRENGTH + self.customers)


def _sums(table: DataFrame, n: int) -> list[float]:
    found = table.where(F.size("sums") > 0).agg(*(F.sum(F.col("sums")[k]) for k in range(n))).first()
    return [x or 0 for x in found]


def _discount(once: float, twice: float) -> float:
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


def open_desks(counted: DataFrame, grid: Grid) -> DataFrame:
    """What desks know before any seating: of each word the count, and dishes and tables if each pair had one table."""
    def opened(letter: pa.Table) -> pa.Table:
        own, reports = _own_and_others(letter)
        words, counts = read(own, "words")[0], read(own, "counts")[0]
        at = np.searchsorted(words, read(reports, "words")[0])
        dishes, tables = (np.bincount(at, read(reports, x)[0], len(words)) for x in ("dishes", "tables"))
        return pa.Table.from_batches([kept(letter["receiver"][0].as_py(), words=words, counts=counts, dishes=dishes, tables=tables,
                                           sums=[dishes.sum(), np.count_nonzero(dishes == 1), np.count_nonzero(dishes == 2)])])

    return counted.where(grid.at_desk() & (F.col("sender") < 0)).groupBy("receiver").applyInArrow(opened, LETTER)


def _own_and_others(letter: pa.Table) -> tuple[pa.Table, pa.Table]:
    own = pc.equal(letter["sender"], letter["receiver"])
    return letter.filter(own), letter.filter(pc.invert(own))


def add_up(desks: DataFrame, reports: DataFrame, totals: Totals, seed: int, samples: int) -> DataFrame:
    """Desks add up the reports of tables beyond the first of each pair and seat their words in the parent.

    Each cell learns what all others have seated.  Chunks, whose questions may
    stand among the rows of ``desks``, learn the count of a word as well.
    """
    def added(letter: pa.Table, reports: pa.Table) -> pa.Table:
        own, asked = _own_and_others(letter)
        owner = own["receiver"][0].as_py()
        words, counts = read(own, "words")[0], read(own, "counts")[0]
        names, bounds = read(reports, "words")
        at = np.searchsorted(words, names)
        more = {x: read(reports, x)[0] for x in ("dishes", "tables")}
        known = {x: read(own, x)[0] + np.bincount(at, more[x], len(words)) for x in more}
        draw = np.random.default_rng([seed, -owner])
        customers, pull = np.rint(known["dishes"]).astype(np.int64), np.full(len(words), totals.new_parent_table())
        above = sum(seat(customers, pull, totals.parent_discount, draw) for _ in range(samples)) / samples
        result = [kept(owner, sums=[known["dishes"].sum(), above.sum()]),
                  letters(reports["sender"].to_numpy(), owner, bounds, above=above[at], **{x: known[x][at] - more[x] for x in more})]
        if len(asked):
            steps, bounds = read(asked, "steps")
            at = positions(steps, bounds)
            result.append(letters(asked["sender"].to_numpy(), owner, bounds, counts=counts[at], above=above[at], **{x: known[x][at] for x in known}))
        return pa.Table.from_batches(result)

    return desks.groupBy("receiver").cogroup(reports.groupBy("receiver")).applyInArrow(added, LETTER)


def seat_pairs(cells: DataFrame, replies: DataFrame, totals: Totals, grid: Grid, seed: int, sweeps: int) -> DataFrame:
    """Cells sample the tables of their pairs by Gibbs, given what all others have seated, and report those beyond the first.

    In each sweep the customers of a pair leave, with those they sent to the
    parent, and are seated anew.  Chunks, whose questions may stand among the
    rows of ``cells``, get the weight that its own tables give each pair.
    """
    def seated(letter: pa.Table, replies: pa.Table) -> pa.Table:
        own, asked = _own_and_others(letter)
        owner = own["receiver"][0].as_py()
        words, befores, counts = (read(own, x)[0] for x in ("words", "befores", "counts"))
        often = counts > 1
        customers, n = counts[often], len(words)
        names, at = np.unique(np.concatenate([words, befores]), return_inverse=True)
        word, before = at[:n], at[n:]
        order, _, _ = by_receiver(grid.desks(names))
        dishes, rooms, above = (answered(replies, x, order) for x in ("dishes", "tables", "above"))
        draw = np.random.default_rng([seed, -owner])
        tables, mean = np.ones(n, np.int64), np.zeros(n)
        for sweep in range(sweeps):
            others = (dishes + np.bincount(word, tables - 1, len(names)))[word] - tables
            room = STRENGTH + totals.discount * (rooms + np.bincount(before, tables - 1, len(names)))[before]
            tables = seat(customers, room * totals.parent_share(others, np.minimum(above[word], others)), totals.discount, draw)
            if sweep >= BURN_IN:
                mean += tables / (sweeps - BURN_IN)
        result = [report(owner, grid, words, befores, mean - 1)]
        if len(asked):
            weights = counts - totals.discount * (counts > 0)
            weights[often] = customers - totals.discount * mean
            steps, bounds = read(asked, "steps")
            result.append(letters(asked["sender"].to_numpy(), owner, bounds, tables=weights[positions(steps, bounds)]))
        return pa.Table.from_batches(result)

    return cells.groupBy("receiver").cogroup(replies.groupBy("receiver")).applyInArrow(seated, LETTER)


def fit(asked: DataFrame, grid: Grid, work: WorkTables) -> tuple[DataFrame, DataFrame, Totals]:
    """Learns the model and answers all chunks: letters with the weights of their pairs, and letters about their words."""
    own = F.col("sender") == F.col("receiver")
    counted = work.keep(count(asked, grid), free_shuffles=True)
    tokens, words, once, twice = _sums(counted, 4)
    desks = work.keep(open_desks(counted, grid), free_shuffles=True)
    customers, single, double = _sums(desks, 3)
    totals = Totals(int(tokens), int(words), _discount(once, twice), _discount(single, double), customers, words)
    cells = counted.where(grid.in_cell())

    def first_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = pa.Table.from_batches([batch.slice(k, 1)])
                words, befores = read(row, "words")[0], read(row, "befores")[0]
                yield report(batch["receiver"][k].as_py(), grid, words, befores, np.zeros(len(words)))

    reports = cells.where(own).mapInArrow(first_reports, LETTER)
    for number in range(ROUNDS + 1):
        last = number == ROUNDS
        replies = work.keep(add_up(desks, reports, totals, number, 1), free_shuffles=True)
        totals = replace(totals, **dict(zip(("customers", "tables"), _sums(replies, 2))))
        # sums over all words vary little, so that one sample is enough until the last round
        seated = work.keep(seat_pairs(cells if last else cells.where(own), replies.where(grid.in_cell()), totals, grid, number,
                                      SWEEPS if last else BURN_IN + 1), free_shuffles=True)
        reports = seated.where(grid.at_desk())
    asking = desks.unionByName(counted.where(grid.at_desk() & (F.col("sender") >= 0)))
    replies = work.keep(add_up(asking, reports, totals, ROUNDS + 1, SWEEPS - BURN_IN), free_shuffles=True)
    totals = replace(totals, **dict(zip(("customers", "tables"), _sums(replies, 2))))
    return seated.where("receiver >= 0"), replies.where("receiver >= 0"), totals


def language_model_scores(documents: DataFrame, training: Column, work: WorkTables, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scores every whole text by a model learned from the documents for which ``training`` holds.

    Tokens are words (A to Z lower-cased) and one end of text; words whose
    64-bit hashes agree count as one.  Returns, for each row, doc_id, n_tokens,
    n_known (tokens seen in training), train_tokens (all tokens in training),
    base_score (log10 probability by word counts alone, 0.1 added to each) and
    score (by the model).  Other columns are left out.

    Null and empty texts consist of their end.  A null ``training`` counts as
    false.  Without any training text all words are equally unknown.
    ``documents`` is read twice and must give its rows in the same order.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                            F.coalesce(training, F.lit(False)).alias("learns"),
                            F.floor(F.monotonically_increasing_id() / CHUNK_ROWS).alias("chunk"))
    grid = Grid(math.ceil(math.sqrt(2 * documents.count() / CHUNK_ROWS)) or 1)
    weights, known, totals = fit(ask(rows, grid), grid, work)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch["text"].to_pylist()]
            packed = [pa.compress(t, "zstd", asbytes=True) if t else b"" for t in texts]
            yield pa.RecordBatch.from_arrays([batch["chunk"], batch["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(packed, pa.binary())],
                                             names=["chunk", "doc_id", "size", "packed"])

    def score(texts: pa.Table, replies: pa.Table) -> pa.Table:
        sizes, packed = texts["size"].to_pylist(), texts["packed"].to_pylist()
        own = ChunkPairs(pa.array([pa.decompress(p, n, "zstd", asbytes=True) if n else b"" for p, n in zip(packed[k:k + 500], sizes[k:k + 500])],
                                  pa.large_binary()).cast(pa.large_string()) for k in range(0, len(sizes), 500))
        of_cells = pc.greater_equal(replies["sender"], -grid.side ** 2)
        order, _, _ = by_receiver(grid.cells(own.words[own.word], own.words[own.before]))
        weight = answered(replies.filter(of_cells), "tables", order)
        order, _, _ = by_receiver(grid.desks(own.words))
        counts, dishes, tables, above = (answered(replies.filter(pc.invert(of_cells)), x, order) for x in ("counts", "dishes", "tables", "above"))
        parent = totals.parent_share(dishes, above)
        chances = (weight + (STRENGTH + totals.discount * tables)[own.before] * parent[own.word]) / (STRENGTH + counts[own.before])
        base = np.log10((counts + 0.1) / (totals.tokens + 0.1 * (totals.words + 1)))
        n_known, base, scores = (np.add.reduceat(x, own.starts) for x in (
            (counts > 0).astype(np.int64)[own.word_at], base[own.word_at], np.log10(chances)[own.pair_at]))
        return pa.table({"doc_id": texts["doc_id"], "n_tokens": own.sizes, "n_known": n_known, "train_tokens": np.full(len(scores), totals.tokens),
                         "base_score": base, "score": scores})

    sent = rows.select("chunk", "doc_id", "text").mapInArrow(pack, "chunk long, doc_id long, size long, packed binary")
    return sent.groupBy("chunk").cogroup(weights.unionByName(known).groupBy("receiver")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
