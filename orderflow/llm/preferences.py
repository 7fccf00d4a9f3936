"""A quality classifier that learns from pairs of texts: one preferred, one not.

The Bradley-Terry model gives every text a score, the weighted sum of its
features, so that the preferred one of a pair scores higher with the
probability that the logistic function gives to the difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.hashing import run_hashes, text_pieces, word_hashes
from orderflow.session import cut_lineage

GROUP_ROWS = 4096
"""Labelled texts that are paired with each other, about; each group is one small task."""

RIVALS = 5
"""Pairs that every labelled text takes part in, at least."""

LEAST_RIVALS = 32
"""Texts of the rarer label in each group, about; they join several groups if there are too few."""

KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#*$%&<>@_=+~^",
    "bars": b"|\\/",
    "stops": b".,;:",
    "calls": b"!?",
    "brackets": b"()[]{}\"'",
    "spaces": b" \t\r\x0b\f",
    "lines": b"\n",
}
FEATURES = [*KINDS, "words", "word_bytes", "distinct", "doubled", "repeated", "links"]

_KIND = np.zeros(256, np.int64)
for _k, _chars in enumerate(KINDS.values(), 1):
    _KIND[list(_chars)] = _k


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """The features of whole texts, a matrix for each piece of the column.

    Shares of kinds of characters, size, and how much of a text repeats; all
    are pulled towards zero for short texts, and zero for empty ones.
    """
    for _, rows, data, starts in text_pieces(column):
        size = np.diff(starts)
        of = np.repeat(np.arange(rows), size)
        kinds = np.bincount(of * (len(KINDS) + 1) + _KIND[data], minlength=rows * (len(KINDS) + 1)).reshape(rows, -1)[:, 1:]
        words, _, bounds = word_hashes(data, starts)
        n = np.diff(bounds)
        owner = np.repeat(np.arange(rows), n)
        inside = owner[1:] == owner[:-1]
        doubled = np.bincount(owner[1:][inside & (words[1:] == words[:-1])], minlength=rows)
        runs = run_hashes(words, 5)
        parts = list(zip(bounds.tolist(), bounds[1:].tolist()))
        distinct = np.array([len(np.unique(words[a:b])) for a, b in parts])
        repeated = np.array([max(0, b - a - 4) - len(np.unique(runs[a:max(a, b - 4)])) for a, b in parts])
        links = np.array([data[a:b].tobytes().count(b"://") for a, b in zip(starts.tolist(), starts[1:].tolist())])
        word_bytes = size - kinds[:, -2:].sum(axis=1)
        soft = n + 10
        yield np.column_stack([np.sqrt(kinds / (size + 100)[:, None]), np.log1p(n) / 10, word_bytes / soft / 10, distinct / soft,
                               np.sqrt(doubled / soft), np.sqrt(repeated / soft), np.sqrt(links / soft)])


@dataclass
class PreferenceModel:
    """Weights of the features, and the raw score that separates accepted texts."""

    weights: np.ndarray
    cut: float

    def scores(self, features: np.ndarray, accept: float) -> np.ndarray:
        """Scores from 0 to 1; ``cut`` becomes ``accept``."""
        at_cut = np.log(accept / (1 - accept))
        return 1 / (1 + np.exp(np.clip(self.cut - features @ self.weights - at_cut, -500, 500)))


def preference_pairs(rows: DataFrame, preferred: int, others: int, seed: int = 0) -> DataFrame:
    """Pairs every labelled text with texts of the other kind and returns the gaps between their features.

    ``rows`` has id, good and features, with so many texts of each kind (at
    least one).  Texts meet in random groups.  Where one kind is rare, its
    texts join as many groups as it takes to find rivals for all.
    """
    groups = -(-max(preferred, others) // GROUP_ROWS)
    copies = lambda n: min(groups, -(-LEAST_RIVALS * groups // n))
    of = F.pmod(F.xxhash64(F.lit(seed), "id", "features"), F.lit(groups))
    times = F.when(F.col("good"), copies(preferred)).otherwise(copies(others))
    dealt = (rows.withColumn("copy", F.explode(F.sequence(F.lit(0), times - 1)))
             .withColumn("group", F.pmod(of + F.floor(F.col("copy") * F.lit(groups) / times), F.lit(groups))))

    def pair(table: pa.Table) -> pa.Table:
        features = _matrix(table["features"].combine_chunks())
        kind = table["good"].to_numpy()
        order = np.lexsort((*features.T, table["id"].to_numpy()))
        features, kind = features[order], kind[order]
        good, bad = features[kind], features[~kind]
        draw = np.random.default_rng([seed, table["group"][0].as_py()])
        n = max(len(good), len(bad)) if len(good) and len(bad) else 0
        deal = lambda texts: texts[np.resize(draw.permutation(len(texts)), n)]
        gaps = np.concatenate([np.zeros((0, len(FEATURES))), *(deal(good) - deal(bad) for _ in range(RIVALS if n else 0))])
        return pa.table({"gaps": _lists(gaps)})

    return dealt.select("group", "id", "good", "features").groupBy("group").applyInArrow(pair, "gaps array<double>")


def fit_weights(pairs: DataFrame, penalty: float = 1e-3) -> np.ndarray:
    """Fits the model to all pairs by Newton's method; each step is one sum over the pairs."""
    size = len(FEATURES)
    weights = np.zeros(size)
    for _ in range(25):
        def sums(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + size + size * size)
            for batch in batches:
                gaps = _matrix(batch["gaps"])
                wrong = 1 / (1 + np.exp(np.clip(gaps @ weights, -500, 500)))
                total += np.concatenate([[len(gaps)], gaps.T @ wrong, ((gaps * (wrong * (1 - wrong))[:, None]).T @ gaps).ravel()])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

        found = pairs.mapInArrow(sums, "place long, value double").groupBy("place").sum("value").orderBy("place").collect()
        n, *total = [r[1] for r in found]
        slope = np.array(total[:size]) / n - penalty * weights
        bend = np.array(total[size:]).reshape(size, size) / n + penalty * np.eye(size)
        step = np.linalg.solve(bend, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def value_at(values: DataFrame, rank: int) -> float:
    """The value with so many others before it in ascending order; ``values`` has one column, raw.

    Counts by a thousand ranges find the one that holds it, which is then
    split in turn until a single value is left.
    """
    low, high = values.agg(F.min("raw"), F.max("raw")).first()
    while low < high:
        part = F.least(F.lit(999), F.floor((F.col("raw") - low) / (high - low) * 1000))
        counts = (values.where(F.col("raw").between(low, high)).groupBy(part.alias("part"))
                  .agg(F.count("*").alias("n"), F.min("raw").alias("low"), F.max("raw").alias("high")).orderBy("part").collect())
        for r in counts:
            low, high = r.low, r.high
            if rank < r.n:
                break
            rank -= r.n
    return low


def fit_preferences(rows: DataFrame) -> PreferenceModel:
    """Fits the model to all labelled texts: id, good and features.

    The cut is a quantile of the scores: the share of texts that are not
    preferred lies below it.  With texts of one kind alone there are no
    pairs, and all texts score alike.
    """
    preferred, total = rows.agg(F.count_if("good"), F.count("*")).first()
    others = total - preferred
    if not preferred or not others:
        return PreferenceModel(np.zeros(len(FEATURES)), 0.0 if preferred else 1.0)
    weights = fit_weights(cut_lineage(preference_pairs(rows, preferred, others)))

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_matrix(batch["features"]) @ weights)], names=["raw"])

    values = cut_lineage(rows.select("features").mapInArrow(raw, "raw double"))
    return PreferenceModel(weights, (value_at(values, others - 1) + value_at(values, others)) / 2)


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, len(FEATURES))


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.concatenate([np.zeros((0, len(FEATURES))), *text_features(batch["text"])])
        yield pa.RecordBatch.from_arrays([batch["id"], _lists(rows)], names=["id", "features"])


def rank_by_preference(documents: DataFrame, labels: DataFrame, use_label: Column | None = None, accept: float = 0.7,
                       id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """Scores every text by a model of which texts are preferred.

    ``labels`` has ids with 1 for good and 0 for bad texts; ``use_label`` is a
    condition on the id that says which of them to learn from.  The model is
    fitted on all of them.  Scores depend on the text alone
    and lie between 0 and 1; predicted is 1 from ``accept`` on.

    Null and empty texts are scored like any other, by features that are all
    zero.  Null labels and labels without a text are passed over, rows with
    equal ids are scored one by one, and an empty table gives no rows.

    Returns the id, score and predicted.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = labels.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label")).where("label is not null")
    if use_label is not None:
        known = known.where(use_label)
    stored = cut_lineage(texts.mapInArrow(_features, "id long, features array<double>"))
    model = fit_preferences(cut_lineage(stored.join(known, "id").select("id", (F.col("label") == 1).alias("good"), "features")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(_matrix(batch["features"]), accept)
            yield pa.RecordBatch.from_arrays([batch["id"], scores, (scores >= accept).astype(np.int32)],
                                             names=["id", "score", "predicted"])

    return stored.mapInArrow(score, "id long, score double, predicted int").withColumnRenamed("id", id_column)
