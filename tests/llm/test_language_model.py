"""Language-model scores: counts against a word-by-word version, and held-out texts made up for the tests."""

import collections
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from orderflow.llm import jobs
from orderflow.llm.language_model import STRENGTH, ChunkPairs, Grid, answered, ask, by_receiver, fit, language_model_scores, seat


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_counts_and_held_out_scores_of_documents(spark, odd):
    texts = {r.doc_id: tokens(r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = collections.Counter(t for i, text in texts.items() if not held_out[i] for t in text)
    total = sum(counts.values())
    rows = jobs.language_scores(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(own), sum(t in counts for t in own), total)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_order_of_words_counts_and_chances_add_up(spark, work):
    draw = random.Random(1)
    after = {"a": "bbbc", "b": "ccca", "c": "aaab"}

    def text(n):
        words = ["a"]
        while len(words) < n:
            words.append(draw.choice(after[words[-1]]))
        return " ".join(words)

    rows = [(i, text(200), True) for i in range(50)] + [(100, "a b c a b c", False), (101, "a c b a c b", False)]
    table = spark.createDataFrame(rows, "doc_id long, text string, learns boolean")
    found = {r.doc_id: r for r in language_model_scores(table, F.col("learns"), work).collect()}
    assert found[100].score > found[101].score + 1.5 and abs(found[100].base_score - found[101].base_score) < 1e-9


def test_chances_of_all_words_add_up(spark, work):
    draw = random.Random(2)
    rows = [(0, " ".join(draw.choices([f"w{i}" for i in range(3000)], [1 / (i + 1) for i in range(3000)], k=2000)), True) for _ in range(40)]
    grid = Grid(3)
    weights, known, totals = fit(ask(spark.createDataFrame(rows, "chunk long, text string, learns boolean").coalesce(1), grid), grid, work)
    own = ChunkPairs([pa.array([text for _, text, _ in rows])])
    order = by_receiver(grid.desks(own.words))[0]
    counts, dishes, tables, above = (answered(known.toArrow(), x, order) for x in ("counts", "dishes", "tables", "above"))
    parent = totals.parent_share(dishes, above).sum() + totals.parent_share(0, 0)
    assert abs(parent - 1) < 0.0001
    weight = answered(weights.toArrow(), "tables", by_receiver(grid.cells(own.words[own.word], own.words[own.before]))[0])
    chances = (np.bincount(own.before, weight, len(own.words)) + (STRENGTH + totals.discount * tables) * parent) / (STRENGTH + counts)
    assert len(chances) > 2000 and abs(chances - 1).max() < 0.0001


def test_every_word_has_a_restaurant_of_its_own(spark, work):
    n = 700
    rows = [(i, f"first{i} second{i}", learns) for i in range(n) for learns in [True] * 5 + [False]]
    table = spark.createDataFrame(rows, "doc_id long, text string, learns boolean")
    found = [r.score for r in language_model_scores(table, F.col("learns"), work).collect()]
    # the first word is one of n, and what follows is certain but for the share of words never seen there
    assert len(found) == 6 * n and min(found) > math.log10(0.5 / n)


def test_odd_rows(spark, work):
    rows = [(None, None, None), (1, "", True), (1, "x", None), (2, "One one", True)]
    table = spark.createDataFrame(rows, "doc_id long, text string, learns boolean").withColumn("score", F.lit("old"))
    found = sorted((r.n_tokens, r.n_known, r.train_tokens) for r in language_model_scores(table, F.col("learns"), work).collect())
    assert found == [(1, 1, 4), (1, 1, 4), (2, 1, 4), (3, 3, 4)]
    assert all(r.score == r.base_score == r.n_known == 0 for r in language_model_scores(table, F.lit(False), work).collect())
    assert language_model_scores(table.limit(0), F.col("learns"), work).collect() == []


def test_tables_follow_the_seating_rule():
    draw, n, pull, discount = np.random.default_rng(0), 60, 0.7, 0.4
    expected = 1.0
    for seated in range(1, n):  # the expected number of tables, customer by customer
        expected += pull / (seated - discount * expected + pull)
    tables = seat(np.full(20_000, n), np.full(20_000, pull), discount, draw)
    assert abs(tables.mean() - expected) < 0.1 and tables.min() >= 1
