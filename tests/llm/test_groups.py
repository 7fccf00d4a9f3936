"""Links between texts and vectors against comparisons of all pairs."""

import itertools
import random
import re

import numpy as np
import pytest

from orderflow.llm import near_vectors as vectors
from orderflow.llm import similar_texts as texts
from orderflow.operators.components import connected_components


def components(ids, links):
    above = {i: i for i in ids}

    def top(x):
        while above[x] != x:
            x = above[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        above[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def test_components_of_chains_stars_and_circles(spark, work):
    edges = [(i, i + 1) for i in range(100, 300)] + [(5, i) for i in range(400, 450)] + [(7, 8), (8, 9), (9, 7), (9, 9), (7, 8), (1, 1)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), work).collect()
    expected = components({x for e in edges for x in e} - {1}, edges[:-1])
    assert {r.id: r.component for r in found} == expected and len(found) == len(expected)


def test_no_edges_have_no_components(spark, work):
    assert connected_components(spark.createDataFrame([], "a long, b long"), work).collect() == []


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("n, threshold, counted, frequent", [(3, 90, 1.5, 2000), (5, 80, 1.5, 2000), (2, 60, 0.5, 5), (1, 75, 0, 3)])
def test_similar_texts_match_all_pairs(spark, work, monkeypatch, n, threshold, counted, frequent):
    monkeypatch.setattr(texts, "COUNTED", counted)
    monkeypatch.setattr(texts, "FREQUENT_SHARE", frequent)
    monkeypatch.setattr(texts, "GROUP_SIZE", 3)
    draw = random.Random(n)
    words = [f"w{i}" for i in range(30)] + ["é", "The", "the"]
    rows = []
    for _ in range(25):  # families of copies with few changes
        base = draw.choices(words, k=draw.choice([2, 8, 30, 60]))
        for _ in range(draw.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append((draw.randrange(10**12), draw.choice([" ", "\n", " \t"]).join(copy)))
    rows += [(1, None), (2, ""), (3, " \n"), (4, "a b"), (5, "A  b"), (6, "a"), (7, "x " * 3000)]
    table = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, id string, n long")
    sets = {i: shingles(t, n) for i, t in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])]
    expected = components(sets, links)
    found = texts.similar_texts(table, work, n, threshold).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(sets[i]), expected[i]) for i in sets}


def test_similar_texts_of_rows_without_or_with_equal_ids(spark, work):
    rows = [(None, "a b c"), (9, "a b c"), (9, "q r s"), (4, "q r s"), (4, "q r s")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = texts.similar_texts(table, work, 3, 90).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found if r.doc_id) == [(4, 4), (4, 4), (9, 4), (9, 4)]
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert texts.similar_texts(table.limit(0), work).collect() == []


@pytest.mark.parametrize("block", [2000, 16])
def test_near_vectors_match_all_pairs(spark, work, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    draw = np.random.default_rng(1)
    rows = []
    for _ in range(40):
        centre = draw.standard_normal(16)
        for _ in range(draw.choice([1, 2, 9])):
            rows.append(((centre + draw.standard_normal(16) * draw.choice([0, 0.05, 0.15])) * draw.choice([1.0, 2.0])).tolist())
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 0.0], [1.0, 0.0], rows[0], rows[0]]
    table = [(i, v, None if i % 50 == 49 else i % 2 if i < 40 else 0) for i, v in enumerate(rows)]
    found = vectors.near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int"), work).collect()
    usable = {i: np.array(v) for i, v, label in table if v and label is not None and None not in v and np.isfinite(v).all() and any(v)}
    links = [(a, b) for a, b in itertools.combinations(usable, 2) if table[a][2] == table[b][2] and len(usable[a]) == len(usable[b])
             and usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= 0.98]
    expected = components(range(len(rows)), links)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (sum(i in link for link in links), expected[i], expected[i] == i) for i in range(len(rows))}
    assert len(found) == len(rows)


def test_no_vectors(spark, work):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), work).collect() == []
