"""Spelling variants against all words that single edits lead to, on words made up for the tests."""

import collections
import random
import re
import zlib

from orderflow.llm import jobs
from orderflow.llm.spelling import count_words, spelling_variants
from orderflow.work import WorkTables


def neighbours(counts):
    """For each word the words it becomes by dropping a letter, or that become equal to it when one letter each is hidden."""
    near, hidden = collections.defaultdict(set), collections.defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            hidden[word[:i], word[i + 1:]].add(word)
            shorter = word[:i] + word[i + 1:]
            if shorter in counts:
                near[word].add(shorter)
                near[shorter].add(word)
    for alike in hidden.values():
        for word in alike:
            near[word] |= alike - {word}
    return near


def variants(counts):
    """The same result, word by word."""
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = neighbours(counts)
    forms = {}
    for word in counts:
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    found = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        found.add((word, form, root, counts[word], len(near[word]), counts.get(form)))
    return found


def test_variants_among_random_words(spark, work):
    draw = random.Random(5)
    words = {"".join(draw.choices(letters, k=draw.randrange(3, 9))) for letters in ("ab", "abc", "aé", "abcdefgh", "aaaab") for _ in range(350)}
    counts = {w: draw.choice([1, 3, 3, 4, 7, 20, 60, 200]) for w in sorted(words)}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), work)
    assert {tuple(r) for r in found.collect()} == variants(counts)
    assert spelling_variants(spark.createDataFrame([], "word string, n long"), work).collect() == []


def test_words_of_odd_rows(spark):
    rows = [(None, "Ab1ab É", 0), (1, None, 0), (1, "", 0), (2, "中ab AB×b ab�", 0), (2, "x" * 5000, 0)]
    found = {r.word: r.n for r in count_words(spark.createDataFrame(rows, "doc_id long, text string, n int")).collect()}
    assert found == {"ab": 4, "É": 1, "ab×b": 1, "x" * 5000: 1}


def test_variants_in_documents(spark, odd):
    counts = collections.Counter()
    for r in spark.read.parquet(f"{odd}/documents.parquet").collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{r.doc_id}:{word}".encode())
            counts[word if h % 97 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    expected = variants(counts)
    assert {tuple(r) for r in jobs.word_variants(spark, odd).collect()} == expected and any(form for _, form, *_ in expected)


def test_words_are_never_broadcast(spark, work):
    plans = []

    class Recorded(WorkTables):
        def keep(self, df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return super().keep(df)

    words = spark.range(300).selectExpr("concat('abcde', char(97 + id % 26), char(97 + id div 26)) as word", "id + 3 as n")
    found = spelling_variants(words, Recorded(spark, "recorded"))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)
