"""Quality rules, scores, passages and the source mix, on texts made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.llm import jobs
from orderflow.llm.mixing import mix_sources, repetition_rates
from orderflow.llm.preferences import FEATURES, preference_pairs, rank_by_preference, value_at
from orderflow.llm.repeated_spans import capitals, remove_repeated_spans, sentence_ends
from orderflow.llm.text_outliers import text_outliers


def counts(text):
    """The statistics, word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_statistics_and_rules_on_documents(spark, odd, work):
    table = spark.read.parquet(f"{odd}/documents.parquet")
    texts = {r.doc_id: r.text for r in table.collect()}
    found = text_outliers(table, work).collect()
    assert len(found) == len(texts)
    for r in found:
        assert tuple(r)[1:6] == counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_junk_is_an_outlier_and_clean_texts_are_kept(spark, odd, work):
    labels = spark.read.parquet(f"{odd}/labels.parquet").where("quality is not null")
    judged = text_outliers(spark.read.parquet(f"{odd}/documents.parquet"), work).where("not base_failed").join(labels, "doc_id")
    shares = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[1] == 1 and shares[0] < 0.1


def test_rules_on_odd_rows(spark, work):
    rows = [(1, None, None, None), (2, "", "en", "s"), (3, "a b\n" * 3, "en", None), (3, "one two three four five six seven eight nine ten", None, "s")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = sorted((r.doc_id, r.n_words, r.kept) for r in text_outliers(table, work).collect())
    assert found == [(1, 0, False), (2, 0, False), (3, 6, False), (3, 10, True)]
    assert text_outliers(table.limit(0), work).collect() == []


def test_scores_of_held_out_documents(spark, sf01):
    scores = jobs.quality_scores(spark, sf01)
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    pairs = scores.where("held_out").join(labels, "doc_id").select("quality", "score").collect()
    good, bad = ([r.score for r in pairs if r.quality == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) > 0.97 * len(good) * len(bad) > 0
    assert scores.where("score is null or score < 0 or score > 1 or predicted != int(score >= 0.7)").isEmpty()


def test_scores_without_usable_labels(spark):
    table = spark.createDataFrame([(1, None), (2, ""), (3, "some text")], "doc_id long, text string")
    for labels in ([], [(3, 1)], [(9, 0), (2, None)]):
        found = rank_by_preference(table, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
        assert len({r.score for r in found}) == 1 and len(found) == 3
    assert rank_by_preference(table.limit(0), spark.createDataFrame([(3, 1)], "doc_id long, quality int")).collect() == []


PASSAGE = "Rain fell on the old harbour all night. Nobody saw the boats leave before dawn. Two of them came back empty. The third was found in May."


def test_sentence_ends_and_capitals_are_found_for_a_whole_batch():
    end = re.compile(rb"[.!?]+[\"')\]]*(?=[\x20\x09-\x0D])|\xe3\x80\x82|\xef\xbc[\x81\x9f]|\n")
    capital = re.compile(rb"(?<=[\x20\x09-\x0D])(?=[A-Z]|\xc3[\x80-\x9e])")
    draw = random.Random(3)
    for size in [0, 1, 2, 3, *range(4, 400)]:
        text = "".join(draw.choices(".!?\"')] \n\tAbÄé。！？一", k=size)).encode()  # garbled on purpose, made up for the test
        data = np.frombuffer(text, np.uint8)
        assert sorted({*sentence_ends(data).tolist()}) == sorted({m.end() for m in end.finditer(text)})
        assert capitals(data).tolist() == [m.end() for m in capital.finditer(text)]


def test_repeated_passages_stay_only_where_they_are_first(spark, work):
    texts = {1: f"My notes begin here. {PASSAGE} And they end.", 2: f"half a sentence {PASSAGE} More é text.", 3: PASSAGE, 4: None, 5: "",
             6: "Short one. Short two. Short three.", 7: "Short one. Short two. Short three."}
    rows = [(i, t, "kept", -1) for i, t in texts.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, run string, removed_bytes int")
    found = {r.doc_id: r.text for r in remove_repeated_spans(table, work).collect()}
    assert found == texts | {2: "half a sentence  More é text.", 3: ""}
    assert remove_repeated_spans(table.limit(0), work).collect() == []


def test_passage_within_one_text_and_without_ids(spark, work):
    table = spark.createDataFrame([(None, PASSAGE), (1, f"{PASSAGE}\n{PASSAGE}")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in remove_repeated_spans(table, work).collect()}
    assert found[None] == PASSAGE and not found[1].strip()


def without_long_repeats(texts, n=51):
    """The words that are left when every run of n words that came before is removed."""
    seen, left = {}, []
    for t, words in enumerate(texts):
        covered = set()
        for i in range(len(words) - n + 1):
            if seen.setdefault(tuple(words[i:i + n]), (t, i)) != (t, i):
                covered.update(range(i, i + n))
        left.append([w for i, w in enumerate(words) if i not in covered])
    return left


@pytest.mark.parametrize("gap", [" ", ""])
def test_long_passages_that_begin_and_end_inside_a_sentence(spark, work, gap):
    """Texts of random words, or of random ideographs without spaces, made up for the test."""
    draw = random.Random(5)
    some = lambda n: [f"w{draw.randrange(10**6)}," if gap else chr(draw.randrange(0x4E00, 0x9FFF)) for _ in range(n)]
    passages = [some(n) for n in (50, 51, 52, 60, 80, 400)]
    texts = [some(30) + p + some(30) for p in passages for _ in range(3)]
    texts += [passages[5][100:170] + some(9) + passages[5][300:] + some(60) * 2, some(5) * 30, texts[4], some(20)]
    table = spark.createDataFrame([(i, gap.join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    found = [r.text for r in remove_repeated_spans(table, work).orderBy("doc_id").collect()]
    assert [t.split() if gap else list(t) for t in found] == without_long_repeats(texts)


@pytest.mark.parametrize("shared_id", [None, 7])
def test_passages_of_different_texts_with_one_id(spark, work, shared_id):
    accents = "é" * 400
    rows = [(shared_id, f"{accents} {PASSAGE}"), (shared_id, f"x{accents} Other words. {PASSAGE}"), (9, f"Last. {PASSAGE}")]
    found = [r.text for r in remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string"), work).collect()]
    assert sum(PASSAGE in text for text in found) == 1
    assert sorted(text.replace(PASSAGE, "").strip() for text in found) == sorted(["Last.", accents, f"x{accents} Other words."])


@pytest.mark.parametrize("weights", [None, {"big": 1.0, "small": 3.0, None: 0.5}])
def test_sources_reach_their_weights(spark, weights):
    source = F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 == 1, None).otherwise("big")
    table = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("ten bytes.").alias("text"), source.alias("source"), F.lit(9).alias("copy"))
    mixed = mix_sources(table, weights)
    assert mixed.columns == ["doc_id", "text", "source", "copy"]
    counted = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    rates = {r.source: r.rate * r["size"] / 10 for r in repetition_rates(table, weights).collect()}
    assert sum(rates.values()) == pytest.approx(20000)
    for name, expected in rates.items():
        assert counted[name] == pytest.approx(expected, abs=5 * expected ** 0.5)


def test_copies_follow_the_poisson_distribution_at_high_rates(spark):
    table = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.lit("s").alias("source"))
    copies = [r["count"] for r in mix_sources(table, growth=40).groupBy("doc_id").count().collect()]
    mean = sum(copies) / 4000
    assert mean == pytest.approx(40, abs=0.5) and sum((c - mean) ** 2 for c in copies) / 4000 == pytest.approx(40, rel=0.1)


def test_mix_of_odd_rows(spark):
    table = spark.createDataFrame([(None, None, "a"), (1, "", None), (1, "xy", "b"), (1, "xy", "b")], "doc_id long, text string, source string")
    assert {r.text for r in mix_sources(table, growth=30).collect()} == {"xy"}
    assert mix_sources(table.limit(0)).collect() == []


def test_documents_without_an_id_are_drawn_one_by_one(spark):
    table = spark.range(2000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("s").alias("source"),
                                     F.format_string("text %05d", "id").alias("text"), F.lit(0).alias("_rate"))
    copies = [r["count"] for r in mix_sources(table).groupBy("text").count().collect()]
    assert 1100 < len(copies) < 1430 and 1800 < sum(copies) < 2200


def test_one_repeated_sentence_with_capitals_stays(spark, work):
    notice = "This Work is licensed under the GNU General Public License, version 3."
    rows = [(1, f"A first text. {notice} It ends here."), (2, f"Another one begins. {notice} Then it goes on.")]
    found = remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string"), work).collect()
    assert {(r.doc_id, r.text) for r in found} == set(rows)


def test_preferences_are_learned_from_every_labelled_text(spark):
    n = 12_000
    # the first two features are the ids of the bad and of the good texts
    features = f"transform(sequence(1, {len(FEATURES)}), i -> double(if(i = 1 and id % 1000 != 0 or i = 2 and id % 1000 = 0, id, 0)))"
    rows = spark.range(n).selectExpr("id", "id % 1000 = 0 as good", f"{features} as features")
    gaps = [r.gaps for r in preference_pairs(rows, 12, n - 12).collect()]
    assert len(gaps) >= 5 * (n - 12)
    assert {-g[0] for g in gaps} | {g[1] for g in gaps} == set(range(n))


def test_value_at_a_rank(spark):
    values = [0.5, -3.0, 0.5, 1e9, 0.25, 0.5000001, 7.0]
    table = spark.createDataFrame([(v,) for v in values], "raw double")
    assert [value_at(table, k) for k in range(len(values))] == sorted(values)
