"""Spelling variants: words of a corpus that are one letter apart, found by pivotal grams.

Two words one edit apart share, unharmed and at the same distance from one of
their ends, one of any two disjoint bigrams of either word.  Every word
therefore picks its two rarest disjoint bigrams as pivots, and is looked up by
the rarest bigrams that any word may be asked for, its gram prefix.

Tables of words grow with the corpus and hold far more in memory than their
files suggest, so all joins of them are merge joins, never broadcasts.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.work import WorkTables

# letters a-z and U+00C0 to U+00FF, in UTF-8
_RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")

PREFIX_GRAMS = 3
"""So many of a word's rarest bigrams hold two disjoint ones, and one edit harms two at most."""

DISTINCT_WORDS = 400_000
"""Distinct words that one task counts before it hands them on."""


def count_words(documents: DataFrame, typo_every: int | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How often each run of letters occurs in all texts, A to Z lower-cased: word, n.

    With ``typo_every``, a letter is dropped from about one in so many of a
    document's distinct words, chosen by checksum of the id and the word, so
    that the search for variants has known cases to find.

    Null and empty texts have no words; repeated rows count again.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            found = pa.array(seen.keys(), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([found, pa.array(seen.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for number, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                words = _RUN.findall((text or "").encode().lower())
                if typo_every:
                    own = Counter(words)
                    start = zlib.crc32(f"{number}:".encode())
                    for word in [w for w in own if not (h := zlib.crc32(w, start)) % typo_every]:
                        letters, h = word.decode(), zlib.crc32(word, start)
                        at = h % len(letters)
                        seen[(letters[:at] + letters[at + 1:]).encode()] += own.pop(word)
                    seen.update(own)
                else:
                    seen.update(words)
                if len(seen) > DISTINCT_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    rows = documents.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(count, "word string, n long").where("word != ''").groupBy("word").agg(F.sum("n").alias("n"))


def grams_of(word: str, rank: dict[str, int]) -> tuple[list[int], tuple[int, int]]:
    """Where the grams of a word's prefix begin, and its pivots: the two disjoint ones of least total frequency.

    Ranks order grams from the rarest on; equal grams stand or fall together.
    """
    order = [rank[word[i:i + 2]] for i in range(len(word) - 1)]
    last = sorted(order)[PREFIX_GRAMS - 1]
    prefix = [i for i, r in enumerate(order) if r <= last]
    # best[i]: the rarest gram so far; a pair ends with a gram two letters further on at least
    pair, best, waiting = None, None, []
    for i in prefix:
        waiting.append(i)
        while waiting and waiting[0] <= i - 2:
            j = waiting.pop(0)
            best = j if best is None or order[j] < order[best] else best
        if best is not None and (pair is None or order[best] + order[i] < order[pair[0]] + order[pair[1]]):
            pair = (best, i)
    return prefix, pair


def keys_of(word: str, at: int, length: int) -> Iterator[str]:
    """What a word shares with one of the given length, one edit away, if the gram at a place is unharmed.

    The edit lies before or after the gram, and there in the near or the far
    half (as the other word measures it); the rest of the word is equal.  The
    place is counted from the word's start for edits after the gram, and from
    its end for edits before it, so that it is the same in both words.
    """
    end = at + 2
    rest = length - end
    near = rest // 2
    yield f"a{length}.{at}.{word[:end + near]}"
    yield f"b{length}.{at}.{word[:end]}.{word[len(word) - (rest - near):]}"
    tail = len(word) - at
    rest = length - tail
    near = rest // 2
    yield f"c{length}.{tail}.{word[max(0, at - near):]}"
    yield f"d{length}.{tail}.{word[:rest - near]}.{word[at:]}"


def near_words(words: DataFrame, work: WorkTables) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter: word, other (in both orders).

    ``words`` has a column ``word`` of distinct words of at least five letters;
    shorter ones are ignored.
    """
    words = words.where(F.char_length("word") >= 5).select("word")
    starts = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, F.lit(2))))
    # one row for each pair of letters that occurs
    ranked = words.select(starts.alias("gram")).groupBy("gram").count().orderBy("count", "gram").collect()
    rank = {r.gram: i for i, r in enumerate(ranked)}

    def entries(pivots: bool):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, len(batch), 5000):
                    keys, own = [], []
                    for word in batch["word"][first:first + 5000].to_pylist():
                        prefix, pair = grams_of(word, rank)
                        n = len(word)
                        if pivots:
                            found = {k for at in pair for k in keys_of(word, at, n)}
                        else:
                            found = {k for at in prefix for length in (n - 1, n, n + 1) if length >= 5 for k in keys_of(word, at, length)}
                        keys += found
                        own += [word] * len(found)
                    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(own, pa.string())], names=["key", "word"])
        return words.mapInArrow(cut, "key string, word string").select(F.xxhash64("key").alias("key"), "word")

    asked = entries(True).withColumnRenamed("word", "other")
    one_edit = (F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1)
    found = entries(False).join(asked.hint("merge"), "key").where(one_edit)
    found = work.keep(found.select(F.least("word", "other").alias("word"), F.greatest("word", "other").alias("other")).distinct())
    return found.unionByName(found.select(F.col("other").alias("word"), F.col("word").alias("other")))


def last_forms(forms: DataFrame, work: WorkTables) -> DataFrame:
    """Follows forms to their end: word, root.  ``forms`` (word, form) has no cycles.

    Each round doubles the steps that are behind a word, so chains of n words take log n rounds.
    """
    left = work.keep(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = left.select(F.col("word").alias("root"), F.col("root").alias("next")).hint("merge")
        after = work.keep(left.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        work.drop(left)
        left = after
        if left.where("moved").isEmpty():
            return left.drop("moved")


def spelling_variants(words: DataFrame, work: WorkTables, least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """Groups words with the more frequent words that they are probably variants of.

    ``words`` has word (distinct) and n.  Words of fewer than ``least_length``
    (5 or more) letters or ``least_count`` occurrences are left out.  A word's form is the
    most frequent word one letter away (the first in code-point order, if
    several are), provided that it is at least ``times`` (2 or more) as
    frequent.  Its root is the end of the chain of forms that begins with it.

    Returns word, form, root, n, n_near (the number of words one letter away)
    and form_n.  Without a form, form and form_n are null and the word is its
    own root.  An empty table gives no rows.
    """
    words = work.keep(words.where((F.char_length("word") >= max(5, least_length)) & (F.col("n") >= least_count)).select("word", "n"))
    near = near_words(words, work).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")).hint("merge"), "other")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    taken = -F.col("best.less") >= times * F.col("n")
    judged = work.keep(words.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(taken, F.col("best.other")).alias("form"), F.when(taken, -F.col("best.less")).alias("form_n")))
    roots = last_forms(judged.where("form is not null"), work)
    return judged.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
