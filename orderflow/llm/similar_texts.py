"""Groups of texts whose word shingles overlap, by an exact Jaccard join.

The join never compares texts that cannot link.  Every set of shingles is
ordered from rare to frequent; two sets can only link if they share one of
the first few shingles (their prefixes).  A text with enough shingles of its
own has no other candidates, however many passages it shares.  Sets that share
a shingle of their prefixes are first
compared with a single centre for each shingle, which joins large families of
near copies at a cost linear in their size.  The groups found are then the
columns of a token-group matrix: a group has the union of its members'
shingles, the overlap of a set with that union bounds its overlap with every
member, and only groups whose bound reaches the threshold are opened and
compared member by member.  Before sets are fetched, small sketches rule out
most pairs that differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.components import connected_components
from orderflow.llm.hashing import mix, shingle_sets
from orderflow.work import WorkTables, broadcast_if_small

FREQUENT_SHARE = 2000
"""A shingle counts as frequent from one in so many texts on.  So there are at
most this many times the mean set size of them, at any size of the corpus."""

COUNTED = 1.5
"""Of the shingles that are not frequent, those with the lowest hashes are counted over
all texts: this many times as many as two linked sets may differ in."""

SKETCH_BITS = 1024
"""Size of a set's sketch: for each part of the hash space, whether it has an odd number of shingles."""

GROUP_SIZE = 64
"""Members whose shingles make up one union; larger groups have several."""


def _arrow_lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64))


def _repeated_in_batch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch["text"], words))
        found, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
        yield pa.RecordBatch.from_arrays([found[counts > 1].view(np.int64), counts[counts > 1]], names=["shingle", "n"])


def frequent_shingles(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in at least one of FREQUENT_SHARE texts, with their frequency.

    Only counts above one within a batch are added up, so a frequency may be
    too low.  It only decides the order in which shingles are tried.
    """
    least = max(4, texts.count() // FREQUENT_SHARE)
    found = (texts.select("text").mapInArrow(lambda b: _repeated_in_batch(b, words), "shingle long, n long")
             .groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toArrow())
    shingles = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found["n"].to_numpy()[order]


def _counted_and_others(shingles: np.ndarray, below: np.uint64, n: int, frequent: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of a set's shingles that are counted, and the next ones up to n in all: rare ones by hash, then frequent ones."""
    at = np.minimum(np.searchsorted(frequent, shingles), max(0, len(frequent) - 1))
    known = frequent[at] == shingles if len(frequent) else np.zeros(len(shingles), bool)
    rare = shingles[~known]
    counted = int(np.searchsorted(rare, below))
    others = rare[counted:max(counted, n)]
    if len(rare) < n:
        rest = shingles[known]
        others = np.concatenate([others, rest[np.lexsort((rest, counts[at[known]]))][:n - len(rare)]])
    return rare[:counted], others


def _summaries(batches: Iterator[pa.RecordBatch], words: int, threshold: int,
               frequent: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    counted_below = np.uint64(min(COUNTED * (100 - threshold) / 100, 0.999) * 2.0 ** 64)
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        sizes, first, second, prefixes, counted, others, sketches = [], [], [], [], [], [], []
        for s in shingle_sets(batch["text"], words):
            sizes.append(len(s))
            first.append(int(s.sum()) if len(s) else 0)
            second.append(int(mix(s).sum()) if len(s) else 0)
            odd = np.bincount((s >> np.uint64(54)).astype(np.int64), minlength=SKETCH_BITS) & 1
            sketches.append(np.packbits(odd.astype(np.uint8)).view(np.uint64))
            prefixes.append(len(s) + 1 + -len(s) * threshold // 100 if len(s) else 0)
            low, next_ones = _counted_and_others(s, counted_below, prefixes[-1], frequent, counts)
            counted.append(low)
            others.append(next_ones)
        yield pa.RecordBatch.from_arrays(
            [np.arange(row, row + len(sizes)), batch["id"], pa.array(sizes, pa.int64()), np.array(first, np.uint64).view(np.int64),
             np.array(second, np.uint64).view(np.int64), pa.array(prefixes, pa.int32()), _arrow_lists(counted), _arrow_lists(others),
             _arrow_lists(sketches)],
            names=["row", "id", "n", "sum", "mixed", "prefix", "counted", "others", "sketch"])
        row += len(sizes)


def _prefixes(sets: DataFrame, work: WorkTables) -> DataFrame:
    """The first shingles of every set, from rare to frequent, that other sets have too.

    The order is the same for all sets: first the counted shingles by the
    number of sets that have them, then the others by hash, frequent ones last.  Most texts have
    more shingles of their own than their prefix is long and give no rows.
    ``rest`` is how much of a set is left from a shingle on.
    """
    drawn = sets.select("row", F.explode("counted").alias("shingle"))
    several = work.keep(drawn.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1"))
    repeated = (drawn.join(several, "shingle").groupBy("row")
                .agg(F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("repeated")))
    known = F.size("counted")
    entry = lambda shingle, at: F.struct(shingle.alias("shingle"), (F.col("n") - at).alias("rest"))
    first = F.transform(F.slice("repeated", F.lit(1), F.greatest(F.lit(0), F.least(F.col("prefix"), "known") - F.col("own"))),
                        lambda x, i: entry(x["shingle"], F.col("own") + i))
    then = F.transform("others", lambda x, i: entry(x, F.col("known") + i))
    found = (sets.select("row", "id", "n", "prefix", "others", known.alias("known")).join(repeated, "row", "left")
             .withColumn("own", F.col("known") - F.when(F.col("repeated").isNull(), 0).otherwise(F.size("repeated")))
             .select("id", "n", F.explode(F.when(F.col("repeated").isNull(), then).otherwise(F.concat(first, then))).alias("entry")))
    kept = work.keep(found.select("entry.shingle", "id", "n", "entry.rest"))
    work.drop(several)
    return kept


def _full_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["id"], _arrow_lists(list(shingle_sets(batch["text"], words)))],
                                         names=["id", "shingles"])


def _least_overlap(n: Column, m: Column, threshold: int) -> Column:
    """The smallest overlap with which sets of n and m shingles reach the threshold."""
    return F.ceil(threshold * (n + m) / F.lit(100 + threshold) - 1e-9)


def _overlap(a: str, b: str) -> Column:
    return F.size(F.array_intersect(a, b)).cast("long")


def _plausible(pairs: DataFrame, summaries: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) but for those whose sketches differ in more bits than similar sets can."""
    of = lambda side: summaries.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"of_{side}"))
    apart = F.aggregate(F.zip_with("of_a", "of_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    most = F.col("n_a") + F.col("n_b") - 2 * _least_overlap(F.col("n_a"), F.col("n_b"), threshold)
    return pairs.join(of("a"), "a").join(of("b"), "b").where(apart <= most).select("a", "b").distinct()


def _linked(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    shared = pairs.join(left, "a").join(right, "b").select("a", "b", _overlap("of_a", "of_b").alias("shared"),
                                                           (F.size("of_a") + F.size("of_b")).alias("sizes"))
    return shared.where(100 * F.col("shared") >= threshold * (F.col("sizes") - F.col("shared"))).select("a", "b")


def similar_texts(documents: DataFrame, work: WorkTables, words: int = 5, threshold: int = 80,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Finds which texts are connected by links of similar texts.

    A text's set holds its distinct shingles of ``words`` consecutive words,
    A-Z lower-cased; a shorter text is one shingle.  Two texts link when
    their sets' Jaccard similarity is ``threshold`` percent or more.  The
    join is exact: no link is missed, whatever the number of copies.

    Null and empty texts, and texts without words, have no shingles and link
    with nothing.  Rows that repeat an id stay separate rows of one group.
    Rows with a null id have no group.  Other columns are not read.  An empty
    table gives no rows.

    Returns id, n_shingles and component_id, the smallest id of the group.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    frequent, counts = frequent_shingles(texts, words)
    sets = work.keep(texts.mapInArrow(lambda b: _summaries(b, words, threshold, frequent, counts),
                                      "row long, id long, n long, sum long, mixed long, prefix int, "
                                      "counted array<long>, others array<long>, sketch array<long>"))
    equal = ["n", "sum", "mixed"]
    summaries = work.keep(sets.select("id", *equal, "sketch"))
    copies = work.keep(summaries.where("n > 0 and id is not null").groupBy(*equal).agg(F.min("id").alias("same")))
    one_of_each = broadcast_if_small(copies.select(F.col("same").alias("id")))
    sketches = summaries.join(one_of_each, "id", "left_semi").select("id", "n", "sketch")

    # texts that share a shingle of their prefixes
    entries = _prefixes(sets.join(one_of_each, "id", "left_semi"), work)
    work.drop(sets)
    centres = (entries.groupBy("shingle").agg(F.count("*").alias("texts"), F.min(F.struct((F.col("n") - F.col("rest")).alias("at"), "id", "n", "rest")).alias("centre"))
               .where("texts > 1").select("shingle", "centre"))
    shared = work.keep(entries.join(centres, "shingle"))
    work.drop(entries)
    centre = F.col("centre")
    tried = work.keep(
        shared.where(F.col("id") != centre["id"])
        .where(F.least("rest", centre["rest"]) >= _least_overlap(F.col("n"), centre["n"], threshold))
        .select(F.least("id", centre["id"]).alias("a"), F.greatest("id", centre["id"]).alias("b")).distinct())
    pairs = work.keep(_plausible(tried, sketches, threshold))
    shared = shared.drop("centre")

    def sets_of(ids: DataFrame) -> DataFrame:
        return work.keep(texts.join(broadcast_if_small(work.keep(ids)), "id", "left_semi").mapInArrow(lambda b: _full_sets(b, words),
                                                                       "id long, shingles array<long>"))

    sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    links = work.keep(_linked(pairs, sets, threshold))
    groups = connected_components(links, work)

    # the token-group matrix: for each shingle the groups that have it, without their members
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    members = (groups.join(sizes, "component")
               .withColumn("part", F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / GROUP_SIZE))))
    placed = (shared.join(members, "id", "left")
              .withColumns({"component": F.coalesce("component", "id"), "size": F.coalesce("size", F.lit(1)),
                            "part": F.coalesce("part", F.lit(0))}))
    several = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    placed = work.keep(placed.join(several.select("shingle"), "shingle", "left_semi"))
    matrix = (placed.groupBy("shingle", "component", "part", "size")
              .agg(F.max("rest").alias("most"), F.min("n").alias("least"), F.min("id").alias("member")))
    query = placed.select("shingle", F.col("id").alias("query"), F.col("component").alias("own"), F.col("size").alias("own_size"), "n", "rest")
    bounded = (query.join(matrix, "shingle")
               .where(F.struct("own_size", "own") < F.struct("size", "component"))
               .where(F.least("rest", "most") >= _least_overlap(F.col("n"), F.col("least"), threshold))
               .groupBy("query", "n", "component", "part", "size").agg(F.min("least").alias("least"), F.min("member").alias("member")))
    bounded = work.keep(bounded)
    # groups of one text need no union; those that were a centre before have been compared with this text already
    single = (bounded.where("size = 1").select(F.least("query", "member").alias("a"), F.greatest("query", "member").alias("b"))
              .join(tried, ["a", "b"], "left_anti"))
    single = work.keep(_plausible(single, sketches, threshold))
    larger = bounded.where("size > 1")
    more = []
    if not single.isEmpty():
        more.append(_linked(single, sets_of(single.select(F.explode(F.array("a", "b")).alias("id")).distinct()), threshold))
    if not larger.isEmpty():
        more.append(_open_groups(larger, members, sets_of, work, threshold))
    connected = connected_components(reduce(DataFrame.unionByName, more, links), work) if more else groups

    same = copies.join(connected.select(F.col("id").alias("same"), "component"), "same", "left")
    alone = F.when(F.col("id").isNotNull(), F.coalesce("component", "same", "id"))
    found = work.keep(summaries.drop("sketch").join(same, equal, "left")
                      .select("id", F.col("n").alias("n_shingles"), alone.alias("component_id")))
    by_id = found.groupBy("id").agg(F.min("component_id").alias("component_id"))
    return found.drop("component_id").join(by_id, "id", "left").withColumnRenamed("id", id_column)


def _open_groups(bounded: DataFrame, members: DataFrame, sets_of, work: WorkTables,
                 threshold: int) -> DataFrame:
    """Links between texts and members of other groups whose union of shingles overlaps them enough."""
    wanted = bounded.select("component", "part").distinct()
    inside = work.keep(members.select("id", "component", "part").join(wanted, ["component", "part"], "left_semi"))
    sets = sets_of(inside.select("id").union(bounded.select("query")).distinct())
    unions = (inside.join(sets, "id").groupBy("component", "part")
              .agg(F.array_distinct(F.flatten(F.collect_list("shingles"))).alias("union")))
    queries = sets.select(F.col("id").alias("query"), "shingles")
    opened = work.keep(bounded.join(queries, "query").join(unions, ["component", "part"])
                       .where(_overlap("shingles", "union") >= _least_overlap(F.col("n"), F.col("least"), threshold))
                       .select("query", "component", "part"))
    pairs = opened.join(inside, ["component", "part"]).select(F.col("query").alias("a"), F.col("id").alias("b"))
    return _linked(pairs, sets, threshold)
