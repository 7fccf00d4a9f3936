"""Near-duplicate vectors by random-hyperplane sign hashing.

In each of several tables a vector's bucket is the pattern of signs of its
products with random hyperplanes.  Vectors that share a bucket are compared
exactly, in blocks, and the links found give groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.components import connected_components
from orderflow.work import WorkTables

BLOCK = 2000
"""Vectors that one task compares with each other, or with as many others, at a time."""


def table_plan(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Hyperplanes a table, so that a bucket has about half a block, and tables for the wanted recall."""
    bits = max(1, math.ceil(math.log2(max(1, 2 * rows / BLOCK))))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - same)))


def _buckets(vectors: np.ndarray, bits: int, tables: int, seed: int) -> np.ndarray:
    """The bucket of every vector in every table."""
    planes = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], bits * tables))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _forest(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect all that (a, b) connect, without those that close a circle."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = x = above.get(up, up)
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        if (p := top(x)) != (q := top(y)):
            above[max(p, q)] = min(p, q)
            yield x, y


def _compare(rows: pd.DataFrame, cosine: float, bits: int, tables: int, seed: int) -> pd.DataFrame:
    """Compares two blocks of a bucket, or a block with itself, and leaves out pairs of earlier tables."""
    left, right = rows[rows["side"] == 0], rows[rows["side"] == 1]
    within = rows["low"].iloc[0] == rows["high"].iloc[0]
    if not len(left) or not (within or len(right)):
        return pd.DataFrame({"a": [], "b": [], "n": []}).astype({"a": "int64", "b": "Int64", "n": "int64"})
    right = left if within else right
    x, y = _matrix(left["vector"]), _matrix(right["vector"])
    near = (x @ y.T) / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)) >= cosine
    i, j = np.nonzero(np.triu(near, 1) if within else near)
    table = int(rows["in_table"].iloc[0])
    if table and len(i):
        own, other = _buckets(x, bits, tables, seed), _buckets(y, bits, tables, seed)
        new = np.ones(len(i), bool)
        for t in range(table):
            new &= own[i, t] != other[j, t]
        i, j = i[new], j[new]
    a, b = left["id"].to_numpy()[i], right["id"].to_numpy()[j]
    weight_a, weight_b = left["copies"].to_numpy()[i], right["copies"].to_numpy()[j]
    counts = pd.concat([pd.Series(weight_b, a), pd.Series(weight_a, b)]).groupby(level=0).sum()
    links = list(_forest(a, b))
    return pd.DataFrame({"a": [*counts.index, *(p for p, _ in links)], "b": [*[None] * len(counts), *(q for _, q in links)],
                         "n": [*counts, *[0] * len(links)]}).astype({"a": "int64", "b": "Int64", "n": "int64"})


def near_vectors(embeddings: DataFrame, work: WorkTables, cosine: float = 0.98, recall: float = 0.99999, seed: int = 7,
                 id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Links vectors of one label whose cosine, in double precision, is ``cosine`` or more.

    ``recall`` is the chance with which a pair right at the threshold is
    found; it and the number of vectors set the number of tables.  No pair
    below the threshold links.  Equal vectors count as one with a weight, so
    any number of copies costs no more than one.  Large buckets are compared
    block by block in separate tasks.

    A vector that is null, empty, zero or has null or non-finite components
    links with nothing, as do vectors without a label and vectors of
    different lengths.  Other columns are not read; rows that repeat an id
    count as separate vectors of one group.

    Returns id, n_links (other vectors linked directly), component_id (the
    smallest id of the group) and kept (whether that is this vector).
    """
    rows = embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                             F.col(label_column).alias("label"))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.col("label").isNotNull() & F.col("id").isNotNull() & F.forall("vector", number)
              & F.exists("vector", lambda x: x != 0))
    digest = F.sha2(F.concat_ws(",", "label", F.transform("vector", lambda x: x.cast("string"))), 256)
    marked = work.keep(rows.select("id", "label", F.when(usable, digest).alias("digest"), F.when(usable, F.col("vector")).alias("vector")))
    distinct = (marked.where("digest is not null").groupBy("digest")
                .agg(F.min("id").alias("same"), F.count("*").alias("copies")))
    single = work.keep(marked.join(distinct, "digest").where("id = same")
                       .select("id", "label", "vector", "copies").dropDuplicates(["id", "label", "vector"]))
    bits, tables = table_plan(single.count(), cosine, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"]
            sizes = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                found = _buckets(np.array(vectors.take(pa.array(at)).flatten()).reshape(-1, size), bits, tables, seed)
                part = batch.take(pa.array(np.repeat(at, tables)))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["label"], part["vector"], part["copies"], np.full(len(part), size, np.int32),
                     np.tile(np.arange(tables, dtype=np.int32), len(at)), found.ravel()],
                    names=["id", "label", "vector", "copies", "size", "in_table", "bucket"])

    label_type = dict(single.dtypes)["label"]
    key = ["label", "size", "in_table", "bucket"]
    placed = single.mapInArrow(place, f"id long, label {label_type}, vector array<double>, copies long, size int, in_table int, bucket long")
    blocks = placed.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # a block meets itself and every other block of its bucket once
    met = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(
        F.least(k, "own").alias("low"), F.greatest(k, "own").alias("high"), (k < F.col("own")).cast("int").alias("side")))
    spread = (placed.join(blocks, key).withColumn("own", own).withColumn("met", F.explode(met))
              .select(*key, "id", "vector", "copies", "met.*"))
    found = work.keep(spread.groupBy(*key, "low", "high").applyInPandas(
        lambda rows: _compare(rows, cosine, bits, tables, seed), "a long, b long, n long"))

    groups = connected_components(found.where("b is not null").select("a", "b"), work)
    counts = found.groupBy(F.col("a").alias("same")).agg(F.sum("n").alias("others"))
    known = distinct.join(counts, "same", "left").join(groups.withColumnRenamed("id", "same"), "same", "left")
    result = (marked.drop("vector").join(known, "digest", "left")
              .select("id", F.coalesce(F.col("others") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
                      F.coalesce("component", "same", "id").alias("component_id")))
    return result.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))).withColumnRenamed("id", id_column)
