"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST_MEAN = 16
"""Larger mean repetition rates are split into a sum of independent draws."""

_TERMS = LARGEST_MEAN + 80
"""Terms of the distribution function; what lies beyond has a probability under 1e-16."""


def _distribution(mean: Column) -> Column:
    """The Poisson probabilities of at most 0, 1, 2, ... events, as an array."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    add = lambda s, k: F.struct((s["p"] * mean / k).alias("p"),
                                F.concat(s["sums"], F.array(F.element_at(s["sums"], -1) + s["p"] * mean / k)).alias("sums"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS)), start, add, lambda s: s["sums"])


def repetition_rates(documents: DataFrame, weights: dict[str | None, float] | None = None, temperature: float = 0.7,
                     growth: float = 1.0, source_column: str = "source", text_column: str = "text") -> DataFrame:
    """How often a document of each source should appear on average, with the source's size in bytes.

    Without ``weights`` a source weighs its size to the power ``temperature``,
    which lifts small sources.  The mix is ``growth`` times as large as the
    input.  Sources without a weight, or without text, have the rate 0.
    """
    sizes = documents.groupBy(F.col(source_column).alias("source")).agg(F.sum(F.octet_length(text_column)).alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(temperature))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), float(value)).otherwise(weight)
    weighed = sizes.where("size > 0").withColumn("weight", weight)
    target = growth * weighed.select(F.sum("size").cast("double")).scalar()
    all_weights = weighed.select(F.sum("weight")).scalar()
    return weighed.select("source", "size", F.coalesce(
        F.try_divide(F.col("weight") * target, all_weights * F.col("size")), F.lit(0.0)).alias("rate"))


def mix_sources(documents: DataFrame, weights: dict[str | None, float] | None = None, temperature: float = 0.7,
                growth: float = 1.0, seed: int = 0, id_column: str = "doc_id", source_column: str = "source",
                text_column: str = "text") -> DataFrame:
    """Repeats documents so that sources reach their target weights, in random order.

    Each document's number of copies is a Poisson draw whose mean is its
    source's repetition rate (:func:`repetition_rates`).  The draw inverts the
    distribution at a hash of id, text and seed, so the same input gives the same
    mix on any cluster.  Copies are dealt out over all partitions by hash.

    A null source is a source.  Rows with equal ids and texts get equal
    draws; rows without an id are told apart by their text.  Sources
    without text are left out, so a table without any text gives no rows.  The
    result has all columns of ``documents`` and ``copy``, which counts from 1
    and replaces a column of that name.
    """
    kept = documents.drop("copy")
    name = "_rate"
    while name.lower() in map(str.lower, kept.columns):
        name += "_"
    rates = repetition_rates(documents, weights, temperature, growth, source_column, text_column)
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int")
    table = rates.where("rate > 0").select(F.struct("source", draws.alias("draws"), _distribution(F.col("rate") / draws).alias("sums")).alias(name))
    rate = F.col(name)
    chance = lambda k: (F.shiftrightunsigned(F.xxhash64(F.lit(seed), k, F.col(id_column), F.col(text_column)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    count = F.aggregate(F.sequence(F.lit(1), rate["draws"]), F.lit(0), lambda total, k: total + F.aggregate(
        F.array(chance(k)), F.lit(0), lambda _, u: F.size(F.filter(rate["sums"], lambda p: p <= u))))
    drawn = (kept.join(table, kept[source_column].eqNullSafe(rate["source"]))
             .withColumn("copy", count).drop(name).where("copy > 0")
             .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copy")))))
    place = F.xxhash64(F.lit(seed + 1), F.col(id_column), F.col(text_column), F.col("copy"))
    return drawn.repartition(place).sortWithinPartitions(place)
