"""Quality rules: texts that are outliers among those of their language and source.

A few plain statistics of every text become a vector.  For each language and
source the minimum-covariance-determinant estimate gives the centre and
spread of the most compact three quarters of the vectors, which junk cannot
shift.  Texts far from it by Mahalanobis distance are rejected.  Everything
is made of Spark's own expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.work import WorkTables, broadcast_if_small

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]+"
WINDOW = 5
"""Words in a window that may repeat."""

STATISTICS = ["length", "symbols", "lines", "repeats"]
LEAST_SPREAD = {"length": 0.25, "symbols": 0.03, "lines": 0.08, "repeats": 0.08}
"""Deviation that every language and source is granted, however uniform its texts are."""

CORE = 0.75
CORE_SPREAD = 1.485
"""The covariance of a normal distribution with four dimensions over that of its CORE most central part."""

STEPS = 3
"""Concentration steps; the estimate settles after two or three."""


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of five that the text has twice or more."""
    last = F.size(words) - WINDOW
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))

    def covered(places: Column) -> Column:
        gaps = F.zip_with(places, F.slice(places, 2, F.size(places)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated(found: Column) -> Column:
        in_order = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return _let(in_order, lambda all_: covered(F.sort_array(F.transform(
            F.filter(all_, lambda x, i: (x["hash"] == F.get(all_, i - 1)["hash"]) | (x["hash"] == F.get(all_, i + 1)["hash"])),
            lambda x: x["at"]))))

    count = _let(hashes, lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), repeated(found)).otherwise(0))
    return F.when(last >= 0, count).otherwise(0)


def text_statistics(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text, as one struct."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    of_words = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    doubled = _let(lines, lambda found: (F.size(found) - F.size(F.array_distinct(found))).cast("long"))
    symbols = (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long")
    return F.struct(of_words.alias("words"), symbols.alias("n_symbols"), doubled.alias("n_dup_lines"))


def _distance(values: list[Column], centre: list[Column], spread: dict[tuple[int, int], Column]) -> Column:
    """The squared Mahalanobis distance, by forward substitution in the Cholesky factor."""
    lower: dict[tuple[int, int], Column] = {}
    reduced: list[Column] = []
    for i in range(len(values)):
        known = [sum((lower[i, k] * reduced[k] for k in range(i)), F.lit(0.0))]
        reduced.append((values[i] - centre[i] - known[0]) / spread["factor", i, i])
        lower.update({(j, i): spread["factor", j, i] for j in range(i + 1, len(values))})
    return reduce(lambda a, b: a + b, (r * r for r in reduced))


def _factor(table: DataFrame) -> DataFrame:
    """Adds the Cholesky factor of each row's covariance matrix (columns c00, c10, ...) as f00, f10, ..."""
    size = len(STATISTICS)
    for j in range(size):
        inner = sum((F.col(f"f{j}{k}") * F.col(f"f{j}{k}") for k in range(j)), F.lit(0.0))
        floor = LEAST_SPREAD[STATISTICS[j]] ** 2
        table = table.withColumn(f"f{j}{j}", F.sqrt(F.greatest(F.col(f"c{j}{j}") - inner, F.lit(floor))))
        for i in range(j + 1, size):
            inner = sum((F.col(f"f{i}{k}") * F.col(f"f{j}{k}") for k in range(j)), F.lit(0.0))
            table = table.withColumn(f"f{i}{j}", (F.col(f"c{i}{j}") - inner) / F.col(f"f{j}{j}"))
    return table


def _measured(vectors: DataFrame, estimate: DataFrame) -> DataFrame:
    """The vectors of cells that have an estimate, with their distance."""
    size = len(STATISTICS)
    spread = {("factor", i, j): F.col(f"f{i}{j}") for i in range(size) for j in range(i + 1)}
    far = _distance([F.col(s) for s in STATISTICS], [F.col(f"m{i}") for i in range(size)], spread)
    return vectors.join(broadcast_if_small(estimate, BROADCAST_CELLS), "cell").withColumn("distance", far)


BROADCAST_CELLS = 100_000
"""Estimates are sent to every executor up to so many cells (about 20 MB), so that a large cell's texts stay spread out."""


def robust_estimates(vectors: DataFrame, work: WorkTables) -> DataFrame:
    """The minimum-covariance-determinant estimate of every cell.

    It starts from medians, keeps the CORE share of vectors nearest to the
    estimate, takes their mean and covariance, and repeats.  ``vectors`` has
    the columns cell and STATISTICS; the result has cell, means m0, m1, ...
    and the Cholesky factor f00, f10, f11, ... of the covariance.
    """
    size = len(STATISTICS)
    medians = vectors.groupBy("cell").agg(*(F.percentile_approx(s, 0.5, 1000).alias(f"m{i}") for i, s in enumerate(STATISTICS)))
    flat = medians.select("*", *(F.lit(LEAST_SPREAD[STATISTICS[i]] ** 2 if i == j else 0.0).alias(f"c{i}{j}")
                                 for i in range(size) for j in range(i + 1)))
    estimate = work.keep(_factor(flat))
    for _ in range(STEPS):
        measured = _measured(vectors, estimate)
        core = measured.groupBy("cell").agg(F.percentile_approx("distance", CORE, 1000).alias("most"))
        means = [F.avg(s).alias(f"m{i}") for i, s in enumerate(STATISTICS)]
        covariances = [(CORE_SPREAD * F.covar_pop(STATISTICS[i], STATISTICS[j])).alias(f"c{i}{j}") for i in range(size) for j in range(i + 1)]
        estimate = work.keep(_factor(measured.join(core, "cell").where("distance <= most").groupBy("cell").agg(*means, *covariances)))
    return estimate


def text_outliers(documents: DataFrame, work: WorkTables, farthest: float = 40.0, least_cell: int = 50,
                  id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
                  source_column: str = "source") -> DataFrame:
    """Measures every text and rejects those that plain rules or robust distances single out.

    base_failed marks texts of fewer than ten words and those where more than
    a fifth of the words lie in repeated windows of five words.  Other texts
    are kept unless their squared distance from the centre of their language
    and source is over ``farthest``.  Languages and sources with fewer than
    ``least_cell`` texts are measured together, language by language, and if
    these are still too few, all together.

    A null text has no words.  A null language or source is one of its own.
    Rows with equal ids are judged one by one.  Other columns are not read;
    an empty table gives no rows.

    Returns id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, distance (null if base_failed) and kept.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    counted = (documents.select(F.col(id_column).alias("id"), F.struct(F.col(language_column).alias("lang"), F.col(source_column).alias("source")).alias("of"),
                                text_statistics(text).alias("s"))
               .select("id", "of", "s.words.*", "s.n_symbols", "s.n_dup_lines"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = work.keep(counted.withColumn("base_failed", failed))

    # cells of language and source; small ones are pooled
    texts = counted.where("not base_failed").groupBy("of").agg(
        F.count("*").alias("n"), F.percentile_approx(F.col("word_chars") / F.col("n_words"), 0.5, 1000).alias("usual"))
    pooled = texts.withColumn("cell", F.when(F.col("n") >= least_cell, F.to_json("of")).otherwise(F.to_json(F.struct("of.lang"))))
    pools = pooled.groupBy("cell").agg(F.sum("n").alias("in_cell"))
    cells = work.keep(pooled.join(pools, "cell").select(F.struct("of").alias("key"), "usual", F.when(F.col("in_cell") >= least_cell, F.col("cell")).otherwise("all").alias("cell")))
    placed = counted.join(broadcast_if_small(cells, BROADCAST_CELLS), F.struct("of").eqNullSafe(F.col("key")), "left").drop("key", "of")
    words = F.greatest("n_words", F.lit(1))
    vectors = work.keep(placed.withColumns({
        "length": (F.col("word_chars") / words - F.col("usual")) * words / (words + 50),
        "symbols": F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 100)),
        "lines": F.sqrt(F.col("n_dup_lines") / (F.col("n_dup_lines") + words / 10 + 5)),
        "repeats": F.sqrt(F.col("n_repeat_words") / (words + 50)),
    }))
    estimates = robust_estimates(vectors.where("not base_failed").select("cell", *STATISTICS), work)
    size = len(STATISTICS)
    spread = {("factor", i, j): F.col(f"f{i}{j}") for i in range(size) for j in range(i + 1)}
    far = _distance([F.col(s) for s in STATISTICS], [F.col(f"m{i}") for i in range(size)], spread)
    return (vectors.join(broadcast_if_small(estimates, BROADCAST_CELLS), "cell", "left").withColumn("distance", F.when(~F.col("base_failed"), far))
            .select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
                    (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= farthest)).alias("kept"))
            .withColumnRenamed("id", id_column))
