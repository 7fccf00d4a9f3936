"""From raw documents to training tokens: filter, de-duplicate, mix and encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run``
writes every stage's result to the shared work folder and reads it back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.byte_pairs import encode_texts
from orderflow.llm.mixing import mix_sources
from orderflow.llm.repeated_spans import remove_repeated_spans
from orderflow.llm.similar_texts import similar_texts
from orderflow.llm.text_outliers import text_outliers
from orderflow.work import WorkTables, broadcast_if_small

SHARED_ID = 1 << 62
"""Numbers from here on stand for documents whose id is missing or not theirs alone."""


def _numbered(docs: DataFrame, work: WorkTables, *columns: str) -> tuple[DataFrame, bool]:
    """Adds ``_row``, the document's id, or a hash of the columns if it has none or shares it.

    Only rows with equal columns have equal numbers.  Also tells whether there are any such hashes.
    """
    shared = work.keep(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"))
    if shared.isEmpty():
        return docs.withColumn("_row", F.col("doc_id")), False
    content = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))
    several = broadcast_if_small(shared.where("doc_id is not null").withColumn("_shared", F.lit(True)))
    number = F.when(F.col("_shared") | F.col("doc_id").isNull(), content.bitwiseOR(SHARED_ID).bitwiseAND(2 * SHARED_ID - 1))
    return docs.join(several, "doc_id", "left").withColumn("_row", F.coalesce(number, "doc_id")), True


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    work = WorkTables(spark, "pipeline-quality")
    rows, _ = _numbered(docs, work, "doc_id", "text", "lang", "source")
    verdicts = text_outliers(rows, work, id_column="_row")
    return rows.join(verdicts.where("not kept").select("_row"), "_row", "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of similar ones, and one row of those that repeat an id and its text."""
    work = WorkTables(spark, "pipeline-similar")
    rows, shared = _numbered(docs, work, "doc_id", "text")
    groups = similar_texts(rows, work, id_column="_row")
    left = rows.join(groups.where("_row != component_id").select("_row"), "_row", "left_anti")
    if shared:
        repeated = F.col("_row") >= SHARED_ID
        left = left.where(~repeated).unionByName(left.where(repeated).dropDuplicates(["doc_id", "text"]))
    return left.select(docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes passages that an earlier document has too, and documents of which nothing is left."""
    edited = remove_repeated_spans(docs, WorkTables(spark, "pipeline-passages"))
    left = edited.where((F.col("removed_bytes") == 0) | (F.btrim("text", F.lit(" \t\n\x0b\f\r")) != ""))
    size = F.when(F.col("removed_bytes") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(dict(docs.dtypes)["n_chars"])
    return left.withColumn("n_chars", size).select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and thins out documents until every source has its weight."""
    return mix_sources(docs).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encodes every document; ids are packed 32-bit integers, offsets the tokens' places in the text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_texts(docs, ranks).select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", quality),
    ("n-gram Jaccard join", near_duplicates),
    ("substring dedup", repeated_passages),
    ("mixing sources to target weights", source_mix),
    ("byte-level BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    work = WorkTables(spark, "corpus-pipeline")
    for _, stage in STAGES:
        before, docs = docs, work.keep(stage(spark, docs, tables_dir))
        work.drop(before)
    return docs
