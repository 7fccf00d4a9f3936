"""Jobs that apply the operators to a folder of tables.

Each takes ``(spark, tables_dir)`` and returns a DataFrame over the whole
table.  Tokenizer files come from ``tokenizer_dir``, by default the folder in
the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.alignment import align_tokens, link_support
from orderflow.llm.byte_pairs import decode_tokens, encode_texts
from orderflow.llm.language_model import language_model_scores
from orderflow.llm.mixing import mix_sources
from orderflow.llm.near_vectors import near_vectors
from orderflow.llm.preferences import rank_by_preference
from orderflow.llm.repeated_spans import remove_repeated_spans
from orderflow.llm.similar_texts import similar_texts
from orderflow.llm.spelling import count_words, spelling_variants
from orderflow.llm.text_outliers import text_outliers
from orderflow.llm.token_files import read_token_files, write_token_files
from orderflow.work import WorkTables

END_OF_DOCUMENT = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer_file(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def encoding_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes and decodes every document by byte-level BPE and returns digests of the ids and of the decoded bytes."""
    ranks = _tokenizer_file(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return decode_tokens(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents, with small sources repeated and large ones thinned out, in random order."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_texts(_table(spark, tables_dir, "documents"), WorkTables(spark, "similar-documents"), words=3, threshold=90)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return near_vectors(_table(spark, tables_dir, "embeddings"), WorkTables(spark, "near-vectors"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether it is kept among those of its language and source."""
    return text_outliers(_table(spark, tables_dir, "documents"), WorkTables(spark, "quality-verdicts"))


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as token files and returns, from the files, where each one's tokens are and their checksum."""
    path = f"{WorkTables(spark, 'token-files').folder}/tokens"
    write_token_files(_table(spark, tables_dir, "documents"), path, _tokenizer_file(tokenizer_dir, "word_bpe_49k.json"), END_OF_DOCUMENT)

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            packed = memoryview(lists.values.cast(pa.int32()).buffers()[1]).cast("B")
            first = lists.values.offset
            ends = [(first + end) * 4 for end in lists.offsets.to_pylist()]
            sums = [zlib.crc32(packed[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_files(spark, path).mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a quarter of the labels, chosen by checksum of the id, is held out."""
    held_out = lambda c: F.crc32(F.col(c).cast("string").cast("binary")) % 4 == 2
    ranked = rank_by_preference(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), ~held_out("id"))
    return ranked.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without passages that an earlier document has too."""
    return remove_repeated_spans(_table(spark, tables_dir, "documents"), WorkTables(spark, "repeated-passages"))


def word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents with the more frequent words they are variants of; one in 97 words has lost a letter first."""
    work = WorkTables(spark, "word-variants")
    return spelling_variants(count_words(_table(spark, tables_dir, "documents"), typo_every=97), work)


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers cover each document, with a digest of the groups and the corpus' support of their links."""
    pieces = _tokenizer_file(tokenizer_dir, "piece_bpe_32k.model")
    aligned = align_tokens(_table(spark, tables_dir, "documents"), _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    stored = WorkTables(spark, "aligned-tokens").keep(aligned.select("doc_id", "n_a", "n_b", digest, "links"))
    return link_support(stored, pieces).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is to a model learned from nine tenths of them, chosen by checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = language_model_scores(_table(spark, tables_dir, "documents"), ~held_out, WorkTables(spark, "language-scores"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
