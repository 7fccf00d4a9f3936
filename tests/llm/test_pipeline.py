import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents_and_the_columns(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd)
        assert docs.schema.names == documents.columns and dict(docs.dtypes) == dict(documents.dtypes), name
    assert 0 < docs.select("doc_id").distinct().count() < documents.count()


def test_whole_run(spark, odd):
    found = corpus_pipeline.run(spark, odd)
    assert found.where(F.octet_length("ids") != 4 * F.col("n_tokens")).isEmpty() and not found.isEmpty()


def made_up(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string")
    return table.withColumns({"lang": F.lit("en"), "source": F.lit("s"), "n_chars": F.length("text").cast("long")})


def left_by(stage, spark, rows):
    return sorted((r.doc_id or 0, r.text) for r in stage(spark, made_up(spark, rows), "").collect())


GOOD, OTHER = (" ".join(f"{name}{i}" for i in range(40)) for name in ("word", "term"))


def test_quality_judges_rows_that_share_an_id_or_have_none(spark):
    rows = [(None, "too short"), (None, GOOD), (1, "too short"), (1, OTHER), (2, "too short"), (3, GOOD)]
    assert left_by(corpus_pipeline.quality, spark, rows) == [(0, GOOD), (1, OTHER), (3, GOOD)]


def test_one_document_of_a_group_stays_whatever_the_ids(spark):
    rows = [(None, GOOD), (None, GOOD), (4, GOOD), (5, OTHER), (5, OTHER), (5, GOOD), (6, "a text of its own"), (None, "another one")]
    assert left_by(corpus_pipeline.near_duplicates, spark, rows) == [(0, "another one"), (4, GOOD), (5, OTHER), (6, "a text of its own")]
