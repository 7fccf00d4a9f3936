import pytest

from orderflow.work import WorkTables


@pytest.fixture()
def work(spark):
    return WorkTables(spark, "test")


@pytest.fixture()
def tokenizers_dir():
    import os

    return os.environ["TOKENIZER_DIR"]
