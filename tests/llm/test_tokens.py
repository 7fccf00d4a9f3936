"""Encoders against the libraries that define their formats, on odd texts made up for the tests."""

import base64
import hashlib
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from orderflow.llm import jobs
from orderflow.llm.byte_pairs import Vocabulary, decode_tokens, encode_texts
from orderflow.llm.token_files import WordTokenizer, read_token_files, write_token_files

# the cutting rules that the rank files were made with
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "a", "it's  we'll\n\n 's ''re x'ses", "é 中文 ½ 7a7\t b\x1c", "x" * 3000, "'" * 99 + "s", " " * 500 + "y",
       "tail \n", "<|endoftext|>", "word " * 4000]


@pytest.fixture(scope="module")
def ranks():
    import os

    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def library(ranks):
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(ranks, "rb"))}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def test_random_texts_encode_as_the_library_does(ranks, library):
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choices("ab'srevltmdST  \n\t.!7é　中\x00", k=draw.randrange(40))) for _ in range(5000)]
    words = Vocabulary(open(ranks, "rb").read())
    for text, ids in zip(texts, words.encode(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert words.decode(ids, words.offsets(ids)) == (text or "").encode()


def test_decoding_needs_little_memory(ranks):
    data = open(ranks, "rb").read()
    tracemalloc.start()
    assert Vocabulary(data).decode(b"", b"") == b""
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 16e6


def test_columns_pass_through_and_clashing_ones_are_replaced(spark, ranks):
    rows = [(i, text, "old", None) for i, text in enumerate(ODD)]
    encoded = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string, note string"), ranks)
    assert encoded.columns == ["doc_id", "text", "note", "ids", "offsets"]
    found = decode_tokens(encoded, ranks).orderBy("doc_id").collect()
    assert [bytes(r.decoded) for r in found] == [(t or "").encode() for t in ODD]
    assert decode_tokens(encoded.limit(0), ranks).collect() == []


def test_digests_of_documents(spark, odd, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for r in jobs.encoding_digests(spark, odd).collect():
        ids = np.array(library.encode_ordinary(texts[r.doc_id]), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_token_files_hold_all_ids_in_order(spark, odd):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    tokenizer.encode_special_tokens = True
    documents = spark.read.parquet(f"{odd}/documents.parquet").orderBy("doc_id").collect()
    start = 0
    for r, document in zip(jobs.token_file_index(spark, odd).orderBy("doc_id").collect(), documents, strict=True):
        ids = np.array([*tokenizer.encode(document.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(r) == (document.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_marks_between_texts_and_words(tokenizers_dir):
    from tokenizers import Tokenizer

    definition = open(f"{tokenizers_dir}/word_bpe_49k.json", encoding="utf-8").read()
    draw = random.Random(5)
    texts = ["word", ". next", ",", None, "A.", "", ".", "one, two.\n", "3.5, é. É,"]
    texts += ["".join(draw.choices("abZ.,. \n1é", k=draw.randrange(8))) for _ in range(3000)]
    library = Tokenizer.from_str(definition)
    for text, ids in zip(texts, WordTokenizer(definition).encode(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<i4").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_token_files_of_odd_rows(spark, scratch, tokenizers_dir):
    rows = [(None, "x"), (2, "same id"), (2, "same"), (1, None), (3, "w" * 5000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for name, table in (("some", documents), ("none", documents.limit(0))):
        write_token_files(table, f"{scratch}/{name}", f"{tokenizers_dir}/word_bpe_49k.json", 7)
    found = read_token_files(spark, f"{scratch}/some").orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, 1, 2, 2, 3] and found[1].ids == [7]
    assert [r.start for r in found] == [sum(len(x.ids) for x in found[:i]) for i in range(5)]
    assert read_token_files(spark, f"{scratch}/none").count() == 0
