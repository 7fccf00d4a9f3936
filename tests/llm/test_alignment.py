"""Alignment of tokenizers against both libraries applied to whole texts, on odd texts made up for the tests."""

import collections
import hashlib
import random

import pytest

from orderflow.llm import jobs
from orderflow.llm.alignment import align_tokens


@pytest.fixture(scope="module")
def encode():
    import os

    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    # the printable bytes stand for themselves, the others for U+0100 and on
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(i): i for i in plain} | {chr(256 + k): i for k, i in enumerate(i for i in range(256) if i not in plain)}

    def both(text):
        """(id, bytes) of every token of each side."""
        of_a = a.encode(" " + text, add_special_tokens=False)
        of_b = b.encode(text)
        return ([(i, bytes(letters[c] for c in t)) for i, t in zip(of_a.ids, of_a.tokens)],
                [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in of_b])
    return both


def align(text, encode):
    """(n_a, n_b, groups, links), token by token."""
    sides = encode(text) if text else ([], [])
    if not text or any(b"".join(t for _, t in side) != b" " + text.encode() for side in sides):
        return 0, 0, "", []
    ends = []
    for side in sides:
        at, found = 0, {}
        for i, token in side:
            at += len(token)
            found[at] = i
        ends.append(found)
    shared = ends[0].keys() & ends[1].keys()
    groups = [[[], []]]
    for side, found in enumerate(ends):
        k = 0
        for end, i in found.items():
            groups[k][side].append(str(i))
            k += end in shared
            if k == len(groups):
                groups.append([[], []])
    groups = ";".join("|".join(map(",".join, group)) for group in groups[:-1])
    links = [(ends[0][end], ends[1][end]) for end in sorted(shared)]
    return len(sides[0]), len(sides[1]), groups, links


def test_odd_texts(spark, encode, tokenizers_dir):
    draw = random.Random(4)
    texts = [None, "", " ", "a", "  two  spaces ", "a\n  b   c \t d", "▁ under", "中文 字 🙂é ﬁ", "<s> <|endoftext|> </s>", "x" * 3000, "tail \n", "a\x00b"]
    texts += ["".join(draw.choices("ab's,.  \n\té　中 Tthe", k=draw.randrange(30))) for _ in range(3000)]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    found = align_tokens(table, f"{tokenizers_dir}/byte_bpe_50k.json", f"{tokenizers_dir}/piece_bpe_32k.model").collect()
    assert len(found) == len(texts)
    for r in found:
        n_a, n_b, groups, links = align(texts[r.doc_id], encode)
        assert (r.n_a, r.n_b, r.groups, len(r.links)) == (n_a, n_b, groups, 8 * len(links)), texts[r.doc_id]


def test_support_of_links_in_documents(spark, odd, encode):
    found = {r.doc_id: align(r.text, encode) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    counts = collections.Counter(link for *_, links in found.values() for link in links)
    highest = collections.Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = jobs.aligned_tokens(spark, odd).collect()
    assert len(rows) == len(found)
    for r in rows:
        n_a, n_b, groups, links = found[r.doc_id]
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == (n_a, n_b, len(links), len(links), digest)
        assert (r.n_best, r.count_sum) == (sum(counts[k] == highest[k[1]] for k in links), sum(counts[k] for k in links))


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert jobs.aligned_tokens(spark, scratch).collect() == []
