"""Token ids by a rank file against the library itself."""

import hashlib

import numpy as np
import pytest

from finmart.llm import queries, rank_tokens

ODD_TEXTS = ["", " ", "  a  b\nc ", "a\t\tb", "Grüße 漢字 🙂", "a <|endoftext|>  b", "don't 123abc !!\n\n x's", "x\x1cy \x85 　z"]


@pytest.fixture(scope="module")
def ranks():
    return queries.tokenizer_path("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer(ranks):
    with open(ranks, "rb") as file:
        return rank_tokens.RankTokenizer(file.read())


def test_parts_of_long_texts_give_the_ids_of_the_whole(tokenizer, monkeypatch):
    monkeypatch.setattr(rank_tokens, "PART", 40)
    monkeypatch.setattr(rank_tokens, "LONG_SPACE", 3)
    monkeypatch.setattr(rank_tokens, "_LONG_SPACE", __import__("re").compile(rf"[{rank_tokens.SPACE}]{{3,}}"))
    for text in [*ODD_TEXTS, "漢字、" * 60 + "it's " * 40 + "  a\n\n b" * 50, "a1'll" * 90, "end" * 30 + " \n\t  ", "    x" * 30]:
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == tokenizer.encoding.encode_ordinary(text)


def test_very_long_runs_of_space(tokenizer):
    text = "a" + " " * 2_000_000 + "b" + "\n" * 1_500_000
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_cut_sequences_decode_to_parts_of_characters(tokenizer):
    ids = tokenizer.encode("🙂漢")
    assert b"".join(tokenizer.decode(ids[i:i + 4]) for i in range(0, len(ids), 4)) == "🙂漢".encode()


def test_query_returns_counts_and_hashes_of_every_document(spark, tmp_path, tokenizer):
    texts = [*enumerate(ODD_TEXTS), (3, "a\t\tb"), (90, None), (None, "word " * 30_000)]
    spark.createDataFrame([(i, t, b"clash") for i, t in texts], "doc_id long, text string, ids binary").write.parquet(
        str(tmp_path / "documents.parquet"))
    expected = []
    for i, text in texts:
        ids = tokenizer.encoding.encode_ordinary(text or "")
        expected.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest()))
    found = [tuple(r) for r in queries.rank_round_trips(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert rank_tokens.decode_ids(rank_tokens.encode_texts(docs, ranks), ranks).count() == 0
