"""Byte-level tokenizer on a small vocabulary made up for the test."""

import json

import pytest

pytest.importorskip("tiktoken")
pytest.importorskip("tokenizers")

from finmart.llm.byte_tokens import ByteTokenizer, _byte_letters


def test_plain_texts_do_not_load_the_second_tokenizer():
    letters = _byte_letters()
    tokenizer = ByteTokenizer(json.dumps({"added_tokens": [{"content": "<end>"}], "model": {"vocab": letters}}))
    assert tokenizer.encode(["ab c"]) == [b"".join(x.to_bytes(4, "little") for x in b"ab c")]
    assert "whole" not in vars(tokenizer)
