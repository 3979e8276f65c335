"""Token ids of special strings, on texts made up for the tests."""

from __future__ import annotations

import itertools

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tenantlens.llm.jobs import tokenizer
from tenantlens.llm.tokens import PieceEncoder


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_special_strings_count_only_as_written(name):
    texts = ["<|ENDOFTEXT|>", "An <|EndOfText|> in Here", "x<|endoftext|>Y <|ENDOFTEXT|><|endoftext|>Z"]
    ids, bounds = PieceEncoder(tokenizer(name)).encode(pa.array(texts))
    expected = [e.ids for e in Tokenizer.from_str(tokenizer(name)).encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(bounds)] == expected
