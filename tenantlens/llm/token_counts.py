"""Token counts of whole texts.

Before the job, every vocabulary string is put to the tokenizer; those that come back as one
token are proven whole. A pre-token among them counts as one at once, and only the rest is merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tenantlens.llm.arrow import slices, small_batches
from tenantlens.llm.tokens import PieceEncoder, byte_letters


def whole_tokens(tokenizer_json: str) -> frozenset[str]:
    """Vocabulary strings that the tokenizer encodes, standing alone, as exactly one token."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    suffix = tokenizer.model.end_of_word_suffix or ""
    byte = {letter: value for value, letter in byte_letters().items()}
    strings = []
    for entry in tokenizer.get_vocab():
        if entry.endswith(suffix) and all(letter in byte for letter in entry.removesuffix(suffix)):
            text = bytes(byte[letter] for letter in entry.removesuffix(suffix)).decode("utf-8", "replace")
            if text.isalpha():
                strings.append(text)
    encoded = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return frozenset(text for text, found in zip(strings, encoded) if len(found.ids) == 1)


class TokenCounter(PieceEncoder):
    """Counts ids instead of listing them: every part's value is its number of tokens."""

    def __init__(self, tokenizer_json: str, whole: frozenset[str]):
        super().__init__(tokenizer_json)
        self.whole = whole

    def count(self, texts: pa.Array) -> np.ndarray:
        _, bounds = self.encode(texts)
        return np.diff(bounds)

    def _part(self, part: str) -> bytes:
        return b"\0" * self.dtype.itemsize if part in self.whole else super()._part(part)


_COUNTERS: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) per row of ``docs``.

    No token is added at the ends; special strings in a text count as the library reads them.
    A null or empty text has 0 of both.
    """
    spark = docs.sparkSession
    small_batches(spark)
    shared = spark.sparkContext.broadcast((tokenizer_json, whole_tokens(tokenizer_json)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value[0])
        counter = _COUNTERS.setdefault(key, None) or TokenCounter(*shared.value)
        _COUNTERS[key] = counter
        for batch in slices(batches, max_bytes=8_000_000):
            text = batch.column("text")
            n = counter.count(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(text).fill_null(0).cast(pa.int64()), pa.array(n, pa.int64()), pa.array(n > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
