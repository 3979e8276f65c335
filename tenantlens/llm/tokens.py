"""Exact tokenizer ids of whole texts, with every repeated word encoded only once.

Both supported tokenizer kinds of the ``tokenizers`` library split a text into pre-tokens
that never reach across a space followed by a visible character, so the ids of a text are
the ids of its space-separated pieces in a row. Arrow finds the distinct pieces of a batch; one
seen before comes from a bounded memo; a new one is cut into pre-tokens, and only those not seen
before are merged by the library's own model. Pieces with rare characters or special strings go
to the library whole.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

LEADING_SPACE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters below this one are composed already and belong to the same Unicode classes
# in every version of the character tables.
PLAIN_LIMIT = "ɐ"
# A space with white space or nothing behind it: such texts are cut with more care.
ODD_SPACING = " ([\\s\\x0b\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]|$)"


def byte_letters() -> dict[int, str]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Memo(dict):
    """Computes a missing value once; keeps it while there is room."""

    def __init__(self, compute, room: int):
        super().__init__()
        self.compute, self.room = compute, room

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) < self.room and len(key) <= 24:
            self[key] = value
        return value


class PieceEncoder:
    """Encodes texts with one tokenizer file, given as its JSON text.

    ``end_id`` is appended to every text if given. Ids are little-endian unsigned integers of
    ``dtype`` (two bytes where the vocabulary allows it).
    """

    def __init__(self, tokenizer_json: str, end_id: int | None = None, room: int = 400_000):
        spec = json.loads(tokenizer_json)
        split = spec["pre_tokenizer"]
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merge = self.tokenizer.model.tokenize
        wide = self.tokenizer.get_vocab_size() > 1 << 16
        self.dtype, self.code = np.dtype("<u4" if wide else "<u2"), "I" if wide else "H"
        self.end_id = end_id
        self.special = [token["content"] for token in spec["added_tokens"]]
        if any(mark.isalpha() for mark in self.special):
            raise ValueError("special tokens made of letters only are not supported")
        self.drops_space = split["type"] == "Sequence"
        pattern = split["pretokenizers"][0]["pattern"]["Regex"] if self.drops_space else LEADING_SPACE
        self.pretokens = regex.compile(pattern).findall
        self.letters = byte_letters()
        self.pieces = Memo(self._piece, room)
        self.parts = Memo(self._part, room)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text starts (and the last ends).

        A null text counts as empty.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        whole: dict[int, bytes] = {}
        if not self.drops_space:
            odd = pc.match_substring_regex(texts, ODD_SPACING)
            for row in np.flatnonzero(odd.to_numpy(zero_copy_only=False)):
                whole[row] = b"".join(map(self.pieces.__getitem__, re.split(r"(?= \S)", texts[row].as_py())))
            texts = pc.if_else(odd, "", texts)
        split = pc.split_pattern(texts, " ")
        starts = split.offsets.to_numpy().astype(np.int64)
        coded = split.flatten().dictionary_encode()
        which, distinct = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.drops_space:
            known = list(map(self.pieces.__getitem__, distinct))
        else:  # all pieces but a text's first keep the space before them
            known = [self.pieces[" " + piece] for piece in distinct]
            first = which[starts[:-1]]
            which = which.copy()
            which[starts[:-1]] = len(known) + np.arange(len(texts))
            known += [whole[row] if row in whole else self.pieces[distinct[k]] for row, k in enumerate(first)]
        ids = pa.array(known, pa.large_binary()).take(pa.array(which))
        _, ends, values = ids.buffers()
        ends = np.frombuffer(ends, np.int64, len(ids) + 1) if len(ids) else np.zeros(1, np.int64)
        values = np.frombuffer(values or b"", self.dtype)[: ends[-1] // self.dtype.itemsize]
        bounds = ends[starts] // self.dtype.itemsize
        if self.end_id is None:
            return values, bounds
        return np.insert(values, bounds[1:], self.end_id), bounds + np.arange(len(bounds))

    def _piece(self, piece: str) -> bytes:
        if piece.isascii() or max(piece) < PLAIN_LIMIT:
            plain = piece.lower() if self.drops_space else piece
            start = plain[:1] == " "
            if plain[start:].isalpha():
                return self.parts[plain]
            if plain[-1:] in (".", ",") and plain[start:-1].isalpha():
                return self.parts[plain[:-1]] + self.parts[plain[-1]]
            # the library may look for special strings before or after lower-casing
            if not any(mark in piece or mark in plain for mark in self.special):
                return b"".join(map(self.parts.__getitem__, self.pretokens(plain)))
        return self._bytes(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def _part(self, part: str) -> bytes:
        if not (part.isascii() and part.isalpha()):
            part = part.encode().decode("latin-1").translate(self.letters)
        return self._bytes([token.id for token in self.merge(part)])

    def _bytes(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes()


_ENCODERS: dict[tuple, PieceEncoder] = {}


def encoder(tokenizer_json: str, end_id: int | None = None) -> PieceEncoder:
    """This worker's encoder, kept between tasks together with what it has learnt."""
    key = (hash(tokenizer_json), end_id)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = PieceEncoder(tokenizer_json, end_id)
    return _ENCODERS[key]
