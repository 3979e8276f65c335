"""Corpus operators against brute force, on small rows made up for the tests.

Secrets, license lines and benchmark passages below are invented.
"""

from __future__ import annotations

import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenantlens.llm import (decontamination, language_id, license_scan, packing, quality_rules, quality_votes, secret_scan, simhash,
                            token_counts, token_files)
from tenantlens.llm.jobs import tokenizer
from tenantlens.llm.scratch import Scratch
from tenantlens.llm.tokens import PieceEncoder

SCHEMA = "doc_id long, text string, source string, row string"
PIECES = ["a", "The", "é", " ", "  ", "\n", "\t", ".", ",", "'s", "don't", "12", "²", "Σ", "ß", "İ", "中文", "́", "<|endoftext|>", " of",
          "\x1c", " ", "$$$", "\r\n", "🙂", "\x85"]


def odd_rows() -> list[tuple]:
    """Nulls, empty and long texts, repeated rows, and a column named like an internal one."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [None, "", " ", "word", "One two\nOne two\nthree", " ".join(rng.choices(words, k=30_000))]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(30)]
    texts += ["".join(rng.choices(PIECES, k=40)) for _ in range(30)]
    texts += [texts[8] + " more", texts[8]]
    rows = [(k, text, "src", "x") for k, text in enumerate(texts)]
    return [*rows, rows[3], (None, "no id here", None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(name):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 25))) for _ in range(3000)]
    own, library = PieceEncoder(tokenizer(name)), Tokenizer.from_str(tokenizer(name))
    ids, bounds = own.encode(pa.array(texts))
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(bounds)] == expected


def test_token_counts_and_files(spark, docs):
    library = Tokenizer.from_str(tokenizer("word_bpe_49k.json"))
    size = lambda text: len(library.encode(text or "", add_special_tokens=False).ids)
    counted = token_counts.count_tokens(docs, tokenizer("word_bpe_49k.json")).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in counted) == Counter((i, len((t or "").encode()), size(t)) for i, t, *_ in odd_rows())
    path = Scratch(spark, "test").path("ids")
    token_files.write_ids(docs, path, tokenizer("word_bpe_49k.json"))
    stored = sorted(token_files.read_ids(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in stored] == sorted((i for i, *_ in odd_rows()), key=lambda i: -1 if i is None else i)
    assert [r.start for r in stored] == [0, *itertools.accumulate(r.n_tokens for r in stored)][:-1]
    ids = {(i, tuple([*library.encode(t or "", add_special_tokens=False).ids, 1])) for i, t, *_ in odd_rows()}
    assert {(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in stored} == ids


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_bits_unpack_anywhere(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 999, dtype=np.uint32)
    data = token_files.pack(ids, bits)
    assert len(data) == -(-999 * bits // 8)
    for start, stop in ((0, 999), (5, 6), (333, 998), (7, 7)):
        assert (token_files.unpack(data, bits, start, stop) == ids[start:stop]).all()


def test_hilbert_neighbours_touch():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    place = packing.hilbert(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_packing_covers_every_id_once(docs):
    rows = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), length=64).collect()
    library = Tokenizer.from_str(tokenizer("byte_bpe_50k.json"))
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t, *_ in odd_rows() if i is not None}
    sizes = Counter()
    for sequence, pieces in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for piece in pieces:
            assert piece.offset == end and piece.length > 0
            end += piece.length
            sizes[piece.doc_id] += piece.length
            if piece.doc_id is not None:
                own = np.array(ids[piece.doc_id][piece.start:piece.start + piece.length], "<u4")
                assert piece.ids_crc32 == zlib.crc32(own.tobytes())
        assert end in (1, 2, 4, 8, 16, 32, 64)
    repeats = Counter(i for i, *_ in odd_rows())
    assert all(sizes[i] == len(own) * repeats[i] for i, own in ids.items())


@pytest.mark.parametrize("slice_chars", [10, 1_000_000])
def test_benchmark_windows(spark, docs, slice_chars):
    texts = {i: t for i, t, *_ in odd_rows()}
    long = texts[5].split()
    items = [("a", " ".join(long[100:140])), ("b", " ".join(long[130:150])), ("c", "Word"), ("d", None), (None, "word"), ("e", "..."), ("a", " ".join(long[100:140]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: r for r in decontamination.find_benchmark(docs.select("doc_id", "text"), benchmark, slice_chars=slice_chars).collect()}
    assert (got[5].n_hit, got[5].items, got[5].contaminated) == (50, ["a", "b"], False)
    assert (got[3].n_hit, got[3].items, got[3].contaminated) == (1, ["c"], True)
    assert (got[0].n_words, got[0].n_hit, got[0].contaminated) == (0, 0, False)
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(odd_rows()) - sum(r[1] == "word" for r in odd_rows())


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False)) for _ in range(3000)]
    # forty scattered groups and one dense one, larger than a block
    bits = np.unique(np.concatenate([base, base[np.arange(3000) % 40 * (np.arange(3000) % 5 == 0)] ^ np.array(flips, np.uint64)]))
    parent = list(range(len(bits)))

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for i in range(len(bits)):
        for j in np.flatnonzero(np.bitwise_count(bits[i + 1:] ^ bits[i]) <= 4) + i + 1:
            a, b = find(i), find(int(j))
            parent[max(a, b)] = min(a, b)
    marked = spark.createDataFrame([(k, int(b)) for k, b in enumerate(bits.view(np.int64))], "doc_id long, fingerprint long")
    got = {r.doc_id: r.first for r in simhash.group(marked, "doc_id", Scratch(spark, "test")).select("doc_id", "first").collect()}
    assert got == {k: find(k) for k in range(len(bits))}


def test_one_row_of_each_group_stays(docs):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(odd_rows())
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.component_id for r in found})


def test_quality_rules(docs):
    got = {r.doc_id: r for r in quality_rules.judge(docs).collect() if r.doc_id is not None}
    for i, text, *_ in odd_rows():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {k + s for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for s in range(5)}
        if i is not None:
            assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert got[4].n_dup_lines == 1
    effect = {r.rule: r for r in quality_rules.ablation(quality_rules.ledger(docs), "v1").collect()}
    assert effect["few_words"].n_failed == sum(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) < 10 for _, t, *_ in odd_rows())


def test_licenses():
    notices = license_scan.Notices(license_scan.NOTICES)
    n, places, first, last, base, labels, score, _ = license_scan.scan("It is under the MIT License. CC BY, cc by!", notices)
    assert (n, places, first, last, base, score) == (10, 3, 4, 8, "cc-by,mit", 1.0)
    *_, base, labels, score, spans = license_scan.scan("Redistributon and use in sorce and binary forms is fine", notices)
    assert (base, labels) == ("", "bsd") and 0.9 < score < 1 and spans[0]["first"] <= 1
    assert license_scan.scan(None, notices)[:6] == (0, 0, None, None, "", "")


def test_secrets(spark):
    rng = random.Random(2)
    hexes = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(40)]
    rows = [(k, f'before it token = "{h}" after {k:016d} end', "src", "x") for k, h in enumerate(hexes)] + [(99, None, None, None), (98, "", None, "y"), (None, "plain words", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = secret_scan.find_secrets(docs).collect()
    assert {(r.doc_id, r.start, r.length) for r in found} == {(k, 19, 40) for k in range(40)}
    mended = {r.doc_id: r.text for r in secret_scan.remove_secrets(docs).collect()}
    assert mended[3] == f'before it token = "{secret_scan.MARK}" after {3:016d} end' and len(mended) == len(rows) and mended[None] == "plain words"


def test_forest_learns_both_kinds_however_often_one_repeats(spark):
    kinds = {0.0: dict.fromkeys(secret_scan.FEATURES, 0.0) | {"length": 16.0, "digits": 1.0},
             1.0: dict.fromkeys(secret_scan.FEATURES, 0.0) | {"length": 40.0, "different": 16.0, "credential": 1.0, "assigned": 1.0}}
    rows = [(*kinds[kind].values(), kind) for kind, n in ((0.0, 300), (1.0, 300)) for _ in range(n)]
    labelled = spark.createDataFrame(rows, [*secret_scan.FEATURES, "is_secret"])
    forest = secret_scan.learn(labelled, most=50)
    assert forest is not None
    assert {(r.is_secret, r.score >= 0.5) for r in secret_scan.judge(labelled, forest).collect()} == {(0.0, False), (1.0, True)}
    assigned = labelled.limit(1).withColumn("assigned", F.lit(1.0)).withColumn("credential", F.lit(0.0))
    assert secret_scan.judge(assigned, None).first().score < 0.5


def test_language_and_quality_learn_from_labels(spark):
    rng = random.Random(4)
    say = lambda words, n: " ".join(rng.choices(words, k=n))
    words = {"en": ["the", "house", "and", "with", "that"], "de": ["das", "haus", "und", "mit", "dass"]}
    rows = [(k, say(words[lang], 30), lang) for k in range(60) for lang in words]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "that house"), (2, "das haus"), (3, None), (4, "12 !"), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify(asked, language_id.learn(labelled)).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    assert {r.lang_pred for r in language_id.identify(asked, language_id.learn(labelled.limit(0))).collect()} == {"und"}
    docs = spark.createDataFrame([(k, say(words["en"], 30) if k % 2 else "BUY!! NOW!! $$$ " * 9) for k in range(80)], "doc_id long, text string")
    voters = quality_votes.learn(docs.where("doc_id < 60").selectExpr("doc_id", "doc_id % 2 as quality"), docs)
    assert all(r.predicted == r.doc_id % 2 for r in quality_votes.score(docs, voters).collect())
    assert {r.score for r in quality_votes.score(docs, None).collect()} == {0.5}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    byte, word = tokenizer("byte_bpe_50k.json"), tokenizer("word_bpe_49k.json")
    path = Scratch(spark, "test").path("none")
    token_files.write_ids(none, path, word)
    for result in (packing.pack_documents(none, byte), token_files.read_ids(spark, path), token_counts.count_tokens(none, word), simhash.near_duplicates(none),
                   simhash.drop_near_duplicates(none), quality_rules.judge(none), license_scan.find_licenses(none), secret_scan.find_secrets(none),
                   secret_scan.remove_secrets(none), decontamination.remove_contaminated(none, none.selectExpr("doc_id as item_id", "text"))):
        assert result.count() == 0
