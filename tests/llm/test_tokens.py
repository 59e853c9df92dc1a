"""Encoding by known words, packing and token files against the tokenizer itself."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from retentionkit.llm import packing, token_files, tokens, wordbytes
from retentionkit.llm.tokens import WordIds, read_tokenizer
from tests.llm.helpers import SCHEMA, made_up_docs

ODD = ["it's <|endoftext|> x", "<|EndOfText|> A", "Ébène ÀÇ naïve's d'll", "éa ́ ß÷ÿ İstanbul ΣΑΣ ﬁ", "a\x1cb\x85c\xa0d　e", "日本語 テキスト 123abc", "don't're''s", "", "x_y-z !!a 1a!!b", "x!'s '!a“,b…!c ,“", "q" * 700 + " w", None, " ", "a b " * 9000]


@pytest.fixture(scope="module")
def tokenizer_json():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("at_once", [1 << 21, 64])
def test_known_words_give_the_tokenizers_ids(tokenizer_json, monkeypatch, at_once):
    monkeypatch.setattr(wordbytes, "BYTES_AT_ONCE", at_once)
    encoder, whole = WordIds(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    for texts in [ODD, *([t] for t in ODD), []]:
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def expected_ids(tokenizer_json, text, end_id):
    return np.array([*Tokenizer.from_str(tokenizer_json).encode(text or "", add_special_tokens=False).ids, end_id], "<u4")


def test_packed_pieces_fill_sequences(spark, tokenizer_json):
    docs = made_up_docs(spark, 200)
    capacity = 256
    got = packing.pack_documents(docs, tokenizer_json, capacity).collect()
    pieces = []
    for r in docs.collect():
        ids = expected_ids(tokenizer_json, r.text, 1)
        pieces += [(r.doc_id, k // capacity, k, len(ids[k : k + capacity]), zlib.crc32(ids[k : k + capacity].tobytes())) for k in range(0, len(ids), capacity)]
    assert sorted(map(str, pieces)) == sorted(str((r.doc_id, r.piece, r.start, r.length, r.ids_crc32)) for r in got)
    bins = defaultdict(list)
    for r in got:
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(bins) <= 1.02 * sum(r.length for r in got) / capacity + 1
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_json).count() == 0


def test_plan_places_every_piece():
    r = np.random.default_rng(3)
    counts = np.bincount(np.minimum(1000, r.geometric(0.01, 50_000)), minlength=1001)
    places = packing.plan_bins(counts)
    assert (np.bincount(places[:, 0], minlength=1001) > 0).tolist() == (counts > 0).tolist()
    ideal = -(-int((counts * np.arange(1001)).sum()) // 1000)
    n_bins = places[:, 2].max() + 1
    assert ideal <= n_bins + 1 and n_bins <= 1.01 * ideal


def test_wavelet_matrix_answers_like_the_plain_list():
    r = np.random.default_rng(1)
    for n, top in ((0, 1), (1, 1), (64, 3), (1000, 50_000), (777, 20)):
        ids = r.integers(0, top, n).astype(np.uint32)
        stored = token_files.WaveletMatrix.from_bytes(token_files.WaveletMatrix.build(ids).to_bytes())
        assert np.array_equal(stored.decode(), ids)
        assert [stored.access(k) for k in range(0, n, 7)] == ids[::7].tolist()
        for token in {*ids[:5].tolist(), 2, 70_000}:
            where = np.flatnonzero(ids == token)
            assert stored.rank(token, n // 2) == (where < n // 2).sum()
            assert [stored.select(token, k) for k in range(min(3, len(where)))] == where[:3].tolist()
            assert stored.select(token, len(where)) == -1


def test_token_files_round_trip(spark, tokenizer_json, tmp_path, monkeypatch):
    docs = made_up_docs(spark, 150)
    token_files.write_token_files(docs, str(tmp_path / "t"), tokenizer_json)
    got = token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("start").collect()
    rows = [(r.doc_id, expected_ids(tokenizer_json, r.text, 2)) for r in docs.collect()]
    ids = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert ids == sorted(ids) and len(got) == len(rows)
    at = 0
    for r in got:
        assert r.start == at
        at += r.n_tokens
    assert sorted(str((i, len(e), zlib.crc32(e.tobytes()))) for i, e in rows) == sorted(str((r.doc_id, r.n_tokens, r.ids_crc32)) for r in got)
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), str(tmp_path / "empty"), tokenizer_json)
    assert token_files.read_token_files(spark, str(tmp_path / "empty")).count() == 0


def test_waiting_workers_hold_little_memory(tokenizer_json, monkeypatch):
    released = []
    monkeypatch.setattr(pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: released.append(len(seen))))
    seen, batch = [], pa.RecordBatch.from_pydict({"text": ["one", "two", "three"]})
    for part in wordbytes.small_batches([batch, batch], most=3):
        seen += part["text"].to_pylist()
    assert seen == 2 * ["one", "two", "three"] and released == [6]
    assert list(wordbytes.small_batches([])) == []
    monkeypatch.delenv("TOKENIZERS_PARALLELISM", raising=False)
    tokens.word_ids.cache_clear()
    tokens.word_ids(tokenizer_json)
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"
