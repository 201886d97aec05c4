"""Token files, packing, and the encoder behind them."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from flatledger.llm import best_fit_packing, token_files
from flatledger.llm.tokens import WordEncoder

from .rows import clashing, documents, frame


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoded(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in documents()}


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoder_equals_the_library(vocabulary):
    ours, library = WordEncoder(vocabulary), Tokenizer.from_file(vocabulary)
    texts = ["Don't stop: it's 1,234.50 km!", "ΣΑΣ ß Ünïcödé été", "a b\x1cc", "日本語 text", "don't’s 'll", "  ", "ªº"]
    for text in texts + [r[1] for r in documents() if r[1]]:
        assert ours.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_words_with_punctuation_reuse_their_letters(vocabulary, monkeypatch):
    ours, library, whole = WordEncoder(vocabulary), Tokenizer.from_file(vocabulary), []
    encode = ours._whole
    monkeypatch.setattr(ours, "_whole", lambda text: whole.append(text) or encode(text))
    text = "House, house. Élan... house! boat, s. A&B e\u0301, boat,"
    assert ours.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert whole == [",", ".", "...", "!", "A&B", "e\u0301,"]


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 31])
def test_packed_bits_round_trip_and_random_access(width):
    rng = np.random.default_rng(width)
    docs = [rng.integers(0, 1 << width, n).astype("<u4") for n in (0, 1, 5, 300, 77)]
    ids = np.concatenate(docs)
    shard = token_files.Shard(token_files.write_shard(3, 1, width, [4, 5, 6, 7, 8], [d.tobytes() for d in docs], block=64))
    assert (shard.doc_ids.tolist(), shard.starts.tolist()) == ([4, 5, 6, 7, 8], [0, 0, 1, 6, 306, 383])
    for a, b in [(0, 383), (0, 1), (63, 65), (64, 128), (370, 383), (9, 9)]:
        assert shard[a:b].tolist() == ids[a:b].tolist()


def test_token_files_hold_every_document_in_order(spark, vocabulary, encoded):
    got = token_files.round_trip(spark, clashing(frame(spark)), vocabulary, shard_ids=2000).collect()
    start = 0
    for row in sorted(got, key=lambda r: r["doc_id"]):
        ids = encoded[row["doc_id"]] + [2]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), crc(ids))
        start += len(ids)
    assert len(got) == len(encoded)
    assert token_files.round_trip(spark, frame(spark, []), vocabulary).count() == 0


def test_packing_places_every_piece(spark, vocabulary, encoded):
    got = best_fit_packing.pack(spark, clashing(frame(spark)), vocabulary, capacity=300).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    for doc, ids in encoded.items():
        ids = ids + [1]
        cut = [(k, a, len(ids[a : a + 300]), crc(ids[a : a + 300])) for k, a in enumerate(range(0, len(ids), 300))]
        assert sorted(pieces[doc]) == cut
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 300
    large = sum(r["length"] > 150 for r in got)
    assert len(sequences) <= 1.03 * max(large, -(-sum(r["length"] for r in got) // 300)) + 1
    assert best_fit_packing.pack(spark, frame(spark, []), vocabulary).count() == 0


def test_packing_plan_is_near_the_bound():
    rng = random.Random(1)
    for mean in (40, 300, 900):
        counts: dict[int, int] = defaultdict(int)
        for _ in range(3000):
            counts[min(1000, int(rng.expovariate(1 / mean)) + 1)] += 1
        plan = best_fit_packing.pack_lengths(counts, 1000)
        placed: dict[int, int] = defaultdict(int)
        for filling, times in plan:
            assert sum(n * k for n, k in filling.items()) <= 1000
            for n, k in filling.items():
                placed[n] += k * times
        assert placed == counts
        large = sum(c for n, c in counts.items() if n > 500)
        bound = max(large, -(-sum(n * c for n, c in counts.items()) // 1000))
        assert sum(t for _, t in plan) <= bound * 1.03 + 1
