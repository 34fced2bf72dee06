"""Packing: token ids against the tokenizer itself, and sequences without gaps or overlaps."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from dispensary.llm import packing, running
from dispensary.llm.packing import Encoder, best_fit, pack

from tests.llm.texts import frame, words

FOLDER = os.environ["TOKENIZER_DIR"]


def tokenizer():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def test_ids_are_the_tokenizers(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 50)
    rng, marks = random.Random(4), ["a", "Bc", " ", " ", "\n", "\t", " ", "'s", "é", "1", "!", "<|endoftext|>", "中"]
    texts = ["".join(rng.choices(marks, k=rng.randint(0, 12))) for _ in range(5000)]
    encode = Encoder(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    for text, known in zip(texts, tokenizer().encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encode(text), "<u4").tolist() == known.ids, repr(text)


def test_sequences_are_full_and_whole(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_BUCKET", 30)
    rng = random.Random(6)
    rows = [(i, words(rng, rng.randint(0, 60))) for i in range(300)] + [(i, "same text") for i in range(300, 400)]
    rows += [(500, None), (501, "a<|endoftext|>b"), (502, words(rng, 900)), (503, "same text"), (503, "same text"), (None, "x")]
    got = pack(frame(spark, rows).selectExpr("*", "1 as piece", "2 as length", "'r' as rank"), capacity=128).collect()
    ids = {i: [*tokenizer().encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows}
    pieces, places = defaultdict(list), defaultdict(list)
    for r in got:
        own = np.array(ids[r.doc_id][r.start : r.start + r.length], dtype="<u4")
        assert len(own) == r.length and crc32(own.tobytes()) == r.ids_crc32
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        places[r.sequence_id].append((r.offset, r.length))
    for i, own in pieces.items():
        assert sum(n for *_, n in own) == len(ids[i]) * (2 if i == 503 else 1)
        if len(ids[i]) <= 128:
            assert len(own) == (2 if i == 503 else 1)
        else:
            assert {n for k, _, n in own if k} == {128} and sorted(k for k, *_ in own) == list(range(len(own)))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 128
    least = -(-sum(r.length for r in got) // 128)
    assert len(places) <= least * 1.02 + 1


def test_best_fit_takes_the_smallest_gap():
    runs = best_fit({6: 1, 7: 1, 3: 1, 4: 1}, 10)
    placed = {r.length: (r.sequence, r.offset) for r in runs.itertuples()}
    assert placed == {7: (0, 0), 6: (1, 0), 4: (1, 6), 3: (0, 7)}
    assert len(best_fit({}, 10)) == 0


def test_no_rows(spark):
    assert pack(frame(spark, [])).count() == 0
