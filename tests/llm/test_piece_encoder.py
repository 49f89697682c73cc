"""What the encoder remembers of the pieces it has coded; the words are made up."""

import random

import numpy as np
import pyarrow as pa

from tagwave.llm import token_files
from tagwave.llm.queries import word_tokenizer
from tagwave.llm.textscan import text_slices


def test_encoder_remembers_common_pieces_only(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_PIECES", 300)
    with open(word_tokenizer(), encoding="utf-8") as f:
        encoder = token_files.PieceEncoder(f.read(), 2, np.dtype("<u2"))
    rng, common, learnt = random.Random(3), [f"common{i}" for i in range(40)], []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda data, starts, ends, hashes: (learnt.extend(data[a:b].tobytes().decode() for a, b in zip(starts, ends)), learn(data, starts, ends, hashes)))
    for _ in range(60):
        texts = [" ".join([*common, *(f"rare{rng.randrange(10**9)}" for _ in range(30))]), "", "common1, common2."]
        for _, data, offsets in text_slices(pa.array(texts)):
            ids, sizes = encoder.encode(data, offsets)
            expected = [encoder.encode_whole(t) for t in texts]
            assert sizes.tolist() == [len(e) for e in expected] and ids.tolist() == np.concatenate(expected).tolist()
        assert len(encoder.starts) <= 300 + 80
    assert all(learnt.count(word) == 1 for word in common)
