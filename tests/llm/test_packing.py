"""Packings against exhaustive search; placed pieces against the token ids."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from cohortlab.llm import packing as P


def fewest_bins(pieces: tuple[int, ...], capacity: int) -> int:
    @lru_cache(None)
    def solve(left: tuple[int, ...]) -> int:
        if not left:
            return 0
        first, rest = left[0], left[1:]
        best = len(left)
        for mask in range(1 << len(rest)):
            inside = [x for i, x in enumerate(rest) if mask >> i & 1]
            if first + sum(inside) <= capacity:
                best = min(best, 1 + solve(tuple(x for i, x in enumerate(rest) if not mask >> i & 1)))
        return best
    return solve(tuple(sorted(pieces, reverse=True)))


def test_small_packings_are_optimal():
    rng = random.Random(2)
    for _ in range(150):
        pieces = [rng.randint(1, 20) for _ in range(rng.randint(0, 9))]
        bins = P.pack(dict(Counter(pieces)), 20)
        held = Counter()
        for times, content in bins:
            assert sum(content) <= 20
            for n in content:
                held[n] += times
        assert held == Counter(pieces)
        assert sum(t for t, _ in bins) == fewest_bins(tuple(pieces), 20)


def test_large_packing_is_near_its_bound():
    rng = np.random.default_rng(1)
    pieces = Counter(np.minimum(1024, rng.lognormal(6, 1, 200_000).astype(int) + 1).tolist())
    bins = sum(t for t, _ in P.pack(dict(pieces), 1024))
    least = max(sum(n * c for n, c in pieces.items()) / 1024, sum(c for n, c in pieces.items() if n > 512))
    assert bins <= 1.002 * least + 1


def test_packed_documents(spark):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [None, "", "short text", "word " * 40, "a b c " * 500, "x1 y2 " * 85, "same", "same"] + ["tie"] * 30
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(2, "short text", "x")],
                                 "doc_id long, text string, length string")
    rows = P.pack_documents(docs, folder, capacity=64).collect()
    sequences = defaultdict(list)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        part = np.array(ids[r.start : r.start + r.length], "<u4")
        assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
        assert r.piece == 0 and r.start == 0 or r.length == 64
        sequences[r.sequence_id].append((r.offset, r.length))
    total = sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in [*texts, "short text"])
    assert sum(r.length for r in rows) == total
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert P.pack_documents(docs.limit(0), folder).count() == 0
