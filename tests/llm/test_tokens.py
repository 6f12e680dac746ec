"""Batch ids against the tokenizer library on the same vocabulary."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from cohortlab.llm.tokens import ByteTokenizer


def test_ids_equal_library():
    folder = os.environ["TOKENIZER_DIR"]
    library, ours = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), ByteTokenizer(folder)
    rng = random.Random(1)
    pieces = ["a", "word", " ", "  ", "\n", "\t", "7", "12", "é", "Ü", "×", "½", "²", " ", "\u0085", ".", "!?", "_", "'s",
              "'", "東", " ", "<|endoftext|>", "\x1c", "\r\n", "ª", "-", "\x00", "…"]
    texts = ["".join(rng.choices(pieces[: rng.choice((5, 22, 29))], k=rng.randint(0, 12))) for _ in range(3000)]
    texts += pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))["text"].to_pylist()
    found = ours.encode_batch(pa.array(texts))
    for text, ids, expected in zip(texts, found, library.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == expected.ids, repr(text)
    assert [x.tolist() for x in ours.encode_batch(pa.array([None, ""], pa.string()))] == [[], []]
    assert ours.encode_batch(pa.array([], pa.string())) == []
