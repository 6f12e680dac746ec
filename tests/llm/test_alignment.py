"""Aligned tokens against a direct computation with the tokenizers themselves."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortlab.llm import alignment as A

TEXTS = [None, "", " ", "  ", "a", "Hello, world!  Two  spaces ", "tab\there\nand\r\n  lines", "naïve café — “quotes” 你好 🙂🙂",
         "it's <|endoftext|> and <s> or </s> <unk> text", "an odd ▁ mark", " no break", "\x00 zero", "x" * 300 + " " * 40 + "y",
         "internationalisation of tokenizers", "Hello, world!  Two  spaces ", "1234567890 12,345.67", "́ combining é", "ends \n "]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in kept]
    return {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(rest)}


def aligned(texts, folder):
    """Ids and byte ends of both tokenizers for each text, without those they do not spell."""
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    values = byte_values()
    assert set(values) == set(ByteLevel.alphabet())
    out = []
    for text in texts:
        if not text:
            out.append(None)
            continue
        found = a.encode(" " + text, add_special_tokens=False)
        left = [(i, bytes(values[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
        right = [(i, bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
                 for i in b.encode(text) for p in [b.id_to_piece(i)]]
        want = (" " + text).encode()
        out.append((left, right) if all(b"".join(x for _, x in side) == want for side in (left, right)) else None)
    return out


def ends(side):
    total, out = 0, []
    for i, piece in side:
        out.append((i, total, total + len(piece)))
        total += len(piece)
    return out


def expected(rows, folder):
    sides = aligned([text for _, text in rows], folder)
    spans = [s and (ends(s[0]), ends(s[1])) for s in sides]
    links = [[(i, j) for i, x, y in s[0] for j, u, v in s[1] if x < v and u < y] if s else [] for s in spans]
    counts = Counter(pair for of_text in links for pair in of_text)
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    out = []
    for (key, _), s, of_text in zip(rows, spans, links):
        if not s:
            out.append((key, 0, 0, 0, 0, 0, 0, ""))
            continue
        common = sorted({y for *_, y in s[0]} & {y for *_, y in s[1]})
        groups = ["|".join(",".join(str(i) for i, x, _ in side if low <= x < high) for side in s)
                  for low, high in zip([0, *common], common)]
        out.append((key, len(s[0]), len(s[1]), len(common), len(of_text), sum(counts[p] == best[p[1]] for p in of_text),
                    sum(counts[p] for p in of_text), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block", [4 << 20, 1])
def test_measures(spark, folder, monkeypatch, block):
    monkeypatch.setattr(A, "BLOCK_BYTES", block)
    rows = [*enumerate(TEXTS), (3, TEXTS[5])]
    docs = spark.createDataFrame(rows, "digest long, pairs string").repartition(3)
    assert sorted(map(tuple, A.align(docs, folder).collect())) == sorted(expected(rows, folder))


def test_corpus_texts(spark, folder, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").where("length(text) < 3000")
    found = sorted(map(tuple, A.align(docs, folder).collect()))
    assert found == sorted(expected([tuple(r) for r in docs.collect()], folder))


def test_no_documents(spark, folder):
    assert A.align(spark.createDataFrame([], "key long, text string"), folder).count() == 0
