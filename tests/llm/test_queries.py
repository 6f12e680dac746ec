"""Every column of the corpus jobs, computed directly for a small corpus.

The texts are invented. Among them are NULL, empty, repeated and long ones,
letters of several bytes, and passages that documents and items share.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlab.llm import queries as Q
from cohortlab.llm.corpus import read_table, stored

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = {"en": "The river runs over old stones and Quiet fields while people walk home".split(),
         "fr": "Le fleuve coule près des vieilles pierres où les gens rentrent déjà chez eux".split()}


def sha(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def fold(doc_id: int, n: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def groups(ids: list[int], linked) -> dict[int, int]:
    """Least id that each id reaches."""
    least = {i: i for i in ids}
    while True:
        after = {i: min([least[j] for j in ids if linked(i, j)], default=least[i]) for i in ids}
        after = {i: min(after[i], least[i]) for i in ids}
        if after == least:
            return least
        least = after


@pytest.fixture(scope="module")
def corpus():
    """Texts and languages by id, and benchmark items."""
    rng = random.Random(21)
    sentence = lambda lang, n: " ".join(f"{rng.choice(WORDS[lang])}{rng.choice(['', '', ',', rng.randrange(50)])}" for _ in range(n))
    items = {i: sentence("en", 14) for i in (2, 10, 9)} | {4: "River stones!", 5: "", 6: None}
    shared = {"en": [sentence("en", 60), sentence("en", 45)], "fr": [sentence("fr", 50)]}
    docs = {}
    for i in range(70):
        lang = "fr" if i % 3 == 0 else "en"
        parts = [sentence(lang, rng.randint(15, 60)) for _ in range(3)]
        if i % 4 == 0:
            parts.insert(rng.randint(0, 3), rng.choice(shared[lang]))
        if i % 5 == 0:
            parts.insert(rng.randint(0, 3), rng.choice([items[2], items[10], items[9].upper(), "river  STONES"]))
        docs[i * 7] = (rng.choice([" ", "\n", "  "]).join(parts), lang)
    docs |= {1: (None, "en"), 2: ("", "en"), 3: ("  \n ", None), 4: ("12 34 !", "fr"), 5: docs[7], 6: (docs[7][0] + " end", "en"),
             8: ("river stones", None), 9: (docs[14][0], "en"), 10: (sentence("en", 30_000), "en")}
    return docs, items


@pytest.fixture(scope="module")
def source(spark, corpus, tmp_path_factory):
    docs, items = corpus
    folder = str(tmp_path_factory.mktemp("corpus"))
    html = "<html><body><nav>Menu</nav><article><h1>A &amp; B</h1><p>One\n two.</p></article><footer>End</footer></body></html>"
    for name, rows, schema in [
            ("documents", [(i, t, lang, "web", len(t or "")) for i, (t, lang) in docs.items()],
             "doc_id long, text string, lang string, source string, n_chars long"),
            ("benchmark", list(items.items()), "item_id long, text string"),
            ("labels", [(i, 1, int(i % 2)) for i in docs], "doc_id long, quality int, toxic int"),
            ("pages", [(1, "https://a.example/1", html), (2, None, None), (3, "https://a.example/3", "")],
             "page_id long, url string, html string")]:
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def by_id(df) -> dict:
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_contaminated_documents(spark, source, corpus):
    docs, items = corpus
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = [(i, tuple(w[k : k + 10])) for i, t in items.items() if (w := split(t)) for k in range(max(len(w) - 9, 1))]
    found = by_id(Q.contaminated_documents(spark, source))
    assert found.keys() == docs.keys()
    for i, r in found.items():
        w, hit, held = split(docs[i][0]), set(), set()
        starts = {}
        for k, word in enumerate(w):
            starts.setdefault(word, []).append(k)
        for item, window in windows:
            for k in starts.get(window[0], []):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    held.add(str(item))
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (
            len(w), len(hit), len(held), sha(",".join(sorted(held))), bool(hit))
    assert any(r.n_items > 1 for r in found.values())


def test_document_fingerprints(spark, source, corpus):
    texts = {i: t or "" for i, (t, _) in sorted(corpus[0].items())}
    ids, found = list(texts), by_id(Q.document_fingerprints(spark, source))
    assert found.keys() == texts.keys()
    prints = {}
    for i, after in zip(ids, ids[1:] + ids[:1]):
        r, half = found[i], len(texts[i]) // 2
        edited = texts[i][: len(texts[i]) - half] + texts[after][:half]
        assert (r.n_chars, r.edited_sha256) == (len(texts[i]), sha(edited))
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        for text, fingerprint in ((texts[i], r.fingerprint), (edited, r.edited_fingerprint)):
            assert prints.setdefault(text, fingerprint) == fingerprint


def test_document_languages(spark, source, corpus):
    docs, found = corpus[0], by_id(Q.document_languages(spark, source))
    assert found.keys() == docs.keys()
    for i, r in found.items():
        text, lang = docs[i]
        assert r.held_out == (fold(i, 3) == 1) and 0 <= r.score <= 1
        assert r.lang_pred == (lang or "en" if any(c.isalpha() for c in text or "") else "und")


def test_packed_documents(spark, source, corpus):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows, sequences = Q.packed_documents(spark, source).collect(), {}
    pieces = {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces.keys() == corpus[0].keys()
    for i, (text, _) in corpus[0].items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(max(1, math.ceil(len(ids) / 1024))))
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]] and sum(r.length for r in own) == len(ids)
        assert all(r.length == 1024 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([length for _, length in places])
        assert [offset for offset, _ in places] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 1024) + 1


def repeated(sequences: dict, width: int) -> dict[int, set[int]]:
    """Places covered by a window that also starts anywhere else."""
    seen = Counter(hash(s[k : k + width]) for s in sequences.values() for k in range(len(s) - width + 1))
    return {i: {p for k in range(len(s) - width + 1) if seen[hash(s[k : k + width])] > 1 for p in range(k, k + width)}
            for i, s in sequences.items()}


def test_documents_without_repeated_strings(spark, source, corpus):
    raw = {i: (t or "").encode() for i, (t, _) in corpus[0].items()}
    gone, found = repeated(raw, 200), by_id(Q.documents_without_repeated_strings(spark, source))
    assert found.keys() == raw.keys() and any(gone.values())
    for i, r in found.items():
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (
            len(raw[i]), len(gone[i]), sum(p - 1 not in gone[i] for p in gone[i]), sha(bytes(b for p, b in enumerate(raw[i]) if p not in gone[i])))


def test_documents_without_repeated_passages(spark, source, corpus):
    split = {i: tuple(words(t)) for i, (t, _) in corpus[0].items()}
    gone, found = repeated(split, 35), by_id(Q.documents_without_repeated_passages(spark, source))
    assert found.keys() == split.keys() and any(gone.values())
    for i, r in found.items():
        assert (r.n_words, r.n_removed, r.kept_sha256) == (
            len(split[i]), len(gone[i]), sha(" ".join(w for p, w in enumerate(split[i]) if p not in gone[i])))


def test_toxic_documents(spark, source, corpus):
    found = by_id(Q.toxic_documents(spark, source))
    assert found.keys() == corpus[0].keys()
    for i, r in found.items():
        assert r.held_out == (fold(i, 5) == 0) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)


def test_near_duplicate_documents(spark, source, corpus):
    prints = {}
    for i, (text, _) in corpus[0].items():
        w = words((text or "").translate(LOWER))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k : k + 3]).encode(), 42) for k in range(max(len(w) - 2, 1))] if w else []
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    least = groups(list(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    found = by_id(Q.near_duplicate_documents(spark, source))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{p:016x}", least[i]) for i, p in prints.items()}


def test_near_copy_documents(spark, source, corpus):
    sets = {}
    for i, (text, _) in corpus[0].items():
        w = words((text or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(len(w) - 3, 1))} if w else set()
    least = groups(list(sets), lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    found = by_id(Q.near_copy_documents(spark, source))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(s), least[i], least[i] == i) for i, s in sets.items()}


def test_document_likelihoods(spark, source, corpus):
    tokens = {i: [*words((t or "").translate(LOWER)), None] for i, (t, _) in corpus[0].items()}
    seen = Counter(t for i, own in tokens.items() if fold(i, 7) != 2 for t in own)
    n, found = sum(seen.values()), by_id(Q.document_likelihoods(spark, source))
    assert found.keys() == tokens.keys()
    for i, r in found.items():
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            fold(i, 7) == 2, len(tokens[i]), sum(seen[t] > 0 for t in tokens[i]), n)
        assert math.isclose(r.base_score, sum(math.log10((seen[t] + 1) / (n + len(seen) + 1)) for t in tokens[i]), rel_tol=1e-9)
        assert r.score < 0


def test_pipeline_stages(spark, source, corpus):
    """Each stage keeps the columns of documents; the last packs what is left."""
    docs = read_table(spark, source, "documents")
    kept, steps = docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, kept, source), name)
        assert kept.schema == docs.schema
        steps.append({r.doc_id for r in kept.select("doc_id").collect()})
    assert all(later <= earlier for earlier, later in zip(steps, steps[1:])) and steps[0] <= corpus[0].keys()
    assert {1, 2, 3, 4}.isdisjoint(steps[0])
    assert len(steps[1] & {5, 7}) == 1
    assert {r.doc_id for r in corpus_pipeline.run(spark, source).select("doc_id").collect()} == steps[-1]
