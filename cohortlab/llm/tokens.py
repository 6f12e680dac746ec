"""Token ids of a byte-level BPE vocabulary, fast for large batches.

A text's words are cut with array operations and each different word is
encoded once per batch, which gives the same ids as encoding the whole text:
byte-level BPE never merges across words.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import tiktoken

from cohortlab.llm.text import PrefixHash, byte_symbols, mix, utf8

# The split pattern and the one special token that belong to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
RANKS = "byte_bpe_50k.tiktoken"
CACHED_WORDS = 200_000

_BLANK, _LETTER, _DIGIT, _OTHER, _FAR = range(5)
_ASCII = np.array([_BLANK if chr(b).isspace() and b not in range(0x1C, 0x20) else _LETTER if chr(b).isalpha()
                   else _DIGIT if chr(b).isdigit() else _OTHER for b in range(128)], np.uint8)


def _latin(lead: int) -> np.ndarray:
    """Classes of the characters U+0080 to U+00FF by their second byte."""
    out = np.full(256, _FAR, np.uint8)
    for b in range(0x80, 0xC0):
        c = bytes([lead, b]).decode()
        out[b] = _BLANK if c.isspace() else _LETTER if c.isalpha() else _DIGIT if c.isnumeric() else _OTHER
    return out


_C2, _C3 = _latin(0xC2), _latin(0xC3)
_ONE = np.concatenate([_ASCII, np.full(128, _FAR, np.uint8)])
_ONE[ord("'")] = _FAR  # may begin a contraction


class ByteTokenizer:
    """``special`` maps texts to ids of their own; with an empty map all text is plain."""

    def __init__(self, folder: str, special: dict[str, int] = SPECIAL):
        with open(os.path.join(folder, RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[[*ranks.values()]] = [*map(len, ranks)]
        self.leads = np.zeros(max(ranks.values()) + 1, bool)
        self.leads[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self.known: dict[int, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")

    def encode_batch(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; a NULL text is empty. Texts with characters beyond
        Latin-1, apostrophes or special tokens are encoded as a whole."""
        raw, at = utf8(texts)
        kind = _ONE[raw]
        lead = np.flatnonzero((raw[:-1] == 0xC2) | (raw[:-1] == 0xC3))
        kind[lead] = kind[lead + 1] = np.where(raw[lead] == 0xC2, _C2[raw[lead + 1]], _C3[raw[lead + 1]])
        far = np.zeros(len(raw) + 1, np.int64)
        np.cumsum(kind == _FAR, out=far[1:])
        plain = far[at[1:]] == far[at[:-1]]
        begin = self._words(raw, at, kind)
        end = np.append(begin[1:], len(raw))
        first = np.searchsorted(begin, at)
        use = np.repeat(plain, np.diff(first))
        begin, end = begin[use], end[use]
        ids, place = self._ids(raw, begin, end)
        first = np.concatenate([[0], np.cumsum(np.where(plain, np.diff(first), 0))])
        return [ids[place[first[i]] : place[first[i + 1]]] if plain[i] and b"<|endoftext|>" not in raw[at[i] : at[i + 1]].tobytes()
                else self.encode(texts[i].as_py()) for i in range(len(texts))]

    @staticmethod
    def _words(raw: np.ndarray, at: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """Where words begin: at each change of class; the last blank before
        other text stands alone, or leads the next word if it is a space."""
        n = len(raw)
        edge = np.zeros(n + 1, bool)
        edge[1:n] = kind[1:] != kind[:-1]
        text = np.zeros(n + 1, bool)
        text[at] = True
        turn = np.flatnonzero(edge[:n] & ~text[:n])
        after_blank = turn[kind[turn - 1] == _BLANK]
        last = after_blank - 1
        last -= raw[last] >= 0x80  # the second byte of a Latin-1 blank
        edge[last] = True
        edge[after_blank[raw[after_blank - 1] == 0x20]] = False
        edge[at] = True
        return np.flatnonzero(edge[:n])

    def _ids(self, raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word's begin."""
        if not len(begin):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        hashes = mix(PrefixHash(byte_symbols(raw)).spans(begin, end) + (end - begin).astype(np.uint64))
        different, sample, word = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        keys, data = different.tolist(), raw.tobytes()
        new = [i for i, h in enumerate(keys) if h not in self.known]
        words = [data[b:e] for b, e in zip(begin[sample[new]].tolist(), end[sample[new]].tolist())]
        self.known.update(zip([keys[i] for i in new], self._runs(words)))
        runs = [*map(self.known.__getitem__, keys)]
        sizes = np.fromiter(map(len, runs), np.int64, len(runs))
        flat = np.frombuffer(b"".join(runs), np.uint32)
        sizes //= 4
        start = np.cumsum(sizes) - sizes
        length = sizes[word]
        place = np.concatenate([[0], np.cumsum(length)])
        return flat[np.repeat(start[word] - place[:-1], length) + np.arange(place[-1])], place

    def _runs(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of each word. Words that begin with a space and a letter
        are encoded in one text, where the split pattern parts them again."""
        spaced = [w[:1] == b" " and w[1:].decode().isalpha() for w in words]
        together = self._packed(b"".join(w for w, s in zip(words, spaced) if s))
        begin = np.append(np.flatnonzero(self.leads[together]), len(together)) * 4
        data = together.tobytes()
        cut = map(data.__getitem__, map(slice, begin[:-1].tolist(), begin[1:].tolist()))
        return [next(cut) if s else self._packed(w).tobytes() for w, s in zip(words, spaced)]

    def _packed(self, word: bytes) -> np.ndarray:
        return self.encoding.encode_to_numpy(word.decode(), disallowed_special=()).astype("<u4")
