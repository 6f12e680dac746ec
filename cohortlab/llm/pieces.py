"""Token ids of a piece vocabulary with byte fallback, fast for large batches.

No piece of the vocabulary goes on beyond a space that follows other text, so
a text is cut before its runs of spaces and each different part is encoded
once per batch.
"""

from __future__ import annotations

import os

import numpy as np
import sentencepiece

from cohortlab.llm.text import PrefixHash, byte_symbols, mix

MODEL = "piece_bpe_32k.model"
CACHED_PARTS = 200_000
_SPACE = "▁"


class PieceTokenizer:
    def __init__(self, folder: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, MODEL))
        size = self.model.get_piece_size()
        pieces = [self.model.id_to_piece(i) for i in range(size)]
        if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
            raise ValueError("pieces of this vocabulary go on beyond spaces")
        self.bytes = [bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace(_SPACE, " ").encode()
                      for i, piece in enumerate(pieces)]
        self.lengths = np.array([*map(len, self.bytes)], np.int64)
        self.blank = [self.model.piece_to_id(_SPACE)]
        self.known: dict[int, bytes | None] = {}

    def encode_batch(self, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of texts that each begin with a space (the one that the model
        puts before a text), where each text's begin, and which texts their
        pieces spell byte for byte; the others have no ids."""
        space = raw == 0x20
        edge = space.copy()
        edge[1:] &= ~space[:-1]
        edge[at[:-1]] = True
        begin = np.flatnonzero(edge)
        end = np.append(begin[1:], len(raw))
        hashes = mix(PrefixHash(byte_symbols(raw)).spans(begin, end) + (end - begin).astype(np.uint64))
        different, sample, part = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > CACHED_PARTS:
            self.known.clear()
        keys, data = different.tolist(), raw.tobytes()
        new = [i for i, h in enumerate(keys) if h not in self.known]
        texts = [data[b:e] for b, e in zip(begin[sample[new]].tolist(), end[sample[new]].tolist())]
        self.known.update(zip([keys[i] for i in new], self._encoded(texts)))
        runs = [*map(self.known.__getitem__, keys)]
        spelled = np.array([run is not None for run in runs], bool)
        sizes = np.array([len(run or b"") // 4 for run in runs], np.int64)
        flat = np.frombuffer(b"".join(run or b"" for run in runs), np.uint32)
        first = np.searchsorted(begin, at)
        whole = np.logical_and.reduceat(spelled[part], first[:-1])
        length = np.where(np.repeat(whole, np.diff(first)), sizes[part], 0)
        place = np.concatenate([[0], np.cumsum(length)])
        start = (np.cumsum(sizes) - sizes)[part]
        ids = flat[np.repeat(start - place[:-1], length) + np.arange(place[-1])]
        return ids, place[first], whole

    def _encoded(self, parts: list[bytes]) -> list[bytes | None]:
        """Packed ids of each part, None where they spell something else."""
        found = self.model.encode([part[1:].decode() for part in parts], num_threads=1)
        found = [ids if part != b" " else self.blank for part, ids in zip(parts, found)]
        return [np.array(ids, np.uint32).tobytes() if b"".join(map(self.bytes.__getitem__, ids)) == part else None
                for part, ids in zip(parts, found)]
