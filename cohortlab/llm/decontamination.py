"""Find and cut passages of test items out of training documents.

A generalised suffix automaton holds every word sequence of the normalised
items. Documents stream through it word by word; the automaton keeps the
longest suffix read so far that some item contains, so a contaminated span
is found in one pass whatever its length and whichever items share it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.corpus import stored, unused

WINDOW = 10
MAX_BLOCK_WORDS = 1_000_000
"""Item words in one automaton (some 400 bytes each in a Python worker)."""

# Bytes of words: digits, letters in lower case and everything beyond ASCII.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words of letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_NORMAL).split()


class ItemAutomaton:
    """Suffix automaton over the words of many items.

    ``window`` words of an item in a row are a window; an item with fewer
    words is one window as a whole, an item without words is none.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, item in items:
            last = 0
            for word in item:
                last = self._extend(last, word)
        self.cut = self._cuts()
        self.owners: dict[int, set[str]] = {}
        shorts: dict[int, dict[int, set[str]]] = {}
        for name, item in items:
            state = 0
            for n, word in enumerate(item, 1):
                state = self.step[state][word]
                if n >= window:
                    while self.length[self.link[state]] >= window:
                        state = self.link[state]
                    self.owners.setdefault(state, set()).add(name)
            if 0 < len(item) < window:
                shorts.setdefault(state, {}).setdefault(len(item), set()).add(name)
        self.shorts: dict[int, list[tuple[int, set[str]]]] = {}
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            found = [*shorts.get(state, {}).items(), *self.shorts.get(self.link[state], [])]
            if found:
                self.shorts[state] = found

    def _extend(self, last: int, word: bytes) -> int:
        step, link, length = self.step, self.link, self.length
        known = step[last].get(word)
        if known is not None and length[known] == length[last] + 1:
            return known
        if known is not None:
            return self._clone(last, word, known)
        new = self._add({}, length[last] + 1)
        at = last
        while at != -1 and word not in step[at]:
            step[at][word] = new
            at = link[at]
        if at == -1:
            link[new] = 0
        elif length[step[at][word]] == length[at] + 1:
            link[new] = step[at][word]
        else:
            link[new] = self._clone(at, word, step[at][word])
        return new

    def _add(self, step: dict[bytes, int], length: int) -> int:
        self.step.append(step)
        self.link.append(0)
        self.length.append(length)
        return len(self.step) - 1

    def _clone(self, at: int, word: bytes, old: int) -> int:
        """Split off the shorter strings of ``old`` that end after ``at``."""
        new = self._add(dict(self.step[old]), self.length[at] + 1)
        self.link[new], self.link[old] = self.link[old], new
        while at != -1 and self.step[at].get(word) == old:
            self.step[at][word] = new
            at = self.link[at]
        return new

    def _cuts(self) -> list[int]:
        """For each state, the one that holds its last ``window`` words."""
        cut = list(range(len(self.link)))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            if self.length[self.link[state]] >= self.window:
                cut[state] = cut[self.link[state]]
        return cut

    def matches(self, document: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Maximal spans of word positions that windows cover, and the items
        they come from."""
        step, link, length, window, shorts = self.step, self.link, self.length, self.window, self.shorts
        spans: list[list[int]] = []
        items: set[str] = set()
        state = longest = 0
        root = step[0]
        for at, word in enumerate(document, 1):
            after = step[state].get(word)
            if after is None:
                if word not in root:
                    state = longest = 0
                    continue
                while word not in step[state]:
                    state = link[state]
                longest = length[state]
                after = step[state][word]
            state = after
            longest += 1
            size = 0
            if longest >= window:
                size = window
                items |= self.owners[self.cut[state]]
            if state in shorts:
                for n, names in shorts[state]:
                    if n <= longest:
                        size = max(size, n)
                        items |= names
            if size:
                begin = at - size
                while spans and spans[-1][1] >= begin:
                    begin = min(begin, spans.pop()[0])
                spans.append([begin, at])
        return spans, items


def _automata(items: DataFrame, window: int, block_words: int) -> Iterator[ItemAutomaton]:
    """Automata over blocks of items of a bounded number of words. The items
    arrive one partition at a time, so the driver holds one block."""
    block, n = [], 0
    for name, text in items.select(F.col(items.columns[0]).cast("string"), items.columns[1]).toLocalIterator():
        item = words(text)
        if block and n + len(item) > block_words:
            yield ItemAutomaton(block, window)
            block, n = [], 0
        block.append((str(name), item))
        n += len(item)
    yield ItemAutomaton(block, window)


def _matched(docs: DataFrame, automata: Iterator[ItemAutomaton], found: Callable[[Broadcast], Callable]) -> DataFrame:
    """The documents after each automaton in turn. What one finds is stored
    before the next is built, so driver and workers hold one at a time."""
    for n, automaton in enumerate(automata):
        if n:
            docs = stored(docs, "matches")
            shared.destroy()
        shared = docs.sparkSession.sparkContext.broadcast(automaton)
        docs = docs.mapInArrow(found(shared), docs.schema)
    return docs


def contamination(docs: DataFrame, items: DataFrame, *, window: int = WINDOW,
                  block_words: int = MAX_BLOCK_WORDS) -> DataFrame:
    """Contaminated words of each document.

    ``docs`` and ``items`` hold a key and a text as their first two columns;
    further columns are ignored. Returns the documents' key, ``n_words``,
    ``spans`` (begin and end word positions of maximal covered runs) and
    ``items`` (sorted keys of the items found). A NULL or empty text has no
    words and no spans. Repeated rows are each reported. Without items
    nothing is contaminated. Items beyond ``block_words`` form further
    automata, applied to the documents one after another, with the documents
    stored in between.
    """
    key, text = docs.columns[:2]
    out = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
                      F.expr("cast(array() as array<array<int>>)").alias("spans"),
                      F.expr("cast(array() as array<string>)").alias("items"))
    out = _matched(out, _automata(items, window, block_words), _add_matches)
    return out.select(F.col("key").alias(key), "n_words", "spans", "items")


def _add_matches(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            counts, spans, items = [], [], []
            for text, old_spans, old_items in zip(batch[1], batch[3].to_pylist(), batch[4].to_pylist()):
                document = words(text.as_py())
                more, names = automaton.matches(document)
                counts.append(len(document))
                spans.append(merged(old_spans + more) if old_spans else more)
                items.append(sorted(names.union(old_items)))
            yield pa.RecordBatch.from_arrays(
                [batch[0], batch[1], pa.array(counts, pa.int64()), pa.array(spans, batch[3].type),
                 pa.array(items, batch[4].type)], schema=batch.schema)
    return run


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Spans joined where they overlap or touch."""
    out: list[list[int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([begin, end])
    return out


def without_words(text: str, spans: list[list[int]]) -> str:
    """The text without the words in the spans and what stands between them."""
    raw = text.encode()
    normal = raw.translate(_NORMAL)
    bounds, at = [], 0
    for word in normal.split():
        at = normal.index(word, at)
        bounds.append((at, at + len(word)))
        at += len(word)
    kept, at = [], 0
    for begin, end in spans:
        kept.append(raw[at : bounds[begin][0]])
        at = bounds[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def remove_contamination(docs: DataFrame, items: DataFrame, *, text: str = "text", window: int = WINDOW,
                         min_words: int = 1, max_share: float = 0.5,
                         block_words: int = MAX_BLOCK_WORDS) -> DataFrame:
    """Documents without the spans that repeat test items.

    Spans of fewer than ``min_words`` words stay. A document of which such
    spans cover more than ``max_share`` is dropped whole; all other rows keep
    every column, with the spans cut from ``text``. Documents without a match
    pass unchanged, NULL texts included. Spans are found in the given text,
    whatever the number of automata, and then cut at once.
    """
    place = docs.columns.index(text)
    out = docs.withColumn(unused(docs, "_spans"), F.expr("cast(array() as array<array<int>>)"))
    out = _matched(out, _automata(items, window, block_words), lambda shared: _add_spans(shared, place))
    return out.mapInArrow(_cut_spans(place, min_words, max_share), docs.schema)


def _add_spans(shared, place: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            spans = [merged(old + automaton.matches(words(text))[0]) for text, old in zip(batch[place].to_pylist(), batch[-1].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, batch.schema.types[-1])], schema=batch.schema)
    return run


def _cut_spans(place: int, min_words: int, max_share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = [], []
            for text, found in zip(batch[place].to_pylist(), batch[-1].to_pylist()):
                spans = [s for s in found if s[1] - s[0] >= min_words]
                keep.append(not spans or sum(e - b for b, e in spans) <= max_share * len(words(text)))
                texts.append(without_words(text, spans) if spans else text)
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, batch.schema.types[place])
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1]).filter(pa.array(keep, pa.bool_()))
    return run
