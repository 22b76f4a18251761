"""Benchmark items inside documents, found despite small edits.

Edit distance is slow to search by, so windows of words are embedded first: a
random walk over a window (after Chakraborty, Goldenberg and Koucky) writes its
current word at every step and moves on or stays by a random bit of that word.
Walks over similar windows fall into step again after an edit, so a small edit
distance becomes a small Hamming distance. A few sampled steps form a hash key;
several repeats with new random bits bring the recall up. Windows that share a
key with an item are aligned with the whole item, word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aguacero.llm.filtering import keep_rows
from aguacero.llm.tokens import word_hashes

FOUND = "doc_id long, item_id long, edits long, item_words long"


@dataclass(frozen=True)
class Search:
    """``similarity`` is 1 - edits / words of the item.

    Items of fewer than the least of ``windows`` words must match exactly; as a word
    or two are no evidence, such items are better left out of the benchmark. A longer item is cut into windows of the greatest of these sizes that it
    holds, one from every word on; of a document, windows of the same size are
    tried. With 20 ``repeats``, about 98 % or more of items of 5 to 30 words are
    found that random edits have changed as far as ``similarity`` allows.
    """

    similarity: float = 0.8
    windows: tuple[int, ...] = (5, 12)
    repeats: int = 20
    samples: int = 6
    seed: int = 5


def words(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, in lower case and without symbols."""
    return word_hashes((text or "").lower().encode("utf-8", "replace"), symbols=False)[0]


def walk_keys(text: np.ndarray, starts: np.ndarray, size: int, search: Search) -> Iterator[np.ndarray]:
    """For each repeat, the sampled key of the random walk over each window of ``size`` words."""
    rng = np.random.default_rng(search.seed)
    padded = np.append(text, np.zeros(size, np.uint64))
    for _ in range(search.repeats):
        sampled = set(rng.choice(2 * size, search.samples, replace=False).tolist())
        odd = rng.integers(1, 2**63, 2 * size, np.uint64) * np.uint64(2) + np.uint64(1)
        at, end, key = starts.copy(), starts + size - 1, np.zeros(len(starts), np.uint64)
        for step in range(max(sampled) + 1):
            word = padded[at]
            if step in sampled:
                key = (key ^ word) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(31)
            at = np.minimum(at + (word * odd[step] >> np.uint64(63)).astype(np.int64), end)
        yield key


def joint_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """One hash for each ``size`` consecutive words."""
    joint = np.zeros(max(0, len(text) - size + 1), np.uint64)
    for i in range(size):
        joint = (joint ^ text[i:i + len(joint)]) * np.uint64(0x9E3779B97F4A7C15)
        joint ^= joint >> np.uint64(31)
    return joint


def edits(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest word edits that turn ``item`` into some stretch of ``text``."""
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = i
        new[1:] = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(new - places) + places
    return int(row.min())


class WordSet:
    """Membership of many word hashes: a bitmap first, then the sorted members."""

    def __init__(self, members: np.ndarray):
        self.members = np.unique(members)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.members >> np.uint64(44)] = True

    def holds(self, values: np.ndarray) -> np.ndarray:
        found = self.maybe[values >> np.uint64(44)]
        at = np.flatnonzero(found)
        place = np.minimum(np.searchsorted(self.members, values[at]), len(self.members) - 1)
        found[at] = self.members[place] == values[at]
        return found


class KeyTable:
    """Which windows have a key: sorted keys and the window of each, found by a bitmap and binary search."""

    def __init__(self, keys: np.ndarray):
        self.windows = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.windows]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[keys >> np.uint64(44)] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a place in ``keys`` and a window with that key."""
        at = np.flatnonzero(self.maybe[keys >> np.uint64(44)])
        first, last = (np.searchsorted(self.keys, keys[at], side) for side in ("left", "right"))
        n = last - first
        offsets = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.repeat(at, n), self.windows[np.repeat(first, n) + offsets]


class ItemIndex:
    """Windows of a bounded set of items, by key, in about 300 bytes a word."""

    def __init__(self, items: list[tuple[int, str]], search: Search):
        self.search = search
        self.items = [(i, w) for i, t in items if len(w := words(t))]
        self.sizes, self.short = {}, defaultdict(lambda: defaultdict(list))
        for n, (_, w) in enumerate(self.items):
            if len(w) < min(search.windows):
                self.short[len(w)][int(joint_hashes(w, len(w))[0])].append(n)
        for size in search.windows:
            mine = [n for n, (_, w) in enumerate(self.items) if size == max((s for s in search.windows if s <= len(w)), default=0)]
            if not mine:
                continue
            gap = np.zeros(size, np.uint64)
            joined = np.concatenate([x for n in mine for x in (self.items[n][1], gap)])
            lengths = np.array([len(self.items[n][1]) for n in mine])
            windows = lengths - size // 2 + 1
            places = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            starts = places + np.repeat(np.cumsum(lengths + size) - lengths - size, windows)
            self.sizes[size] = (WordSet(np.concatenate([self.items[n][1] for n in mine])), WordSet(joined[starts]),
                                [KeyTable(keys) for keys in walk_keys(joined, starts, size, search)],
                                np.repeat(np.array(mine, np.int32), windows), places.astype(np.int32))

    def find(self, texts: list[str | None]) -> list[dict[int, int]]:
        """For each text, the places in ``items`` of what it holds, with the edits of the best match."""
        docs, found = [words(t) for t in texts], [{} for _ in texts]
        for size, by_hash in self.short.items():
            members = np.array(list(by_hash), np.uint64)
            for doc, held in zip(docs, found, strict=True):
                for hit in np.intersect1d(joint_hashes(doc, size), members).tolist():
                    held.update(dict.fromkeys(by_hash[hit], 0))
        gap = np.zeros(max(self.search.windows), np.uint64)
        joined = np.concatenate([x for d in docs for x in (d, gap)] or [gap])
        firsts = np.cumsum([0, *(len(d) + len(gap) for d in docs)])
        for size, (known, starting, tables, item_of, place_of) in self.sizes.items():
            counts = np.concatenate([[0], np.cumsum(known.holds(joined)), np.zeros(size, np.int64)])
            enough = counts[size:size + len(joined)] - counts[:len(joined)] >= int(self.search.similarity * size)
            starts = np.flatnonzero(enough & starting.holds(joined))
            owners = np.searchsorted(firsts, starts, "right") - 1
            near = set()
            for keys, table in zip(walk_keys(joined, starts, size, self.search), tables, strict=True):
                at, window = table.find(keys)
                d = owners[at]
                near.update(zip(d.tolist(), item_of[window].tolist(), (starts[at] - firsts[d] - place_of[window]).tolist(), strict=True))
            tried = {}
            for d, n, begin in sorted(near):
                item, doc = self.items[n][1], docs[d]
                allowed = int((1 - self.search.similarity) * len(item) + 1e-9)
                if found[d].get(n) == 0 or begin - tried.get((d, n), -len(item) - len(doc)) <= allowed // 2:
                    continue  # a neighbouring place has covered this one
                stretch = doc[max(0, begin - allowed):max(0, begin + len(item) + allowed)]
                here = set(stretch.tolist())
                if sum(w in here for w in item.tolist()) < len(item) - allowed:
                    continue
                tried[d, n] = begin
                if (count := edits(item, stretch)) <= min(allowed, found[d].get(n, allowed)):
                    found[d][n] = count
        return found


def _blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks that fit a task, with about ``block_chars`` characters each."""
    blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars))
    dealt = items.where("text is not null").select(F.col("item_id").cast("long"), "text").withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    for block in range(blocks):
        mine = dealt.where(F.col("block") == block).orderBy("item_id", "text")
        yield [(r.item_id, r.text) for r in mine.toLocalIterator()]


def find_items(docs: DataFrame, items: DataFrame, search: Search = Search(), block_chars: int = 8_000_000) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, edits, item_words.

    ``docs`` has doc_id and text, ``items`` item_id and text. Texts are searched
    whole; null and empty ones hold nothing and are found nowhere. Items are sent
    to the tasks ``block_chars`` characters at a time; more items take more passes over the
    documents. Repeated documents or items give repeated rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    passes = [texts.mapInArrow(_scanner(block, search), FOUND) for block in _blocks(items, block_chars)]
    return reduce(DataFrame.union, passes)


def _scanner(items: list[tuple[int, str]], search: Search):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, search)
        for batch in batches:
            rows = []
            for at in range(0, len(batch), 64):
                ids, texts = (c.to_pylist() for c in batch.slice(at, 64).columns)
                rows += [(d, index.items[n][0], count, len(index.items[n][1]))
                         for d, held in zip(ids, index.find(texts), strict=True) for n, count in held.items()]
            columns = zip(*rows, strict=True) if rows else ((), (), (), ())
            names = ("doc_id", "item_id", "edits", "item_words")
            yield pa.record_batch({c: pa.array(x, pa.int64()) for c, x in zip(names, columns, strict=True)})
    return scan


def without_items(docs: DataFrame, items: DataFrame, search: Search = Search(), block_chars: int = 8_000_000) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Whoever holds an item goes as a whole: cutting the passage out would leave its
    context, which often gives the answer away.
    """
    def judge(block):
        def start():
            index = ItemIndex(block, search)
            return lambda texts: [not held for held in index.find(texts)]
        return start

    for block in _blocks(items, block_chars):
        docs = keep_rows(docs, judge(block))
    return docs
