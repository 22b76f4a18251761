"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits: the majority bits of the hashes of a text's word
shingles, so that texts with mostly equal shingles differ in few bits. Links
between fingerprints are found in BK-trees, whose children hang at their integer
Hamming distance from the parent; by the triangle inequality a search follows
only edges within the radius.

One tree over random fingerprints would be searched almost whole. So the bits
are cut into blocks: two fingerprints within the radius agree on at least two
of ``distance + 2`` blocks, and each pair of blocks deals the fingerprints into
small shards with a tree of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aguacero.operators.components import components
from aguacero.session import cut_lineage

SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the whole text as an unsigned 64-bit number; 0 without words.

    Words are split at ASCII white space, with A-Z lower-cased. A bit is set if it
    is set in more than half of the XXH64 hashes of the shingles, repeats included.
    A text with fewer words than ``shingle`` is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(words))
    cuts = zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in cuts), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at:at + 4096].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


class BKTree:
    """Fingerprints by Hamming distance."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """All members at most ``radius`` bits from ``value``."""
        waiting = [self.root] if self.root else []
        while waiting:
            member, children = waiting.pop()
            distance = (member ^ value).bit_count()
            if distance <= radius:
                yield member
            waiting += [c for d, c in children.items() if abs(d - distance) <= radius]


def shard_links(left: list[int], right: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect what is within ``radius`` between two parts of a shard, without cycles.

    The parts are equal (all links within one part) or have no member in common.
    """
    tree, parent, links = BKTree(), {}, []

    def root(x: int) -> int:
        while x in parent:
            parent[x] = x = parent.get(parent[x], parent[x])
        return x

    if left is not right:
        for x in left:
            tree.add(x)
    for x in right:
        for y in tree.within(x, radius):
            if (a := root(x)) != (b := root(y)):
                parent[a] = b
                links.append((x, y))
        if left is right:
            tree.add(x)
    return links


def link_fingerprints(prints: DataFrame, radius: int, shard_rows: int = 4096) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Pairs that other links connect already are left out within a shard, so a
    large group gives about as many links as members. A shard of more than
    ``shard_rows`` members is cut into parts, and each pair of parts is searched
    on its own; no task holds more than two parts at once.
    """
    edges = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    masks = [sum(((1 << b) - (1 << a)) for a, b in pair) for pair in combinations(zip(edges, edges[1:]), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)))
    shard = Window.partitionBy("key")
    dealt = (prints.select("fingerprint").distinct().select("fingerprint", F.explode(keys).alias("key"))
             .withColumn("n", F.count("*").over(shard)).where("n > 1")
             .withColumn("parts", F.ceil(F.col("n") / shard_rows))
             .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .groupBy("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
             .agg(F.collect_list(F.when(F.col("part") == F.least("part", "other"), F.col("fingerprint"))).alias("left"),
                  F.collect_list(F.when(F.col("part") == F.greatest("part", "other"), F.col("fingerprint"))).alias("right"))
             .select("left", "right", (F.col("low") == F.col("high")).alias("same")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for left, right, same in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                right = [x & (1 << 64) - 1 for x in right]
                left = right if same else [x & (1 << 64) - 1 for x in left]
                found += shard_links(left, right, radius)
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    return dealt.mapInArrow(search, "a long, b long")


def group_documents(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest doc_id that links reach, null only if none
    has an id. Null and empty texts, and texts of white space alone, have
    fingerprint 0, which links like any other. Repeated rows stay repeated.
    Needs a checkpoint folder that all executors share.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.record_batch({"doc_id": batch.column(0), "fingerprint": pa.array(prints.view(np.int64))})

    prints = cut_lineage(docs.selectExpr("cast(doc_id as long) doc_id", "text")
                         .mapInArrow(scan, "doc_id long, fingerprint long"))
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    found = components(link_fingerprints(prints, radius)).withColumnRenamed("node", "fingerprint")
    rooted = least.join(found, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    roots = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    # written out, so that the join below can split the rows of a frequent fingerprint
    members = cut_lineage(rooted.join(roots, "root").select("fingerprint", "component_id"))
    return (prints.join(members, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id.

    Rows that share an id are one document and stay or go together. A group in
    which no document has an id stays whole.
    """
    groups = group_documents(docs, shingle, radius)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept")), "left_semi")
