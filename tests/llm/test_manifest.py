"""Merkle manifests against trees that are built and folded one node at a time."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from aguacero.llm import manifest

RNG = random.Random(11)
ROWS = "doc_id long, source string, lang string, n_chars long, text string, digest string, place long"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple, text: str | None) -> str:
    doc_id, source, lang, n_chars, *_ = row
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each leaf the siblings before and after it at every level."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = nodes[i // 16 * 16:i // 16 * 16 + 16]
            proofs[leaf].append((run[:i % 16], run[i % 16 + 1:]))
            at[leaf] = i // 16
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple], changed) -> list[tuple]:
    trees = {}
    for row in rows:
        leaf = plain_leaf(row, row[4])
        new = changed(row)
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf, leaf if new is None else plain_leaf(row, new), row[0]))
    built = {s: plain_tree([leaf[2] for leaf in sorted(t)]) for s, t in trees.items()}
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    root, above = plain_tree([built[s][0] for s in order])
    out = []
    for n, s in enumerate(order):
        for leaf, proof in zip(sorted(trees[s]), built[s][1], strict=True):
            folded, path = leaf[3], proof + above[n]
            for before, after in path:
                folded = digest(*before, folded, *after)
            out.append((leaf[4], leaf[2], built[s][0], root, digest(*(d for a, b in path for d in a + b)), folded, folded == root))
    return out


def test_proofs_of_odd_rows_match_plain_trees(spark, monkeypatch):
    # small blocks, so that trees take several sweeps; the large source has 300 rows
    monkeypatch.setattr(manifest, "LEVELS", 1)
    monkeypatch.setattr(manifest, "BLOCK", 16)
    rows = [(i, "big", "en", 3, f"Text {i}", "x", 1) for i in range(300)]
    rows += [(1000 + i, f"s{i:02}", None, None, RNG.choice([None, "", "É A", "a" * 50_000]), "x", 1) for i in range(20)]
    rows += [(7, None, "", 0, "Alone", "x", 1), (8, "", "en", 1, "Empty source", "x", 1), (None, "big", "en", 1, "No id", "x", 1)]
    rows += [rows[0], rows[0]]
    docs = spark.createDataFrame(rows, ROWS).repartition(5)
    found = manifest.verify_manifest(manifest.build_manifest(docs, tampered=F.when(F.col("doc_id") % 3 == 0, F.lower("text")))).collect()
    wanted = plain_manifest(rows, lambda r: r[4].lower() if r[0] is not None and r[0] % 3 == 0 and r[4] is not None else None)
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, wanted))
    assert {r.verified for r in found if r.doc_id == 3} == {False} and {r.verified for r in found if r.doc_id == 4} == {True}


def test_one_row_and_no_row(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x", "", 0)], ROWS)
    row = manifest.verify_manifest(manifest.build_manifest(docs)).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == digest()
    assert manifest.verify_manifest(manifest.build_manifest(docs.limit(0))).count() == 0
