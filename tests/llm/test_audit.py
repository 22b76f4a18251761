"""Filter audits against filters that are really applied, one order after the other."""

from __future__ import annotations

import random
from itertools import permutations

from aguacero.llm import audit

RNG = random.Random(12)
COLUMNS = "doc_id long, text string, lang string, mask string, quality string"


def failed(doc: tuple, docs: list[tuple]) -> str:
    text = doc[1] or ""
    words = text.split()
    copies = any(d[0] is not None and doc[0] is not None and d[0] < doc[0] and (d[1] or "") == text for d in docs)
    tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "E": copies,
             "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text)}
    return "".join(f for f in "ABCDE" if tests[f])


def applied(docs: list[tuple], labels: dict) -> dict:
    fails, out = [(d, failed(d, docs)) for d in docs], {}
    for part in {d[2] or "" for d in docs}:
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = [(d, f) for d, f in fails if (d[2] or "") == part]
            gone = []
            for step, name in enumerate(order, 1):
                removed = [(d, f) for d, f in left if name in f]
                left = [(d, f) for d, f in left if name not in f]
                removed_by[name] += len(removed)
                out[part, order, step] = [
                    len(left), len(removed), sum(name in f for _, f in gone), sum(f == name for _, f in removed + gone + left),
                    *(sum(labels.get(d[0], (0, 0))[i] == 1 for d, _ in removed) for i in (0, 1))]
                gone += removed
        for key in [k for k in out if k[0] == part]:
            out[key].append(removed_by[key[1][key[2] - 1]])
    return out


def test_all_orders_match_filters_that_are_applied(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(RNG.sample(words, n)) for n in (20, 150, 150)]
    texts += [texts[1].upper(), texts[2] + " #", " ".join(words[:10] * 20), "A" * 20_000, None, "", " \t\n"]
    docs = [(i, RNG.choice(texts), RNG.choice(["en", "de", None, ""]), "x", "x") for i in range(150)]
    docs += [(None, texts[1], "en", "x", "x"), docs[0], docs[1], (docs[2][0], docs[2][1], "other", "x", "x")]
    labels = {i: (RNG.choice([0, 1, None]), RNG.choice([0, 1, None])) for i in range(0, 150, 2)}
    table = spark.createDataFrame(docs, COLUMNS)
    known = spark.createDataFrame([(i, q, t, 5) for i, (q, t) in labels.items()] + [(None, 1, 1, 5)], "doc_id long, quality int, toxic int, part int")
    found = audit.audit_filters(table, known).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == applied(docs, labels)
    assert len(found) == 600 * 4
    assert audit.audit_filters(table.limit(0), known).count() == 0


def test_wide_counters_do_not_run_over():
    many = 10**15
    rows = audit.tally("ABCDE", [0, 31], [many, many], [many, 0], [0, many])
    assert {r[2] + r[3] + r[4] for r in rows} == {2 * many}
    assert {r[8] for r in rows} == {24 * many}
