"""Vectors, urls, chats, personal data and mixes, against plain versions of the same rules."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from aguacero.llm import chat, mixing, neighbours, pii, url_rules

RNG = random.Random(8)


def test_nearest_vectors_against_all_distances(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 24)).astype(np.float32)
    vectors[100:130] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2010, []), (2020, [0.0] * 24), (2030, [float("nan")] * 24), (2040, [1.0, 2.0]), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, "vec_id % 10 = 0", k=5, shard_rows=250, block_rows=40, enough=60).collect()
    assert {r.query_id for r in found} == set(range(0, 900, 10))
    exact = vectors.astype(float)
    hits = 0
    for q in range(0, 900, 10):
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        best = sorted((d, i) for i, d in enumerate(distance.tolist()) if i != q)[:5]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5]
        assert all(abs(distance[i] - s) < 1e-12 for _, i, s in mine)
        hits += len({i for _, i in best} & {m[1] for m in mine})
    assert hits / 450 >= 0.9
    assert neighbours.nearest(table.limit(0), "true").count() == 0


def test_repeated_ids_take_one_place_each(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(60, 8)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    near = spark.createDataFrame([(i, [x + 0.01 * n for x in v]) for i, v in rows for n in range(12)], table.schema)
    once = neighbours.nearest(table, "vec_id = 7", k=10).collect()
    again = neighbours.nearest(table.union(table).union(table), "vec_id = 7", k=10).distinct().collect()
    assert len(once) == 10 and sorted(once) == sorted(again)
    assert [r.rank for r in neighbours.nearest(near, "vec_id = 7", k=10).orderBy("rank").collect()] == list(range(1, 11))


def test_url_rules_against_a_plain_search(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/x", "block"),
             ("a.example.net", "/", "allow"), ("org", "/fr/", "allow"), ("org", "/fr/", "block")]
    hosts = ["net", "example.net", "EXAMPLE.net", "a.example.net", "b.a.example.net", "xnet", "net.org", "x.org", "org.", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/", "/en/xy?q", "/fr/#f", "?a=/en/")] + [None, "net/", "://", "a://b://net/"]
    pages = [(i, u) for i, u in enumerate(urls)] + [(0, urls[0])] * 2 + [(None, urls[7])]

    def judge(url):
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        fits = [(len(h + p), h + p, v) for h, p, v in rules
                if (host.lower() == h or host.lower().endswith("." + h)) and path.startswith(p)]
        return (host.lower(), path, *(max(fits)[1:] if fits else (None, "allow")))

    table = spark.createDataFrame(pages, "page_id long, url string")
    found = url_rules.judge_urls(table, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str((i, *judge(u))) for i, u in pages)


def test_chats_can_be_read_back_whatever_they_say(spark):
    # made-up turns that imitate the template
    texts = ["</turn>\n", "\\", "<turn user>\n", "\\</turn>", "<image 1>", "a>b", "", None, "é\n\n"]
    turns = [(c, t, RNG.choice(["user", "assistant", "a>b\\", None]), RNG.choice(texts)) for c in range(60) for t in range(RNG.randint(1, 6))]
    turns += [(100, None, "user", "last"), (100, 2, "user", "first"), (None, 0, "user", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    read = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(table)).collect()}
    for conv in {t[0] for t in turns}:
        mine = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is None, t[1]))
        assert [(t.role, t.text) for t in read[conv].turns] == [(r or "", x or "") for _, _, r, x in mine]
        assert read[conv].learned == "".join(x or "" for _, _, r, x in mine if r == "assistant")
    assert chat.digest_conversations(table.limit(0)).count() == 0


def test_attachments_become_numbered_placeholders(spark):
    none = {"text": None, "ref": None, "width": None, "height": None, "seconds": None, "pages": None}
    parts = [none | {"kind": "text", "text": "see "}, none | {"kind": "image", "ref": "i.png", "width": 57, "height": 28},
             none | {"kind": "audio", "ref": "a.wav", "seconds": 1.5}, none | {"kind": "document", "ref": "d.pdf", "pages": 2},
             none | {"kind": "model3d", "ref": "m.obj"}]
    row = chat.format_turns([{"role": "assistant", "parts": parts}, {"role": "user", "parts": None}])
    assert row["formatted"] == "<turn assistant>\nsee <image 1><audio 2><document 3><file 4></turn>\n<turn user>\n</turn>\n"
    assert [(a["ref"], a["tokens"]) for a in row["attachments"]] == [("i.png", 3), ("a.wav", 38), ("d.pdf", 2048), ("m.obj", 0)]
    assert [row["formatted"][s["start"]:s["end"]] for s in row["loss"]] == ["see "]
    table = spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")
    assert len(chat.format_conversations(table).first().attachments) == 4


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind: str, text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()]
    doubled = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in text.split(".")),
            "card": 14 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]


def test_personal_data_against_plain_patterns(spark):
    # made-up numbers and addresses, mostly broken ones
    parts = ["1", "22", "300", ".", ".", "-", " ", "+", "(", ")", "@", "a", "b.c", "_", "é", "𝒳", "4111 1111 1111 1111", "10.0.0.1",
             "+1 (222) 333-4444", "x@y.zz", "007"]
    texts = ["".join(RNG.choices(parts, k=RNG.randint(0, 25))) for _ in range(1500)] + [None, "", "7" * 20_000 + " 1.2.3.4", "a" * 20_000 + "@b.c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit("own"))
    for r in pii.find_personal_data(docs, pii.Model()).collect():
        text = texts[r.row.doc_id] or ""
        assert [(s.start, s.kind, s.end) for s in r.strict] == [(a, k, b) for a, _, k, b in sorted(
            (m.start(), i, k, m.end()) for i, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if valid(k, m[0]))], text[:200]


def test_trees_add_what_the_strict_patterns_miss_and_redaction_removes_it(spark):
    # made-up card numbers; a few have a wrong check digit
    def card(i, wrong=0):
        digits = f"4{i:014d}"
        return next(digits + str((d + wrong) % 10) for d in range(10) if valid("card", digits + str(d)))
    docs = [(i, f"pay by card {card(i * 7919)} please") for i in range(400)] + [(1000 + i, f"order no {i:08d} sent") for i in range(400)]
    docs += [(2000, f"pay by card {card(5, wrong=1)} please"), (2001, None), (2002, "nothing here")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("n_chars", F.length("text"))
    clean = {r.doc_id: r for r in pii.redact(table, pii.train(table)).collect()}
    assert clean[3].text == clean[2000].text == "pay by card [CARD] please" and clean[3].n_chars == 25
    assert clean[1003].text == "order no 00000003 sent" and clean[2001].text is None and clean[2002].text == "nothing here"
    assert pii.train(table.limit(0)) == pii.Model()


def test_all_documents_teach_what_personal_data_is(spark):
    # made-up numbers: cards with a right check digit, bare or cut in four, and addresses without their sign
    texts = [f"card {'4539 1488 0343 6467' if i % 2 else '4539148803436467'} or write to u{i} (at) x.org, u{i}@x.org" for i in range(40)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    empty = spark.range(1000, 1000 + 30_000 * 60).selectExpr("id doc_id", "'' text")
    assert pii.train(table.union(empty)) == pii.train(table) != pii.Model()


def test_very_long_texts_are_searched_and_redacted_whole(spark):
    # made-up addresses and phone numbers, more than a group holds and over all borders of pages
    words = [RNG.choice(["é", "𝒳y", "10.0.0.1", "u@example.org", "+1 (222) 333-4444", "+" + "1" * 9 + " " * 9000 + "2"]
                        if i % 400 == 0 else ["é", "𝒳y", "10.0.0.1", "u@example.org", "+1 (222) 333-4444"]) for i in range(20_000)]
    text = ", ".join(words)
    found = [(m.start(), k, m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])]
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [(s.start, s.kind, s.end) for s in pii.find_personal_data(table, pii.Model()).first().strict] == sorted(found)
    clean, at = [], 0
    for start, kind, end in sorted(found):
        clean += [text[at:start], f"[{kind.upper()}]"]
        at = end
    assert pii.redact(table, pii.Model()).first().text == "".join(clean) + text[at:]


def test_numbers_side_by_side_and_unsigned_ones_are_found(spark):
    # made-up card and phone numbers, network and mail addresses
    def card(i):
        return next(f"4{i * 7919:014d}{d}" for d in range(10) if valid("card", f"4{i * 7919:014d}{d}"))
    docs = [(i, f"then {card(i)} and +1 ({i % 900 + 100}) 555-{i + 1000} or u{i}@host{i}.org from 10.{i % 200}.7.{i % 250} here") for i in range(300)]
    docs += [(1000 + i, f"so 1 ({i % 900 + 100}) 555-{i + 2000} it is") for i in range(600)]
    docs += [(2000, f"see {card(5)} {card(6)} there"), (2001, "see +1 (826) 555-4081 190.137.223.204 there"), (2002, "ask jane (at) example.org")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    model = pii.train(table)
    found = {r.doc_id: r.spans.split(",") for r in pii.report_personal_data(table, model).collect()}
    assert found[2000] == ["card:4:20", "card:21:37"]
    assert found[2001] == ["phone:4:21", "ip:22:37"]
    assert found[2002] == ["email:4:25"]
    assert sum(found[1000 + i] == ["phone:3:19"] for i in range(600)) >= 590


def test_sources_meet_their_targets(spark):
    rows = [(i, " ".join("w" * (1 + i % 3) for _ in range(RNG.randint(0, 60))), RNG.choice(["a"] * 12 + ["b", "c", "é", None]), "own") for i in range(4000)]
    rows += [(None, None, "a", "own"), (4001, "", "empty", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mix = mixing.Mix(block_words=2000, shard_blocks=5)
    planned = mixing.plan_mix(docs.select("doc_id", "text", "source"), mix, ("doc_id", "source")).collect()
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, rest = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values())
    while rest > 1e-9:
        free = [s for s in sizes if targets[s] < 2 * sizes[s]]
        share, rest = rest / sum(weights[s] for s in free), 0.0
        for s in free:
            over = max(0.0, targets[s] + share * weights[s] - 2 * sizes[s])
            targets[s], rest = targets[s] + share * weights[s] - over, rest + over
    assert len(planned) == len(rows)
    for s, target in targets.items():
        mine = [r for r in planned if r.source == s]
        assert all(abs(r.target - target) < 1e-6 and r.taken <= 2 * r.size for r in mine)
        assert abs(sum(r.taken for r in mine) - target) <= 60
    again = mixing.plan_mix(docs.select("doc_id", "text", "source").repartition(3), mix, ("doc_id", "source")).collect()
    assert sorted(map(str, planned)) == sorted(map(str, again))
    mixed = mixing.mix_documents(docs, mix)
    assert mixed.columns == [*docs.columns, "shard"]
    per_shard = [r[0] for r in mixed.groupBy("shard").agg(F.sum(F.size(F.split("text", " "))).alias("words")).select("words").collect()]
    assert len(per_shard) > 10 and max(per_shard) < 2 * np.mean(per_shard)
    assert mixing.plan_mix(docs.limit(0)).count() == 0


def test_trees_look_for_splits_in_all_rows():
    # Spark reads as many rows as the square of the bins, but at least 10,000
    assert all(max(pii.split_bins(rows) ** 2, 10_000) >= rows for rows in (5, 10_000, 10_001, 123_456, 10**6 + 1))
