"""Scores, near copies, leaks and token counts of made-up documents, odd ones included."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from aguacero.llm import decontamination, quality, samples, simhash, token_counts, toxicity

DOCS = "doc_id long, text string, source string, score string"
RNG = random.Random(4)
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("na", "ve", "pi", "dor", "l", "sk", "")]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, white space, a long text, repeated rows, a missing id, and clashing column names."""
    rows = [(1, None, "a", "x"), (2, "", None, "x"), (3, " \n\t", "a", None), (4, prose(30_000), "b", "x"),
            (5, "ab", "b", "x"), (5, "ab", "b", "x"), (None, "ab cd", "b", "x")]
    return spark.createDataFrame(rows, DOCS)


def labelled(bad) -> list[tuple[str, int]]:
    """Made-up labelled texts: those of label 1 have one sentence changed by ``bad``."""
    out = []
    for i in range(600):
        sentences = [prose(8) for _ in range(RNG.randint(1, 12))]
        if i % 4 == 0:
            at = RNG.randrange(len(sentences))
            sentences[at] = bad(sentences[at])
        out.append((". ".join(sentences) + ".", int(i % 4 == 0)))
    return out


def test_toxicity_finds_the_offending_sentence_from_document_labels(spark, odd):
    model = toxicity.fit(labelled(lambda s: s + " zzgrump"))
    held_out = labelled(lambda s: s + " zzgrump")
    right = 0
    for text, label in held_out:
        score, spans = model.score(text, 0.5)
        right += (score >= 0.7) == label
        if label:
            assert any("zzgrump" in text[a:b] for a, b, _ in spans)
    assert right / len(held_out) > 0.97
    rows = toxicity.score_documents(odd, model).collect()
    assert len(rows) == 7 and all(0 <= r.score < 0.5 for r in rows)
    assert toxicity.without_toxic(odd, model).count() == 7
    assert toxicity.score_documents(odd.limit(0), model).count() == 0


def test_toxicity_with_one_class_or_no_labels_is_constant():
    assert toxicity.fit([]).score("anything", 0.5)[0] < 0.1
    assert toxicity.fit([("a", 0), ("b", 0)]).score("a", 0.5)[0] < 0.1
    assert toxicity.fit([("a", 1)]).score(None, 0.5)[0] > 0.9


def test_one_huge_text_costs_one_example(spark):
    rows = [(i, f"text {i}") for i in range(200)] + [(7, "shorter")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("text", F.expr("if(doc_id % 50 = 3, repeat('x', 5000), text)"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    drawn = samples.labelled_sample(docs, labels, "toxic", 300, 4000)
    assert sorted(drawn) == sorted((f"text {i}" if i != 7 else "text 7", i % 2) for i in range(200) if i % 50 != 3)
    assert samples.labelled_sample(docs, labels, "toxic", 300, 4000) == drawn and len(samples.labelled_sample(docs, labels, "toxic", 9, 10**6)) == 9
    assert samples.labelled_sample(docs.limit(0), labels, "toxic", 9, 9) == []


def test_quality_tells_noise_from_prose_in_held_out_texts(spark, odd):
    def noisy(s):
        return s.replace(" ", "%% ")

    flip = [(t, 1 - y) for t, y in labelled(noisy)]
    weights = quality.fit(flip, bits=16)
    held_out = [(t, 1 - y) for t, y in labelled(noisy)]
    assert np.mean([(quality.probability(weights, t) >= 0.5) == y for t, y in held_out]) > 0.97
    rows = quality.score_documents(odd, weights).collect()
    assert len(rows) == 7 and all(0 <= r.score <= 1 for r in rows)


def slow_fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(spark):
    texts = [prose(RNG.randint(0, 300)) for _ in range(60)]
    for t in texts[:25]:
        for _ in range(4):
            words = (t or "x").split() or ["x"]
            words[RNG.randrange(len(words))] = "changed"
            t = " ".join(words)
            texts.append(t)
    texts += [None, "", texts[3], texts[3]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in simhash.group_documents(docs, 4, 4).collect()}
    prints = [slow_fingerprint(t, 4) for t in texts]
    assert [int(rows[i].fingerprint, 16) for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert {r.doc_id for r in simhash.keep_one(docs, 4, 4).collect()} == set(group)


def test_a_large_shard_is_searched_in_parts(spark):
    values = [1 << a | 1 << b for a in range(12) for b in range(a)] + [-(1 << 40)]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    whole = simhash.components(simhash.link_fingerprints(prints, 4)).collect()
    parts = simhash.components(simhash.link_fingerprints(prints, 4, shard_rows=7)).collect()
    assert sorted(whole) == sorted(parts) and len(whole) == 66


def test_near_copies_of_odd_rows(spark, odd):
    rows = simhash.group_documents(odd, 4, 4).collect()
    assert len(rows) == 7
    assert {r.component_id for r in rows if r.fingerprint == "0" * 16} == {1}
    assert simhash.group_documents(odd.limit(0), 4, 4).count() == 0


@pytest.mark.parametrize("changes", [0, 1, 3])
def test_leaks_are_found_despite_edits_and_clean_texts_stay(spark, changes):
    items = [(i, " ".join(f"{RNG.choice(WORDS)}{RNG.choice(WORDS)}" for _ in range(20))) for i in range(30)]
    docs = []
    for i, text in items:
        words = text.split()
        for _ in range(changes):
            words[RNG.randrange(len(words))] = "other"
        docs.append((i, f"{prose(40)} {' '.join(words).upper()}! {prose(40)}"))
    docs += [(100 + i, prose(200)) for i in range(30)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([*items, (90, None), (91, ""), (92, "not in there")], "item_id long, text string")
    found = decontamination.find_items(docs, items, block_chars=2000).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(30)]
    assert all(r.edits <= changes for r in found)
    assert {r.doc_id for r in decontamination.without_items(docs, items).collect()} == {*range(100, 130), 200, 201}


def test_short_items_must_match_exactly():
    index = decontamination.ItemIndex([(1, "Who wrote it?"), (2, "who"), (3, "it who wrote"), (4, "a b c d")], decontamination.Search())
    found = index.find(["he asked who wrote it then", "who", "a b c", "A-b; c d", "", None])
    assert [{index.items[n][0]: e for n, e in held.items()} for held in found] == [{1: 0, 2: 0}, {2: 0}, {}, {4: 0}, {}, {}]


def test_items_that_share_a_passage_are_found_without_their_question():
    passage = prose(50)
    items = [(i, f"{passage} {' '.join(f'q{i}x{n}' for n in range(8))}") for i in range(60)]
    index = decontamination.ItemIndex(items, decontamination.Search())
    assert [sorted(held) for held in index.find([f"{prose(30)} {passage} {prose(30)}", prose(100)])] == [list(range(60)), []]


def test_items_edited_up_to_the_limit_are_found():
    items = [(i, prose(5 + i % 26)) for i in range(520)]
    docs = []
    for _, text in items:
        words = text.split()
        for _ in range(len(words) // 5):
            at = RNG.randrange(len(words))
            words[at:at + RNG.randint(0, 1)] = RNG.choice([[], ["other"]])
        docs.append(f"{prose(20)} {' '.join(words)} {prose(20)}")
    found = decontamination.ItemIndex(items, decontamination.Search()).find(docs)
    assert sum(i in held for i, held in enumerate(found)) >= 0.97 * len(items)


def slow_edits(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_edits_match_the_plain_recurrence():
    for _ in range(200):
        a, b = ("".join(RNG.choices("abc", k=RNG.randint(0, 9))) for _ in range(2))
        codes = [np.frombuffer(x.encode(), np.uint8).astype(np.uint64) for x in (a, b)]
        assert decontamination.edits(*codes) == slow_edits(a, b)


def test_token_counts_equal_the_whole_encoding(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    parts = ["a", "Hola", " ", "  ", "\n", "\t", "\r\n", "▁", "<s>", "é", "日本", "\u3000", "x1", ".", "\x00"]
    texts = ["".join(RNG.choices(parts, k=RNG.randint(0, 12))) for _ in range(500)]
    made_up = spark.createDataFrame([(i // 2, t, "a", "x") for i, t in enumerate(texts)], DOCS)
    docs = made_up.union(odd).union(odd)
    expected = sorted((-1 if r.doc_id is None else r.doc_id, len((r.text or "").encode()), len(model.encode(r.text or "")))
                      for r in docs.collect())
    for common in (1, 20, 100_000):  # none, some or all pre-tokens are common
        rows = token_counts.count_tokens(docs, path, limit=1000, common=common).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_tokens) for r in rows) == expected
        assert all(r.over_limit == (r.n_tokens > 1000) for r in rows) and any(r.over_limit for r in rows)
    assert token_counts.count_tokens(odd.limit(0), path, limit=1000).count() == 0


def test_frequent_pretokens_are_common_and_the_others_meet_in_one_task(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    rows = [(i, 0, i, "often often often " + f"{i % 7}x rare") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, n_bytes long, digest long, text string")
    lengths = token_counts.common_lengths(docs, model, common=10)
    assert set(lengths) == {"▁often", "▁rare"}
    frequencies = token_counts.rare_frequencies(docs, lengths, batch_rows=3)
    assert {r.piece: r["count"] for r in frequencies.groupBy("piece").count().collect()} == {
        None: 100, **{f"▁{i}x": 15 if i < 2 else 14 for i in range(7)}}
    assert token_counts.weigh_pretokens(frequencies, model).agg(F.sum("copies")).first()[0] == 100
