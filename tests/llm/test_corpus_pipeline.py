"""The whole corpus pipeline over a small folder of tables with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline

RNG = random.Random(21)
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so", "ba") for b in ("na", "ve", "pi", "dor", "l", "sk", "mun", "ty")]


def prose(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    item = prose(25)
    # made up: offending words, a leaked benchmark item, a mail address
    docs = [(i, f"{prose(60)}. {'zzgrump vile. ' if i % 4 == 0 else ''}{prose(60)}.") for i in range(400)]
    clean = {i for i, _ in docs if i % 4}
    docs += [(1000, docs[1][1]), (1001, f"{docs[2][1]} once more"), (1002, f"{prose(40)} {item} {prose(40)}"),
             (1003, f"{prose(50)} write to jane@example.org {prose(50)}"), (1004, None), (1005, ""), (None, prose(80)), (1006, prose(20_000))]
    rows = [(i, t, "en", RNG.choice(["a", "b", None]), None if t is None else len(t)) for i, t in docs]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    stages, kept = dict(corpus_pipeline.STAGES), spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = kept.columns, {}
    for name, stage in list(stages.items())[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == columns
        kept.write.parquet(f"{folder}/{name}")
        kept = spark.read.parquet(f"{folder}/{name}")
        seen[name] = {r.doc_id: r.text for r in kept.collect()}
    assert clean <= set(seen["toxicity"]) and not set(seen["toxicity"]) & set(range(0, 400, 4))
    assert set(seen["toxicity"]) - set(seen["near copies"]) == {1000, 1001, 1005}
    assert set(seen["near copies"]) - set(seen["benchmark leaks"]) == {1002}
    assert seen["personal data"].keys() == seen["benchmark leaks"].keys()
    assert "[EMAIL]" in seen["personal data"][1003] and seen["personal data"][1] == docs[1][1]
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*columns, "shard"]
    assert {r.doc_id for r in mixed.collect()} <= set(seen["personal data"])
