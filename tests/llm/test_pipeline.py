"""The corpus pipeline from raw documents to packed sequences, on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("CORPUS_KEY", "made up for this test")
    rng = random.Random(8)
    words = ["river", "stone", "window", "garden", "letter", "market", "winter", "bridge", "music", "silver", "north", "paper"]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))
    good = [prose(90) for _ in range(60)]
    junk = [" ".join(w + "%%#" for w in prose(90).split()) for _ in range(60)]
    secret = good[0] + " Write to ann.miller@mail.example or call +1 415 555 2671."
    texts = [*good, *junk, good[3], secret, prose(5), None, ""]
    rows = [(k, t, "en", "site", len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, int(k < 60), 0) for k in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        out.write.parquet(str(tmp_path / name.replace(" ", "-")))
        docs = spark.read.parquet(str(tmp_path / name.replace(" ", "-")))
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert not set(range(60, 120)) & set(kept["quality classifier"])
    assert set(range(60)) <= set(kept["quality classifier"])
    assert 122 not in kept["quality rules"] and set(range(60)) <= set(kept["quality rules"])  # too short
    assert set(kept["near duplicates"]) == set(range(60))  # 120 and 121 are copies of 3 and 0
    assert set(kept["packing"]) == set(kept["personal data"]) == set(range(60))
    assert all("@mail.example" not in (r.text or "") for r in kept["personal data"].values())


def test_personal_data_is_replaced_without_a_key_of_ones_own(spark, monkeypatch):
    monkeypatch.delenv("CORPUS_KEY", raising=False)
    # Made-up address.
    rows = [(1, "Write to ann.miller@mail.example today.", "en", "site", 39)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    texts = [corpus_pipeline.without_personal_data(spark, docs, "").first().text for _ in range(2)]
    assert all("@" in t and "ann.miller" not in t for t in texts)
    assert texts[0] != texts[1]
