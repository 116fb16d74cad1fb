"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def test_each_stage_takes_effect(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abdeglmnorstu", k=rng.randint(3, 8))) for _ in range(300)]
    text = lambda: " ".join(rng.choices(words, k=60))
    clean = [text() for _ in range(80)]
    rows = [(k, t, "en", "s", len(t)) for k, t in enumerate(clean)]
    rows += [(200 + k, text() + " zorkish", "en", "s", 1) for k in range(20)]  # toxic by its made-up insult
    test_item = text()
    rows += [(300, clean[0], "en", "s", 1), (301, text() + " " + test_item, "en", "s", 1), (302, None, None, None, None)]
    rows += [(303, text() + " password=0123456789", "en", "s", 1)]  # a made-up credential
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k >= 200)) for k in [*range(80), *range(200, 220)]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, test_item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(got) == [*range(80), 302, 303]
    masked = corpus_pipeline.mask_secrets(spark, docs, folder).where("doc_id = 303").first()
    assert masked.text.endswith(" [secret]") and masked.n_chars == len(masked.text)
