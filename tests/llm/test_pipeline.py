"""The corpus pipeline on made-up documents with one fault each."""

import os

import corpus_pipeline


def _body(i, n=80):
    return " ".join(f"d{i}w{j}" for j in range(n))


def test_every_stage_takes_effect(spark, tmp_dir):
    item = " ".join(f"item{j}" for j in range(20))
    # The credential is made up for the test.
    texts = {1: _body(1), 2: _body(1).replace("d1w3 ", "other "), 3: "too short", 4: f"{_body(4)} {item} {_body(5)}", 5: _body(6) + " password=abcdef123456789", 6: None}
    docs = spark.createDataFrame([(i, t, "en", "host", len(t or "")) for i, t in texts.items()], "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT")
    docs.write.parquet(os.path.join(tmp_dir, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING").write.parquet(os.path.join(tmp_dir, "benchmark.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, tmp_dir))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[1, 2, 4, 5], [1, 4, 5], [1, 5], [1, 5]]
    last = {r.doc_id: r for r in docs.collect()}
    assert last[5].text == _body(6) + " [SECRET]" and last[5].n_chars == len(last[5].text)
    packed = corpus_pipeline.run(spark, tmp_dir).collect()
    assert {r.doc_id for r in packed} == {1, 5}
