"""The quality classifier on made-up documents it has not seen, and its trees against a plain walk."""

import random

import numpy as np
import pytest

from starprep.llm.quality_trees import STATISTICS, fit, run_score_quality, score_quality, statistics, train_quality
from tests.llm.rows import made_up_texts, table


def _labelled(seed, n=400):
    """Made-up (id, text, label) rows: sentences, and shouted, repeated or symbol-ridden ones."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = ["".join(rng.choice("abcdeilmnorst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(20, 200))]
        text = ". ".join(" ".join(words[j:j + 9]).capitalize() for j in range(0, len(words), 9)) + "."
        bad = [text.upper().replace(" ", "!! "), " ".join(words[:5] * 20), text.replace(" ", "## ")]
        rows.append((i, text, 1) if i % 3 else (i, rng.choice(bad), 0))
    return rows


def _labels(spark, rows):
    return spark.createDataFrame([(i, label) for i, _, label in rows], "doc_id BIGINT, quality INT")


def test_labels_of_unseen_documents_are_found(spark):
    seen, unseen = _labelled(1), _labelled(2)
    model = train_quality(table(spark, [r[:2] for r in seen]), _labels(spark, seen))
    scores = {r.doc_id: r.score for r in score_quality(table(spark, [r[:2] for r in unseen]), model).collect()}
    right = sum((scores[i] >= 0.5) == label for i, _, label in unseen)
    assert right >= 0.97 * len(unseen) and all(0 <= s <= 1 for s in scores.values())


def test_flat_trees_equal_a_plain_walk():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(500, 6)).round(1)
    labels = ((rows[:, 0] > 0) ^ (rows[:, 1] * rows[:, 2] > 0.3)).astype(float)
    model = fit(rows, labels, n_trees=30)

    def walk(row):
        total = model.base
        for feature, limit, leaf in zip(model.feature, model.limit, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > limit[node] else 1)
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))

    assert np.allclose(model.score(rows), [walk(r) for r in rows])
    assert ((model.score(rows) > 0.5) == labels).mean() > 0.95


def test_odd_rows(spark):
    rows = _labelled(4, 100)
    docs = table(spark, [r[:2] for r in rows] + [(0, rows[0][1]), (None, "no id")])
    labels = _labels(spark, rows + [rows[1], (None, "", 1), (5, "", None), (999, "", 0)])
    model = train_quality(docs, labels)
    scored = score_quality(table(spark, made_up_texts() + [(7, "word " * 300_000), (None, None)]), model).collect()
    assert len(scored) == len(made_up_texts()) + 2 and all(0 <= r.score <= 1 for r in scored)
    assert score_quality(table(spark, []), model).collect() == []
    assert np.array_equal(statistics([None, b"", b" \n"]), np.zeros((3, len(STATISTICS))))


@pytest.mark.parametrize("label, expected", [(None, 0.5), (1, 20.5 / 21), (0, 0.5 / 21)])
def test_without_both_labels_the_score_is_their_share(spark, label, expected):
    rows = [(i, f"text {i}", label) for i in range(20)]
    docs = table(spark, [r[:2] for r in rows])
    model = train_quality(docs, _labels(spark, [] if label is None else rows))
    assert {round(r.score, 9) for r in score_quality(docs, model).collect()} == {round(expected, 9)}


def test_held_out_labels_of_the_extracts(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    scored = run_score_quality(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    held_out = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in held_out) >= 0.9 * len(held_out)
