"""Quality classifier: gradient-boosted trees over statistics of a document.

Training sorts each statistic into a few bins once.  A tree then grows level by level from
histograms of the loss's first and second derivatives over these bins, and every tree corrects
what the ones before it left.  All trees have the same depth, so they are stored as flat arrays
in which the children of node ``i`` are ``2 i + 1`` and ``2 i + 2``.  Scoring walks all trees for
all documents of a batch at once, one numpy step per level.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Statistics of a text, in the order of :func:`statistics`.
STATISTICS = (
    "log_words", "word_length", "distinct_words", "distinct_pairs", "commonest_word", "distinct_lines", "words_per_line",
    "upper", "digits", "non_ascii", "symbols", "bars", "full_stops", "commas", "exclamations", "other_marks", "spaces",
)
_IS = lambda chars: np.isin(np.arange(256), np.frombuffer(chars, "u1"))
#: Bytes that each share of the text counts; ``log_words`` to ``words_per_line`` come from words and lines.
_SHARES = np.stack([
    _IS(bytes(range(65, 91))), _IS(b"0123456789"), np.arange(256) >= 128, _IS(b"#*$%&<>"), _IS(b"|"), _IS(b"."), _IS(b","), _IS(b"!"),
    _IS(b"?;:'\"()[]{}/\\=+-_~^@`"), _IS(b" \t\r\x0b\x0c"),
]).astype(float).T


def statistics(texts: list[bytes | None]) -> np.ndarray:
    """One row of ``STATISTICS`` for each UTF-8 text; those of NULL and empty texts are all zero."""
    found = np.zeros((len(texts), len(STATISTICS)))
    bytes_of = np.zeros((len(texts), 256))
    for row, text in enumerate(texts):
        words = text.split() if text else []
        if not words:
            continue
        bytes_of[row] = np.bincount(np.frombuffer(text, "u1"), minlength=256)
        lines = [line for line in text.split(b"\n") if line.strip()]
        n, times = len(words), Counter(words)
        found[row, :7] = (np.log(n), sum(map(len, words)) / n, len(times) / n, len(set(zip(words, words[1:]))) / max(1, n - 1),
                          max(times.values()) / n, len(set(lines)) / len(lines), n / len(lines))
    found[:, 7:] = bytes_of @ _SHARES / np.maximum(1, bytes_of.sum(axis=1, keepdims=True))
    return found


@dataclass(frozen=True)
class Trees:
    """Trees of one depth as arrays of (tree, node): the inner nodes' tests and the leaves' contributions."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.base)
        if len(self.feature):
            tree, inner = np.arange(len(self.feature)), self.feature.shape[1]
            node = np.zeros((len(rows), len(tree)), "i8")
            at = np.arange(len(rows))[:, None]
            while node.size and node[0, 0] < inner:  # all walks go down one level at a time
                node = 2 * node + 1 + (rows[at, self.feature[tree, node]] > self.limit[tree, node])
            total += self.leaf[tree, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, *, n_trees: int = 80, depth: int = 4, rate: float = 0.15, n_bins: int = 64,
        penalty: float = 1.0, min_weight: float = 2.0) -> Trees:
    """Trees fitted to rows of statistics and their labels, 0 or 1.

    ``penalty`` shrinks leaves, and no split leaves less than ``min_weight`` of the second derivative
    on one side.  If a label is missing, there are no trees, and the score is the smoothed share of label 1.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    total = np.full(len(rows), np.log(share / (1 - share)))
    inner, base = 2 ** depth - 1, float(np.log(share / (1 - share)))
    feature, limit, leaf = np.zeros((n_trees, inner), "i8"), np.full((n_trees, inner), np.inf), np.zeros((n_trees, inner + 1))
    if not 0 < labels.sum() < len(labels):
        return Trees(base, feature[:0], limit[:0], leaf[:0])
    n_features = rows.shape[1]
    edges = np.quantile(rows, np.linspace(0, 1, n_bins + 1)[1:-1], axis=0, method="lower").T  # a value above edge k lies in a bin above k
    binned = np.stack([np.searchsorted(edges[f], rows[:, f], "left") for f in range(n_features)], 1)
    cell = binned + n_bins * np.arange(n_features)
    for tree in range(n_trees):
        guess = 1 / (1 + np.exp(-total))
        slope, bend = labels - guess, guess * (1 - guess)
        node = np.zeros(len(rows), "i8")
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            key = ((node - first)[:, None] * (n_features * n_bins) + cell).ravel()
            sums = [np.bincount(key, np.repeat(w, n_features), width * n_features * n_bins).reshape(width, n_features, n_bins).cumsum(axis=2) for w in (slope, bend)]
            (left_slope, left_bend), (all_slope, all_bend) = sums, (s[:, :1, -1:] for s in sums)
            right_slope, right_bend = all_slope - left_slope, all_bend - left_bend
            gain = left_slope ** 2 / (left_bend + penalty) + right_slope ** 2 / (right_bend + penalty) - all_slope ** 2 / (all_bend + penalty)
            gain[(left_bend < min_weight) | (right_bend < min_weight)] = 0
            best = gain[:, :, :-1].reshape(width, -1).argmax(axis=1)
            which, bin_ = np.divmod(best, n_bins - 1)
            useful = gain[np.arange(width), which, bin_] > 1e-9
            feature[tree, first:first + width] = which
            limit[tree, first:first + width] = np.where(useful, edges[which, bin_], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[tree, node]] > limit[tree, node])
        own = node - inner
        leaf[tree] = rate * np.bincount(own, slope, inner + 1) / (np.bincount(own, bend, inner + 1) + penalty)
        total += leaf[tree][own]
    return Trees(base, feature, limit, leaf)


def train_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  max_rows: int = 20_000, **settings) -> Trees:
    """Fit a classifier on the labelled documents of ``docs``.

    At most ``max_rows`` labels are used, chosen by a hash of their id; the driver gets only the statistics
    of these documents.  Labels without an id or value, and without a document, are ignored.  Of several labels or
    texts for one id, the smallest label and the smallest row of statistics count.  ``settings`` go to :func:`fit`.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("labelled_id")).agg(F.min(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def measure(batches):
        for batch in batches:
            found = statistics(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(list(found), pa.list_(pa.float64()))],
                                             names=["id", "label", "statistics"])

    measured = (texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled_id")).select("id", "label", "text")
                .mapInArrow(measure, f"id {dict(docs.dtypes)[id_col]}, label double, statistics array<double>")
                .groupBy("id").agg(F.min(F.struct("label", "statistics")).alias("row")).select("id", "row.*"))
    rows = sorted(measured.collect(), key=lambda r: r.id)
    if not rows:
        return fit(np.zeros((0, len(STATISTICS))), np.zeros(0), **settings)
    return fit(np.array([r.statistics for r in rows]), np.array([r.label for r in rows]), **settings)


def score_quality(docs: DataFrame, model: Trees, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every input row; the score is the probability of label 1.

    Only the text counts.  NULL, empty and blank texts share one score.  Very long texts are measured
    whole.  Repeated rows give repeated results, an empty table gives an empty one, and other columns
    of ``docs`` are ignored.
    """
    def score(batches):
        for batch in batches:
            found = model.score(statistics(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], names=["doc_id", "score"])

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(score, f"doc_id {dict(docs.dtypes)[id_col]}, score double"))


def run_score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents, learnt from four fifths of the labels; ``held_out`` marks the ids of the last fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = train_quality(docs, labels.where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
