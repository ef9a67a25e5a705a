"""Benchmark decontamination: test passages in training texts, also edited or paraphrased.

The seeds of a test item are its pairs of neighbouring words, rarest first.  A copy that still
reaches the wanted score keeps a certain number of them, so that the rarest of all but that many
are enough to find it, and the most common pairs are never looked up (see :func:`n_seeds`).  A
document that holds a seed is aligned with the seed's item by Smith-Waterman over words, around
the place where the seed puts the item, unless the document or the passage there lacks too many
words of the item.  The score is the share of the best score that an exact copy would reach, so
that words replaced, dropped or added lower it bit by bit.

The test items are a query set.  They are taken in blocks of bounded size, and each block
is compared with all documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.llm.batches import map_batches, plain_words, word_weights
from starprep.llm.native import text_key

MATCH, MISMATCH, GAP = 2, -1, -1
#: Items of fewer words have to stand word for word: half of three words is no copy.
SHORT_ITEM = 4


def n_seeds(n_words: int, min_score: float) -> int:
    """How many pairs of neighbouring words of an item find every copy that scores at least ``min_score``.

    Words of a pair may have one word between them in the copy.  Then an edit that parts or removes
    pairs costs at least 1.5 points for each: a replaced or dropped word takes two pairs and 3 points, and
    parting a pair takes two new words, or 2 points.  A copy can lose no more points than lie between
    a full match and ``min_score``, which bounds the pairs it lacks; one more finds it.
    """
    return int(2 * MATCH * n_words * (1 - min_score) / 3 + 1e-9) + 1


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two sequences of word numbers: its share of a full match, and its end in ``passage``.

    One row of the score table at a time; a running maximum carries gaps along the row.
    """
    slope = -GAP * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        step = np.maximum(row + GAP, 0)
        np.maximum(step[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH), out=step[1:])
        row = np.maximum.accumulate(step + slope) - slope
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best / (MATCH * len(item)), end


class Items:
    """A block of test items with their seeds; ``weights`` says how rare each word is."""

    def __init__(self, rows: list[tuple], weights: dict[bytes, float], min_score: float):
        self.ids = [r[0] for r in rows]
        self.words = [plain_words(r[1]) for r in rows]
        self.distinct = [frozenset(w) for w in self.words]
        self.min_scores = [min_score if len(w) >= SHORT_ITEM else 1.0 for w in self.words]
        self.places: dict[tuple, list[tuple[int, int]]] = defaultdict(list)
        for i, words in enumerate(self.words):
            seeds, needed = list(zip(words, words[1:])), n_seeds(len(words), self.min_scores[i])
            if len(seeds) < needed:  # a few words: each is a seed
                seeds, needed = list(zip(words)), len(words)
            rarity = [(-sum(weights.get(w, 0.0) for w in seed), place) for place, seed in enumerate(seeds)]
            for _, place in sorted(rarity)[:needed]:
                self.places[seeds[place]].append((i, place))
        self.has_single = any(len(seed) == 1 for seed in self.places)

    def _can_match(self, i: int, passage) -> bool:
        """Each word of an item that a passage lacks is one match less, which bounds the score from above."""
        return len(self.words[i]) - len(self.distinct[i].difference(passage)) >= self.min_scores[i] * len(self.words[i])

    def starts_in(self, words: list[bytes]) -> dict[int, set[int]]:
        """Item -> places in ``words`` where a seed puts its start, for items of which enough words occur."""
        held, hits = frozenset(words), []
        for grams in ([lambda: zip(words)] if self.has_single else []) + [lambda: zip(words, words[1:]), lambda: zip(words, words[2:])]:
            if seeds := self.places.keys() & set(grams()):
                hits.append((grams, seeds))
        possible = {i for i in {i for _, seeds in hits for seed in seeds for i, _ in self.places[seed]} if self._can_match(i, held)}
        starts: dict[int, set[int]] = defaultdict(set)
        for grams, seeds in hits if possible else ():
            open_seeds = {seed: own for seed in seeds if (own := [(i, place) for i, place in self.places[seed] if i in possible])}
            for at, gram in enumerate(grams()) if open_seeds else ():
                for i, place in open_seeds.get(gram, ()):
                    starts[i].add(at - place)
        return starts

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, float, int]]:
        """(item, score, end word) of the items that ``words`` hold a copy of, each at its best place."""
        starts = self.starts_in(words)
        number = {w: k for k, w in enumerate({w for i in starts for w in self.distinct[i]})}
        coded = np.fromiter((number.get(w, -1) for w in words), np.int64, len(words)) if starts else None
        for i, places in sorted(starts.items()):
            item = np.fromiter((number[w] for w in self.words[i]), np.int64, len(self.words[i]))
            added = int(MATCH * len(item) * (1 - self.min_scores[i]) / -GAP) + 1  # words that a copy can hold besides the item's
            best, covered = (0.0, 0), None
            for start in sorted(places):
                if covered is not None and start <= covered:
                    continue
                covered = start + len(item) // 2
                lo, hi = max(0, start - added), min(len(words), covered + len(item) + added)
                if self._can_match(i, words[lo:hi]):
                    score, end = align(item, coded[lo:hi])
                    best = max(best, (score, lo + end), key=lambda found: (found[0], -found[1]))
            if best[0] >= self.min_scores[i]:
                yield i, *best


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple]]:
    """Items in blocks of about ``block_chars`` characters, one block on the driver at a time."""
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    min_score: float = 0.5, block_chars: int = 20_000_000,
) -> DataFrame:
    """Pairs of a document and a test item that it holds a copy of: ``doc_id, text_key, item_id, score, end_word``.

    ``score`` is 1 for an exact copy; every pair that reaches ``min_score`` is found,
    and items of under four words where they stand word for word.  ``end_word`` is the word
    behind the best aligned passage, the first one of equally good ones.  Texts are searched whole, however long.

    NULL and empty texts and items match nothing.  Repeated rows and items give repeated pairs, empty
    tables an empty result, and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), text_key(F.col(text_col)).alias("text_key"))
    schema = f"doc_id {dict(docs.dtypes)[id_col]}, text_key bigint, item_id {dict(benchmark.dtypes)['item_id']}, score double, end_word bigint"

    def against(rows: list[tuple]) -> DataFrame:
        vocabulary = frozenset(w for _, text in rows for w in plain_words(text))
        items = Items(rows, word_weights(texts.select("text"), vocabulary), min_score)

        def scan(batch):
            for doc_id, key, text in zip(batch["doc_id"], batch["text_key"], batch["text"]):
                for i, score, end in items.matches(plain_words(text)):
                    yield doc_id, key, items.ids[i], score, end

        return map_batches(texts, scan, schema)

    found = [against(rows) for rows in _blocks(benchmark.select("item_id", "text"), block_chars)]
    return reduce(DataFrame.unionByName, found, docs.sparkSession.createDataFrame([], schema))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """``docs`` without the documents that hold a copy of a test item; columns stay."""
    leaked = find_leaks(docs, benchmark, **settings).select(F.col("doc_id").alias("leaked_id"), F.col("text_key").alias("leaked_key")).distinct()
    whole = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), text_key(F.col("text")).alias("key"))
    clean = whole.join(leaked, F.col("id").eqNullSafe(F.col("leaked_id")) & (F.col("key") == F.col("leaked_key")), "left_anti")
    return clean.select("doc.*")


def run_find_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a copy of a benchmark item, with the item and how close the copy is."""
    read = lambda name: spark.read.parquet(f"{sf_dir}/{name}.parquet")
    return find_leaks(read("documents"), read("benchmark")).select("doc_id", "item_id", "score", "end_word")
