"""Substring deduplication by level-wise doubling of word windows.

A window can only be repeated if its parts are.  The first level looks at windows of a few
words and keeps those that stand in several documents.  Only where these survive, windows of
twice their length are looked at, and so on until the wanted length is reached or nothing is
left.  Below the last level a sample is enough: one anchor in every window of full length
(see :mod:`starprep.llm.repeats`).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.llm.exchange import checksum, deal, home, join_arrays, meet, n_parts, read, send, texts_with
from starprep.llm.repeats import MAX_ENTRIES, TO_BUCKET, TO_HOME, apply_runs, keep_smallest, messages, open_anchors, shared_anchors, sliding_anchors
from starprep.llm.windows import Words
from starprep.session import cut_lineage


#: The first level has at most this many words; much shorter windows are repeated by chance.
FIRST_LEVEL = 7


def levels(length: int) -> list[int]:
    """Window lengths from the first level to ``length``, each at most twice the one before."""
    found = [(length + 1) // 2, length]
    while found[0] > FIRST_LEVEL:
        found.insert(0, (found[0] + 1) // 2)
    return found


def windows_near(anchor: np.ndarray, size: int, length: int, n_words: int) -> np.ndarray:
    """Whether each window of ``length`` words, by its first word, holds one of the anchors of ``size`` words."""
    near = np.zeros(n_words + 1, "i8")
    np.add.at(near, np.maximum(anchor.astype("i8") - (length - size), 0), 1)
    np.add.at(near, np.minimum(anchor.astype("i8") + 1, n_words), -1)
    return np.cumsum(near)[:max(0, n_words - length + 1)] > 0


def surviving_anchors(docs: DataFrame, length: int, n: int) -> tuple[DataFrame, int]:
    """Messages (doc, place) for the anchors of the last level below ``length`` that survive, and their size in words."""
    sizes = levels(length)[:-1]

    def anchors_of_size(size, before):
        def anchors_of(text, *places):
            words = Words(text)
            hashes = words.hashes(size)
            place = sliding_anchors(hashes, length - size + 1)
            if places:
                open_starts = np.append(0, np.cumsum(windows_near(places[0], before, length, len(words))))
                first, last = np.maximum(place - (length - size), 0), np.minimum(place, len(open_starts) - 2)
                place = place[open_starts[last + 1] > open_starts[first]]
            return hashes[place] * np.uint64(0xC2B2AE3D27D4EB4F), place.astype("u4")
        return anchors_of

    found = shared_anchors(docs, anchors_of_size(sizes[0], 0), n)
    for before, size in zip(sizes, sizes[1:]):
        found = cut_lineage(found)
        if found.isEmpty():
            return found, before
        found = shared_anchors(docs, anchors_of_size(size, before), n, found)
    return found, sizes[-1]


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """Messages (doc, checksum, start, end), in words, for windows that start in a smaller document too."""
    n = n_parts(docs)
    anchors, half = surviving_anchors(docs, length, n)

    def flush(found):
        key, half_key, doc, check, place = join_arrays(found, "u8", "u8", "i8", "u4", "u4")
        order, smallest, _ = keep_smallest((half_key, key), doc)
        known, sent = order[~smallest], order[smallest]
        yield from _runs(doc[known], check[known], place[known], length, n)
        yield from deal((key[sent] >> np.uint64(40)).astype("i8") % n, TO_BUCKET, key[sent], half_key[sent], doc[sent], check[sent], place[sent])

    def extend(batches):
        found, size = [], 0
        for doc_id, text, news in texts_with(batches, open_anchors):
            if news is None:
                continue
            words = Words(text)
            hashes = words.hashes(length)
            place = np.flatnonzero(windows_near(news[0], half, length, len(words)))
            found.append((hashes[place], words.hashes(half)[place] & np.uint64(0xFFFFFFFF), np.full(len(place), doc_id, "i8"), np.full(len(place), checksum(text), "u4"), place.astype("u4")))
            size += len(place)
            if size > MAX_ENTRIES:
                yield from flush(found)
                found, size = [], 0
        if size:
            yield from flush(found)

    def compare(batches):
        loads = []
        for part, kind, load in messages(batches):
            if kind == TO_HOME:
                yield part, kind, load
            else:
                loads.append(read(load))
        key, half_key, doc, check, place = join_arrays(loads, "u8", "u8", "i8", "u4", "u4")
        order, smallest, _ = keep_smallest((half_key, key), doc)
        removed = order[~smallest]
        yield from _runs(doc[removed], check[removed], place[removed], length, n)

    return send(send(meet(docs, anchors, n), extend, n), compare, n)


def _runs(doc: np.ndarray, check: np.ndarray, place: np.ndarray, length: int, n: int):
    """Messages for repeated windows; windows that follow each other become one run."""
    order = np.lexsort((place, check, doc))
    doc, check, place = doc[order], check[order], place[order].astype("i8")
    new = np.append(True, (np.diff(doc) != 0) | (np.diff(check.astype("i8")) != 0) | (np.diff(place) > 1)) if len(doc) else np.zeros(0, bool)
    last = np.append(new[1:], True) if len(doc) else new
    yield from deal(home(doc[new], n), TO_HOME, doc[new], check[new], place[new].astype("u4"), (place[last] + length).astype("u4"))


def remove_repeated_words(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 13) -> DataFrame:
    """One row per input row: ``doc_id, n_words, n_removed, kept``.

    Words are what stands between ASCII white space.  Every word is removed that lies in a window
    of ``length`` words which also starts in a document with a smaller id.  ``kept`` joins the
    other words by single spaces.  The input decides, not what is left of it.

    NULL and empty texts have no words.  Rows without an id are returned whole and match nothing.
    Rows that share an id are one document, so they don't remove each other's text.  An empty table
    gives an empty result, and other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))

    def finish(text, starts, ends):
        words, kept, at = text.split(), [], 0
        for start, end in zip(starts.tolist(), ends.tolist()):
            kept += words[at:start]
            at = end
        return len(words), int((ends - starts).sum()), b" ".join(kept + words[at:])

    return apply_runs(texts, repeated_windows(texts, length), finish, "n_words bigint, n_removed bigint, kept binary", n_parts(docs))


def run_remove_repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words every document loses to earlier ones, and a digest of what it keeps."""
    return remove_repeated_words(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
