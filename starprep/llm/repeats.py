"""Where documents repeat each other: the steps that byte and word windows share.

A document's *anchors* are a sample of its short windows, chosen by content so that every
long window holds at least one, and equal long windows hold the same.  Only places whose
anchor also stands in another document can hold a repeat, and only these are looked at
closely.  That spares shuffling every window of the corpus.

Very common passages stay cheap: before anything is sent, each task keeps one document
for each anchor or window, the one with the smallest id.  The others in the task already
know that a smaller document has it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starprep.llm.exchange import by_document, checksum, deal, home, join_arrays, meet, read, send, texts_with

#: Entries that a task gathers before it sends them.
MAX_ENTRIES = 3_000_000
TO_BUCKET, TO_HOME = 0, 1


def messages(batches: Iterator[dict[str, list]]) -> Iterator[tuple[int, int, bytes]]:
    """(part, kind, load) of a partition's messages."""
    for batch in batches:
        yield from zip(batch["part"], batch["kind"], batch["load"])


def least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` hashes, the place of the smallest."""
    n = len(hashes)
    if n < width:
        return np.zeros(0, np.int64)
    low = np.uint64((1 << 20) - 1)
    least = (hashes & ~low) | (np.arange(n, dtype=np.uint64) & low)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:len(least) - width + span], least[width - span:])
    first = np.arange(len(least), dtype=np.int64)
    return first + (((least & low).astype(np.int64) - first) & int(low))


def sliding_anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places of the smallest hash in every run of ``width`` hashes, each once."""
    places = least_places(hashes, width)
    return np.unique(places) if np.any(places[1:] < places[:-1]) else places[np.flatnonzero(np.diff(places, prepend=-1))]


def keep_smallest(keys: tuple[np.ndarray, ...], doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For entries with equal ``keys``: an order, whether each is of the smallest document, and whether there are several documents."""
    if not len(doc):
        return np.zeros(0, "i8"), np.zeros(0, bool), np.zeros(0, bool)
    order = np.lexsort((doc, *keys))
    changed = np.zeros(len(doc), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[order][1:] != key[order][:-1]
    first = np.flatnonzero(changed)
    group, sorted_doc = np.cumsum(changed) - 1, doc[order]
    last = np.append(first[1:], len(doc)) - 1
    return order, sorted_doc == sorted_doc[first][group], (sorted_doc[last] > sorted_doc[first])[group]


def open_anchors(loads: list[list]) -> Callable[[int, bytes], list[np.ndarray] | None]:
    """Lookup of a document's shared anchors, from the messages of :func:`shared_anchors`."""
    of = by_document(*join_arrays(loads, "i8", "u4"))
    return lambda doc_id, text: of(doc_id)


def shared_anchors(docs: DataFrame, anchors_of: Callable[..., tuple[np.ndarray, np.ndarray]], n: int, earlier: DataFrame | None = None) -> DataFrame:
    """Messages to the homes of documents: (doc, place) of the anchors that other documents have as well.

    ``anchors_of`` gives the hashes and places of a text's anchors.  With ``earlier``, the result for shorter anchors, only
    documents that have some are looked at, and ``anchors_of`` also gets their places.
    """
    first_level = earlier is None

    def flush(found: list) -> Iterator[tuple]:
        key, doc, place = join_arrays(found, "u8", "i8", "u4")
        order, smallest, several = keep_smallest((key,), doc)
        known, sent = order[several], order[smallest]
        yield from deal(home(doc[known], n), TO_HOME, doc[known], place[known])
        # Six bytes of the hash are enough here: a chance match costs a second look, not a wrong result.
        bucket = (key[sent] >> np.uint64(48)).astype("i8") % n
        yield from deal(bucket, TO_BUCKET, key[sent] & np.uint64((1 << 48) - 1), doc[sent], place[sent])

    def rows_of(batches):
        if first_level:
            return ((i, text) for batch in batches for i, text in zip(batch["doc_id"], batch["text"]) if i is not None and text)
        return ((i, text, news[0]) for i, text, news in texts_with(batches, open_anchors) if news is not None)

    def sample(batches):
        found, size = [], 0
        for doc_id, text, *places in rows_of(batches):
            key, place = anchors_of(text, *places)
            found.append((key, np.full(len(key), doc_id, "i8"), place))
            size += len(key)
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
        key, doc, place = join_arrays(loads, "u8", "i8", "u4")
        order, _, several = keep_smallest((key,), doc)
        known = order[several]
        yield from deal(home(doc[known], n), TO_HOME, doc[known], place[known])

    texts = docs.selectExpr("doc_id", "cast(text as binary) text") if first_level else meet(docs, earlier, n)
    return send(send(texts, sample, n), compare, n)


def covered(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals, as maximal disjoint ones in order; touching intervals join."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order].astype("i8"), np.maximum.accumulate(ends[order].astype("i8"))
    new = np.flatnonzero(np.append(True, starts[1:] > ends[:-1])) if len(starts) else np.zeros(0, "i8")
    return starts[new], ends[np.append(new[1:], len(starts)) - 1] if len(starts) else ends


def apply_runs(docs: DataFrame, runs: DataFrame, finish: Callable[[bytes, np.ndarray, np.ndarray], tuple], schema: str, n: int) -> DataFrame:
    """``doc_id`` and what ``finish`` makes of each text and its covered runs; ``runs`` are messages (doc, checksum, start, end)."""
    def open_runs(loads):
        doc, check, start, end = join_arrays(loads, "i8", "u4", "u4", "u4")
        of = by_document(doc, check, start, end)

        def runs_of(doc_id, text):
            found = of(doc_id)
            if found is None:
                return None
            own = found[0] == checksum(text)
            return covered(found[1][own], found[2][own])
        return runs_of

    nothing = np.zeros(0, "i8")
    fields = StructType.fromDDL(f"doc_id bigint, {schema}")
    arrow = to_arrow_schema(fields)

    def finish_all(batches):
        rows = ((doc_id, *finish(text, *(news or (nothing, nothing)))) for doc_id, text, news in texts_with((b.to_pydict() for b in batches), open_runs))
        while held := list(islice(rows, 2000)):
            yield pa.RecordBatch.from_pylist([dict(zip(fields.names, row)) for row in held], schema=arrow)

    return meet(docs, runs, n).mapInArrow(finish_all, fields)
