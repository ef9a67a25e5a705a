"""Packed messages between tasks, for operators that compare places of texts across documents.

A place in a text costs a few bytes as an entry of a number array and over a hundred as a
row.  Tasks therefore send each other arrays: ``part`` says which partition a message goes
to and ``load`` holds the arrays.  Messages about a document go to its *home* partition,
where :func:`meet` brings them together with its text.

Everything runs as ordinary mapped and shuffled DataFrames, so a lost executor costs only
its own tasks.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE = "part int, kind int, load binary"
#: A multiplicative hash small enough to be computed alike by Spark and numpy without overflow.
_PRIME, _FACTOR, _SPAN = 2_147_483_647, 48_271, 1_000_003


def n_parts(df: DataFrame) -> int:
    """Partitions to exchange over: the session's setting, which is sized to the input."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def partitions_for(*stored: DataFrame, rows: int = 50_000, size: int = 16 << 20) -> Iterator[None]:
    """Shuffle over as many partitions as small stored tables need, for work that runs inside the block.

    Rounds over a few thousand rows otherwise cost a full set of tasks for each shuffle.  The session's
    setting stays the limit, and applies again afterwards.  ``rows`` and ``size`` (bytes) are for one partition.
    """
    conf, name = stored[0].sparkSession.conf, "spark.sql.shuffle.partitions"
    before, needed = conf.get(name), 0
    for table in stored:
        width = sum((F.length(c) for c, kind in table.dtypes if kind == "binary"), F.lit(0))
        n, weight = table.agg(F.count("*"), F.coalesce(F.sum(width), F.lit(0))).first()
        needed = max(needed, n // rows, weight // size)
    conf.set(name, str(min(int(before), max(needed, table.sparkSession.sparkContext.defaultParallelism) + 1)))
    try:
        yield
    finally:
        conf.set(name, before)


def home(doc_id: np.ndarray, n: int) -> np.ndarray:
    """The partition that holds each document."""
    return (np.mod(doc_id, _PRIME) % _SPAN * _FACTOR + np.mod(doc_id, _PRIME)) % _PRIME % n


def home_column(doc_id: Column, text: Column, n: int) -> Column:
    """:func:`home` as a column; rows without an id are spread by their text."""
    low = F.pmod(doc_id, F.lit(_PRIME))
    return F.coalesce((low % _SPAN * _FACTOR + low) % _PRIME % n, F.pmod(F.xxhash64(text), F.lit(n))).cast("int")


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one message.  Bytes of equal weight lie together, so that the shuffle's compression removes unused ones."""
    planes = [(a.dtype.str, np.ascontiguousarray(np.ascontiguousarray(a).view("u1").reshape(len(a), -1).T).tobytes()) for a in arrays]
    return pickle.dumps(planes, protocol=5)


def read(load: bytes) -> list[np.ndarray]:
    """The arrays of a message."""
    out = []
    for kind, planes in pickle.loads(load):
        size = np.dtype(kind).itemsize
        out.append(np.ascontiguousarray(np.frombuffer(planes, "u1").reshape(size, -1).T).view(kind).reshape(-1))
    return out


def deal(part: np.ndarray, kind: int, *arrays: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """One message for each partition named in ``part``, with its share of the arrays."""
    order = np.argsort(part, kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    for p, rows in zip(parts.tolist(), np.split(order, starts[1:])):
        yield p, kind, pack(*(a[rows] for a in arrays))


def join_arrays(loads: Iterable[list], *types: str) -> list[np.ndarray]:
    """Corresponding arrays of several messages, end to end."""
    loads = list(loads)
    return [np.concatenate([np.asarray(x[i], t) for x in loads]) if loads else np.zeros(0, t) for i, t in enumerate(types)]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    part, kind, load = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(kind, pa.int32()), pa.array(load, pa.binary())], names=["part", "kind", "load"])


def tell(df: DataFrame, messages_of: Callable[[Iterator[dict[str, list]]], Iterator[tuple[int, int, bytes]]]) -> DataFrame:
    """The messages that ``messages_of`` makes of each partition of ``df``, not delivered yet; :func:`meet` delivers them itself."""
    def run(batches):
        rows, size = [], 0
        for row in messages_of(b.to_pydict() for b in batches):
            rows.append(row)
            size += len(row[2])
            if size > 32_000_000:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)

    return df.mapInArrow(run, MESSAGE)


def send(df: DataFrame, messages_of: Callable[[Iterator[dict[str, list]]], Iterator[tuple[int, int, bytes]]], n: int) -> DataFrame:
    """Run ``messages_of`` over each partition of ``df`` and deliver its messages to their partitions."""
    return tell(df, messages_of).repartitionById(n, F.col("part"))


def meet(docs: DataFrame, messages: DataFrame, n: int) -> DataFrame:
    """Texts and messages by home partition, all messages of a partition before its first text.

    ``docs`` has ``doc_id bigint, text string``.  Returns ``doc_id, body, load``: compressed texts
    in ``body``, or a message in ``load``.  NULL texts travel as empty ones.
    """
    def compress(batches):
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            bodies = [packer.compress(x or b"") for x in batch.column("body").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("doc_id"), pa.array(bodies, pa.binary())], names=["part", "doc_id", "body"])

    texts = docs.select(home_column(F.col("doc_id"), F.col("text"), n).alias("part"), "doc_id", F.col("text").cast("binary").alias("body"))
    texts = texts.mapInArrow(compress, "part int, doc_id bigint, body binary").withColumn("load", F.lit(None).cast("binary"))
    told = messages.select("part", F.lit(None).cast("bigint").alias("doc_id"), F.lit(None).cast("binary").alias("body"), "load")
    return (texts.unionByName(told).repartitionById(n, F.col("part"))
            .withColumn("is_text", F.col("load").isNull()).sortWithinPartitions("is_text").select("doc_id", "body", "load"))


def texts_with(batches: Iterator[dict[str, list]], open_messages: Callable[[list[list]], Callable[[int, bytes], object]]) -> Iterator[tuple]:
    """(doc_id, text, news) of a partition of :func:`meet`; ``open_messages`` turns its messages into a lookup by document."""
    loads: list[list] = []
    news = None
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        for doc_id, body, load in zip(batch["doc_id"], batch["body"], batch["load"]):
            if load is not None:
                loads.append(read(load))
                continue
            if news is None:
                news = open_messages(loads)
                loads = []
            text = unpack.decompress(body)
            yield doc_id, text, None if doc_id is None else news(doc_id, text)


def by_document(doc: np.ndarray, *arrays: np.ndarray) -> Callable[[int], list[np.ndarray] | None]:
    """Lookup of the rows of ``arrays`` that belong to a document."""
    order = np.argsort(doc, kind="stable")
    ids, starts = np.unique(doc[order], return_index=True)
    place = dict(zip(ids.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(order)])))
    arrays = tuple(a[order] for a in arrays)
    return lambda doc_id: [a[slice(*place[doc_id])] for a in arrays] if doc_id in place else None


def checksum(text: bytes) -> int:
    """Tells apart the texts of rows that share an id."""
    return zlib.crc32(text)
