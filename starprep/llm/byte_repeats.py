"""Suffix-array deduplication: byte strings that a document shares with an earlier one.

Suffixes that can matter are sorted by *bucket-pointer refinement*.  Each suffix starts in
the bucket of its first eight bytes.  Sorting a bucket's suffixes by the buckets of the
suffixes a few bytes later refines it to the sum of both depths, and the refined buckets
serve the next step: 8, 16, 32 and then 50 bytes deep.  Suffixes alone in their bucket are
sorted and drop out.  Suffixes that share a bucket at full depth start with the same string.

The sorting is spread over tasks by content: equal strings have the same anchor (see
:mod:`starprep.llm.repeats`), and suffixes of one anchor are sorted in one task.  The strings
of one anchor in one place form a *stretch* of text.  Equal stretches are told by their hashes,
so that each is sorted once, for the smallest document that has it, and only where an anchor
has differing stretches.  The other documents with an equal stretch lose all of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.llm.exchange import by_document, checksum, deal, home, join_arrays, meet, n_parts, pack, read, send, tell, texts_with
from starprep.llm.repeats import MAX_ENTRIES, TO_BUCKET, TO_HOME, apply_runs, covered, keep_smallest, least_places, messages

#: Bytes of an anchor.
GRAM = 20
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
#: Bytes of text looked at together.
GROUP = 1 << 18
#: Suffixes sorted at a time.
MAX_SUFFIXES = 2_000_000


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one big-endian number."""
    return np.ndarray((max(0, len(text) - 7),), ">u8", np.ascontiguousarray(text), strides=(1,)).astype("u8")


def gram_hashes(text: bytes) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on."""
    n = len(text) - GRAM + 1
    if n <= 0:
        return np.zeros(0, "u8")
    head = eight_bytes(np.frombuffer(text, "u1"))
    mixed = head[:n] * _MIX[0] ^ (head[8:8 + n] * _MIX[1] >> np.uint64(7)) ^ head[12:12 + n] * _MIX[2]
    return (mixed ^ mixed >> np.uint64(31)) * _MIX[3]


def remix(hashes: np.ndarray) -> np.ndarray:
    """Spread hashes that were chosen for being small evenly again."""
    return (hashes ^ hashes >> np.uint64(29)) * _MIX[1]


def refine(bucket: np.ndarray, place: np.ndarray, later: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their bucket and the bucket of the suffix ``later``; return the new buckets and which suffixes still share one.

    ``bucket`` holds a bucket pointer for every place of the text, ``place`` the suffixes to refine.
    A pointer is the rank of the bucket's first suffix.
    """
    key = bucket[place].astype("u8") << np.uint64(32) | bucket[later].astype("u8")
    order = np.argsort(key, kind="stable")
    new = np.append(True, key[order][1:] != key[order][:-1])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(order)))
    pointer, shares = np.empty(len(order), "u4"), np.empty(len(order), bool)
    pointer[order], shares[order] = np.repeat(first, size), np.repeat(size > 1, size)
    refined = np.full(n, n, "u4")
    refined[place] = pointer
    return refined, shares


def shared_prefixes(text: np.ndarray, room: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, bucket) of the suffixes whose first ``depth`` bytes stand at two places or more.

    ``room`` is how many bytes follow each place within its own piece of ``text``; suffixes with
    less than ``depth`` are not compared.
    """
    n = len(text)
    head = np.zeros(n, "u8")
    head[:max(0, n - 7)] = eight_bytes(text)
    place = np.flatnonzero(room >= 8)
    if not len(place) or depth < 8:
        return np.zeros(0, "i8"), np.zeros(0, "u4")
    order = np.argsort(head[place], kind="stable")
    new = np.append(True, head[place][order][1:] != head[place][order][:-1])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(order)))
    bucket, shares = np.full(n, n, "u4"), np.zeros(n, bool)
    bucket[place[order]], shares[place[order]] = np.repeat(first, size), np.repeat(size > 1, size)
    known = 8
    while known < depth:
        step = min(known, depth - known)
        place = np.flatnonzero(shares & (room >= known + step))
        place = place[shares[place + step]]
        if not len(place):
            return place, np.zeros(0, "u4")
        bucket, still = refine(bucket, place, place + step, n)
        shares = np.zeros(n, bool)
        shares[place[still]] = True
        known += step
    place = np.flatnonzero(shares & (room >= depth))
    return place, bucket[place]


def stretch_hashes(text: bytes, start: np.ndarray, end: np.ndarray, longest: int) -> np.ndarray:
    """A hash of the bytes from each ``start`` to its ``end``, which are 8 to ``longest`` bytes apart."""
    words = np.ndarray((max(0, len(text) - 7),), "<u8", text, strides=(1,))
    found = (end - start).astype("u8")
    for step in range(0, longest, 8):
        found ^= words[np.minimum(start + step, end - 8)]
        found = (found ^ found >> np.uint64(32)) * _MIX[0]
        found = (found ^ found >> np.uint64(29)) * _MIX[1]
    return found


def laid_out(rows: Iterable[tuple]) -> Iterator[tuple[list[tuple], bytes, np.ndarray, np.ndarray]]:
    """Groups of (doc, text, ...) rows, their texts with a byte between them, and where each starts and ends in there.

    Documents are short, so working on one at a time would cost more than the work itself.
    """
    def group(held):
        end = np.cumsum([len(row[1]) + 1 for row in held]) - 1
        return held, b"\0".join([row[1] for row in held]), np.append(0, end[:-1] + 1), end

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[1])
        if size > GROUP:
            yield group(held)
            held, size = [], 0
    if held:
        yield group(held)


def stretches(text: bytes, first: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor's hash, start, end) of the stretches whose strings of ``length`` bytes have one anchor.

    ``text`` holds documents, each from its ``first`` to its ``last`` byte, exclusive.  Text that repeats a few bytes over and
    over has the same anchor all along; it is cut into stretches as long as others can be.
    """
    hashes, width = gram_hashes(text), length - GRAM + 1
    count = np.maximum(last - first - length + 1, 0)
    window = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    place = least_places(hashes, width)[window]
    begin = np.flatnonzero(np.diff(place, prepend=-1))
    key = hashes[place[begin]]
    new = np.append(True, (key[1:] != key[:-1]) | (np.diff(window)[begin[1:] - 1] > 1))[:len(begin)]
    key, begin = key[new], begin[new]
    pieces = -(-np.diff(np.append(begin, len(window))) // width)
    begin = np.repeat(begin - width * (np.cumsum(pieces) - pieces), pieces) + width * np.arange(pieces.sum())
    return remix(np.repeat(key, pieces)), window[begin], window[np.append(begin[1:], len(window))[:len(begin)] - 1] + length


def differing_stretches(docs: DataFrame, length: int, n: int) -> DataFrame:
    """Messages to the homes of documents: (doc, mark, start, size, anchor, open) of stretches that other documents may have as well.

    A smaller document has the same stretch, or it is ``open`` and its strings have to be sorted.  ``mark`` is a part of
    the stretch's hash.
    """
    def to_home(rows, is_open, anchor, stretch, doc, start, size):
        yield from deal(home(doc[rows], n), TO_HOME, doc[rows], (stretch[rows] >> np.uint64(32)).astype("u4"), start[rows], size[rows],
                        anchor[rows] if is_open else np.zeros(len(rows), "u4"), np.full(len(rows), is_open))

    def flush(found):
        key, stretch, doc, start, size = join_arrays(found, "u8", "u8", "i8", "u4", "u4")
        order, smallest, _ = keep_smallest((key, stretch), doc)
        # Four bytes are enough to tell anchors apart: a chance match costs a second look, not a wrong result.
        # Equal stretches then have to agree in six bytes more.
        bucket, anchor = (key >> np.uint64(48)).astype("i8") % n, (key >> np.uint64(16)).astype("u4")
        yield from to_home(order[~smallest], False, anchor, stretch, doc, start, size)
        sent = order[smallest]
        yield from deal(bucket[sent], TO_BUCKET, anchor[sent], stretch[sent] & ~np.uint64(0xFFFF), doc[sent], start[sent], size[sent])

    def sample(batches):
        found, total = [], 0
        rows = ((i, text) for batch in batches for i, text in zip(batch["doc_id"], batch["text"]) if i is not None and text)
        for held, text, first, last in laid_out(rows):
            key, start, end = stretches(text, first, last, length)
            owner = np.searchsorted(first, start, "right") - 1
            doc = np.array([row[0] for row in held], "i8")[owner]
            found.append((key, stretch_hashes(text, start, end, 2 * length - GRAM), doc, (start - first[owner]).astype("u4"), (end - start).astype("u4")))
            total += len(key)
            if total > MAX_ENTRIES:
                yield from flush(found)
                found, total = [], 0
        if total:
            yield from flush(found)

    def compare(batches):
        loads = []
        for part, kind, load in messages(batches):
            if kind == TO_HOME:
                yield part, kind, load
            else:
                loads.append(read(load))
        entries = join_arrays(loads, "u4", "u8", "i8", "u4", "u4")
        del loads
        anchor, stretch, doc, *_ = entries
        order, smallest, _ = keep_smallest((stretch, anchor), doc)
        yield from to_home(order[~smallest], False, *entries)
        differ = order[smallest]
        order, _, several = keep_smallest((anchor[differ],), doc[differ])
        yield from to_home(differ[order[several]], True, *entries)

    return tell(send(docs.selectExpr("doc_id", "cast(text as binary) text"), sample, n), compare)


def repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """Messages (doc, checksum, start, end) for the bytes covered by strings that start in a smaller document too."""
    n = n_parts(docs)

    def open_stretches(loads):
        of = by_document(*join_arrays(loads, "i8", "u4", "u4", "u4", "u4", "?"))
        return lambda doc_id, text: of(doc_id)

    def flush(known, wanted, raw):
        if known:
            doc, check, start, end = join_arrays(known, "i8", "u4", "u4", "u4")
            yield from deal(home(doc, n), TO_HOME, doc, check, start, end)
        if wanted:
            key, size, doc, check, start = join_arrays(wanted, "u4", "u4", "i8", "u4", "u4")
            part = key.astype("i8") % n
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(n + 1))
            for p in np.unique(part).tolist():
                own = order[bounds[p]:bounds[p + 1]]
                texts = zstandard.compress(b"".join([raw[i] for i in own.tolist()]), 1)
                yield p, TO_BUCKET, pack(key[own], size[own], doc[own], check[own], start[own], np.frombuffer(texts, "u1"))

    def cut(batches):
        known, wanted, raw, total = [], [], [], 0
        for held, text, first, last in laid_out(row for row in texts_with(batches, open_stretches) if row[2] is not None):
            doc, check = np.array([row[0] for row in held], "i8"), np.array([checksum(row[1]) for row in held], "u4")
            mark, start, size, anchor, is_open = join_arrays([row[2] for row in held], "u4", "i8", "i8", "u4", "?")
            owner = np.repeat(np.arange(len(held)), [len(row[2][0]) for row in held])
            start += first[owner]
            own = np.flatnonzero(start + size <= last[owner])  # rows that share an id may have other texts
            own = own[stretch_hashes(text, start[own], start[own] + size[own], 2 * length - GRAM) >> np.uint64(32) == mark[own]]
            settled, asked = own[~is_open[own]], own[is_open[own]]
            low, high = covered(start[settled], start[settled] + size[settled])
            whose = np.searchsorted(first, low, "right") - 1
            known.append((doc[whose], check[whose], low - first[whose], high - first[whose]))
            whose, low = owner[asked], start[asked]
            wanted.append((anchor[asked], size[asked], doc[whose], check[whose], low - first[whose]))
            raw += [text[a:b] for a, b in zip(low.tolist(), (low + size[asked]).tolist())]
            total += int(size[asked].sum())
            if total > 16 * MAX_ENTRIES:
                yield from flush(known, wanted, raw)
                known, wanted, raw, total = [], [], [], 0
        yield from flush(known, wanted, raw)

    def sort(batches):
        loads = []
        for part, kind, load in messages(batches):
            if kind == TO_HOME:
                yield part, kind, load
            else:
                *numbers, packed = read(load)
                loads.append([*numbers, np.frombuffer(zstandard.decompress(packed.tobytes()), "u1")])
        key, size, doc, check, start, text = join_arrays(loads, "u4", "u4", "i8", "u4", "u4", "u1")
        del loads
        offset = np.cumsum(size, dtype="i8") - size
        order = np.argsort(key, kind="stable")
        ends = np.flatnonzero(np.append(key[order][1:] != key[order][:-1], True)) + 1 if len(order) else []
        total, lo = np.cumsum(size[order], dtype="i8"), 0
        while lo < len(order):  # whole anchors, about MAX_SUFFIXES at a time
            before = total[lo - 1] if lo else 0
            hi = int(ends[min(len(ends) - 1, np.searchsorted(ends, np.searchsorted(total, before + MAX_SUFFIXES) + 1))])
            own, lo = order[lo:hi], hi
            runs = _covered_by_smaller(text, offset[own], size[own].astype("i8"), doc[own], length)
            if len(runs[0]):
                who, first, last = own[runs[0]], runs[1], runs[2]
                yield from deal(home(doc[who], n), TO_HOME, doc[who], check[who], (start[who] + first).astype("u4"), (start[who] + last).astype("u4"))

    return tell(send(meet(docs, differing_stretches(docs, length, n), n), cut, n), sort)


def _covered_by_smaller(text: np.ndarray, offset: np.ndarray, size: np.ndarray, doc: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(snippet, first, end) of the stretches of snippets whose strings also start in a snippet of a smaller document."""
    owner = np.repeat(np.arange(len(size)), size)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    place, bucket = shared_prefixes(text[offset[owner] + inner], size[owner] - inner, length)
    if not len(place):
        return place, place, place
    order = np.lexsort((doc[owner[place]], bucket))
    first = np.flatnonzero(np.append(True, bucket[order][1:] != bucket[order][:-1]))
    least = np.repeat(doc[owner[place[order[first]]]], np.diff(np.append(first, len(order))))
    removed = np.sort(place[order][doc[owner[place[order]]] > least])
    if not len(removed):
        return removed, removed, removed
    new = np.append(True, (np.diff(removed) > 1) | (np.diff(owner[removed]) > 0))
    starts = removed[new]
    ends = removed[np.append(new[1:], True)]
    return owner[starts], inner[starts], inner[ends] + length


def remove_repeated_bytes(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """One row per input row: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Texts are UTF-8.  Every byte is removed that lies in a string of ``length`` bytes which also
    starts in a document with a smaller id.  ``n_spans`` counts the maximal removed runs, ``kept``
    holds the remaining bytes.  The input decides, not what is left of it.

    NULL and empty texts have no bytes.  Rows without an id are returned whole and match nothing.
    Rows that share an id are one document, so they don't remove each other's text.  An empty table
    gives an empty result, and other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))

    def finish(text, starts, ends):
        kept, at = [], 0
        for start, end in zip(starts.tolist(), ends.tolist()):
            kept.append(text[at:start])
            at = end
        return len(text), int((ends - starts).sum()), len(starts), b"".join([*kept, text[at:]])

    return apply_runs(texts, repeated_runs(texts, length), finish, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", n_parts(docs))


def run_remove_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses to earlier ones, and a digest of what it keeps."""
    return remove_repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
