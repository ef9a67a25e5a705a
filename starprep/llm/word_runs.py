"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run of period ``p`` that spans at least two periods holds two neighbouring points of the
grid ``0, p, 2p, ...``.  So all runs show at the grids of all periods, which have a harmonic
number of points: about ``n log n`` for ``n`` words.  At each pair of neighbours, the words
that agree forwards and backwards give the run's ends.

How far two places agree is answered from a *difference cover*.  Only suffixes that start at
the places 0, 1, 3 and 9 of every 13 words are sorted.  From any two places, fewer than 13
steps lead to two sorted suffixes at once: those few words are compared one by one, and the
rest is the smallest common prefix between the two in sorted order, which a sparse table holds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Differences of these places give every number modulo ``CYCLE`` once.
COVER, CYCLE = np.array([0, 1, 3, 9]), 13
_SLOT = np.full(CYCLE, -1)
_SLOT[COVER] = np.arange(len(COVER))
#: Steps from two places (modulo ``CYCLE``) to the next two that are both in the cover.
_STEPS = np.array([[next(d for d in range(CYCLE) if _SLOT[(a + d) % CYCLE] >= 0 <= _SLOT[(b + d) % CYCLE]) for b in range(CYCLE)] for a in range(CYCLE)])
#: Words looked at together; longer texts are looked at alone.
MAX_WORDS = 200_000
#: Pairs of grid points compared at a time.
MAX_PAIRS = 2_000_000
#: Words compared one by one before a place counts as suspect.
GLANCE = 8


def agree(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words from the places ``a`` and ``b`` on are equal, looking at no more than ``most``."""
    found, k = np.zeros(len(a), "i8"), 0
    active = np.flatnonzero(most > 0)
    while len(active):
        active = active[words[a[active] + k] == words[b[active] + k]]
        k += 1
        found[active] = k
        active = active[most[active] > k]
    return found


class CommonPrefixes:
    """Longest common prefixes of the suffixes of ``words``, whose last word must be unique."""

    def __init__(self, words: np.ndarray):
        self.words = np.append(words, np.zeros(CYCLE, words.dtype))
        place = (np.arange(0, len(words), CYCLE)[:, None] + COVER).ravel()
        place = place[place < len(words)]
        self.rank, tied = np.zeros(len(place), "i8"), np.arange(len(place))
        for k in range(CYCLE):
            tied = self._refine(tied, self.words[place[tied] + k])
        depth, step, levels = CYCLE, len(COVER), []
        while len(tied):
            levels.append((depth, step, self.rank.astype("i4")))
            tied = self._refine(tied, self.rank[tied + step])
            depth, step = 2 * depth, 2 * step
        order = np.argsort(self.rank)
        x, y, common = order[:-1], order[1:], np.zeros(max(0, len(order) - 1), "i8")
        for depth, step, rank in reversed(levels):
            same = rank[x] == rank[y]
            x, y, common = x + step * same, y + step * same, common + depth * same
        common += agree(self.words, place[x], place[y], np.full(len(x), CYCLE))
        self.least = [common.astype("i4")]
        while len(self.least[-1]) > 1 << len(self.least) - 1:
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _refine(self, tied: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Rank suffixes of equal rank by what follows; return those that still share a rank.

        A rank is the number of suffixes in smaller groups.
        """
        if not len(tied):
            return tied
        order = np.lexsort((following, self.rank[tied]))
        tied, following = tied[order], following[order]
        before = self.rank[tied]
        old = np.append(True, before[1:] != before[:-1])
        new = old | np.append(True, following[1:] != following[:-1])
        at = np.arange(len(tied))
        first = np.maximum.accumulate(np.where(new, at, 0))
        self.rank[tied] = before + first - np.maximum.accumulate(np.where(old, at, 0))
        alone = new & np.append(new[1:], True)
        return tied[~alone]

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from each ``a`` and ``b`` on are equal; ``a`` and ``b`` differ."""
        steps = _STEPS[a % CYCLE, b % CYCLE]
        found = agree(self.words, a, b, steps)
        far = np.flatnonzero(found == steps)
        x, y = (self.rank[p // CYCLE * len(COVER) + _SLOT[p % CYCLE]] for p in (a[far] + steps[far], b[far] + steps[far]))
        low, apart = np.minimum(x, y), np.abs(x - y)
        level = np.frexp(apart)[1] - 1
        for k in np.unique(level).tolist():
            own = level == k
            found[far[own]] += np.minimum(self.least[k][low[own]], self.least[k][low[own] + apart[own] - (1 << k)])
        return found


def _suspects(words: np.ndarray, longest: int, min_length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) of grid points whose surroundings agree with those one period later, as far as a glance tells."""
    def glance(found):
        place, period = np.concatenate([x for x, _ in found]), np.repeat([p for _, p in found], [len(x) for x, _ in found])
        most = np.full(len(place), GLANCE)
        ahead = agree(words, place, place + period, most)
        back = agree(words[::-1], len(words) - place, len(words) - place - period, most)
        keep = (ahead == GLANCE) | (back == GLANCE) | (ahead + back >= np.maximum(period, min_length - period))
        return place[keep], period[keep]

    found, size = [], 0
    for period in range(1, longest // 2 + 1):
        grid = words[::period]
        place = np.flatnonzero(grid[1:] == grid[:-1]) * period
        if len(place):
            found.append((place, period))
            size += len(place)
        if size > MAX_PAIRS:
            yield glance(found)
            found, size = [], 0
    if found:
        yield glance(found)


def _join(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts end to end with a word of its own before, between and behind them, and where each text starts."""
    size = np.array([len(t) for t in texts])
    start = np.cumsum(size + 1) - size
    words = np.empty(int(size.sum()) + len(texts) + 1, "i8")
    for text, at in zip(texts, start.tolist()):
        words[at:at + len(text)] = text
    words[np.append(start - 1, len(words) - 1)] = -1 - np.arange(len(texts) + 1)
    return words, start


def runs_of(texts: list[np.ndarray], min_length: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of all runs of texts given as arrays of word numbers from 1 on, sorted.

    A run has its smallest period at least twice and ``min_length`` words or more, and goes on to either side as far as it can.
    """
    nothing = np.zeros(0, "i8")
    if not texts:
        return nothing, nothing, nothing, nothing
    words, start = _join(texts)
    suspect = np.zeros(len(texts), bool)
    for place, _ in _suspects(words, max(map(len, texts)), min_length):
        suspect[np.searchsorted(start, place, "right") - 1] = True
    chosen = np.flatnonzero(suspect)
    if not len(chosen):
        return nothing, nothing, nothing, nothing
    words, start = _join([texts[i] for i in chosen])
    ahead, back, n = CommonPrefixes(words), CommonPrefixes(words[::-1]), len(words)
    runs = np.zeros((0, 3), "i8")
    for place, period in _suspects(words, max(len(texts[i]) for i in chosen), min_length):
        before = back(n - place, n - place - period)
        length = period + before + ahead(place, place + period)
        found = np.stack([place - before, length, period], 1)[length >= np.maximum(min_length, 2 * period)]
        runs = np.concatenate([runs, found])
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        # Multiples of a run's period find the same stretch again.
        runs = runs[np.append(np.ones(min(1, len(runs)), bool), (runs[1:, :2] != runs[:-1, :2]).any(1))]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(start, runs[:, 0], "right") - 1
    return chosen[text], runs[:, 0] - start[text], runs[:, 1], runs[:, 2]


def _collapse(words: list[bytes], starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray) -> bytes:
    """``words`` without what follows the first period of each run."""
    change = np.zeros(len(words) + 1, "i8")
    np.add.at(change, starts + periods, 1)
    np.add.at(change, starts + lengths, -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()])


def find_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_length: int = 12) -> DataFrame:
    """One row per input row: ``doc_id, runs, collapsed``.

    ``runs`` lists (start, length, period) of every run, by start and period, counted in words, which
    stand between ASCII white space.  A run repeats its first ``period`` words at least once in full,
    has ``min_length`` words or more, and cannot be extended.  ``collapsed`` holds the text's words,
    joined by single spaces, without what follows the first period of any run.

    NULL and empty texts have no words, no runs and an empty ``collapsed``.  Texts are looked at whole,
    however long; one text's words must fit into a task's memory.  Runs that overlap are all listed.
    Repeated rows give repeated results, an empty table an empty one, and other columns of ``docs`` are ignored.
    """
    schema = StructType.fromDDL(f"doc_id {dict(docs.dtypes)[id_col]}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary")
    run_type = to_arrow_type(schema["runs"].dataType)

    def solve(ids: pa.Array, split: list[list[bytes]]) -> pa.RecordBatch:
        numbers = defaultdict(count(1).__next__)
        texts = [np.fromiter(map(numbers.__getitem__, words), "i8", len(words)) for words in split]
        text, start, length, period = runs_of(texts, min_length)
        bounds = np.searchsorted(text, np.arange(len(split) + 1))
        collapsed = [_collapse(words, start[a:b], length[a:b], period[a:b]) if a < b else b" ".join(words)
                     for words, a, b in zip(split, bounds.tolist(), bounds[1:].tolist())]
        runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], fields=list(run_type.value_type))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs).cast(run_type)
        return pa.RecordBatch.from_arrays([ids, lists, pa.array(collapsed, pa.binary())], names=schema.names)

    def run(batches):
        for batch in batches:
            split = [(text or b"").split() for text in batch.column("text").to_pylist()]
            order = sorted(range(len(split)), key=lambda i: len(split[i]))  # texts of like length share their periods
            first, size = 0, 0
            for at, i in enumerate(order):
                size += len(split[i])
                if size > MAX_WORDS or at + 1 == len(order):
                    own, first, size = order[first:at + 1], at + 1, 0
                    yield solve(batch.column("doc_id").take(pa.array(own)), [split[j] for j in own])

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, schema).withColumn("collapsed", F.col("collapsed").cast("string")))


def digest_runs(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one and digests of all runs and of the collapsed text, for every document.

    Of equally long runs, the one with the smallest start counts, then the one with the smallest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return find_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"), "longest.length",
        (-F.col("longest.short")).alias("period"), F.floor(F.lit(-1000) * F.col("longest.length") / F.col("longest.short")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
