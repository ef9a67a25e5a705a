"""Repeated strings and word windows against brute force over all documents."""

import numpy as np
import pytest

from starprep.llm.byte_repeats import differing_stretches, remove_repeated_bytes, shared_prefixes, stretches
from starprep.llm.exchange import read
from starprep.llm.word_repeats import levels, remove_repeated_words
from tests.llm.rows import made_up_texts, table, words_of


def _cover(units, length, starts_in, doc_id):
    marked = [False] * len(units)
    for i in range(len(units) - length + 1):
        if starts_in[tuple(units[i:i + length])] < doc_id:
            marked[i:i + length] = [True] * length
    return marked


def _expected(rows, units_of, length):
    starts_in = {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        units = units_of(text)
        for i in range(len(units) - length + 1):
            starts_in.setdefault(tuple(units[i:i + length]), doc_id)
    return {d: (units_of(t), _cover(units_of(t), length, starts_in, d)) for d, t in rows}


@pytest.mark.parametrize("seed", [1, 2])
def test_bytes_match_brute_force(spark, seed):
    rows = made_up_texts(seed)
    want = _expected(rows, lambda t: (t or "").encode(), 50)
    for row in remove_repeated_bytes(table(spark, rows)).collect():
        units, marked = want[row.doc_id]
        runs = sum(m and not (i and marked[i - 1]) for i, m in enumerate(marked))
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(units), sum(marked), runs)
        assert bytes(row.kept) == bytes(u for u, m in zip(units, marked) if not m)


@pytest.mark.parametrize("seed, length", [(1, 13), (2, 4), (3, 31), (1, 2000)])
def test_word_windows_match_brute_force(spark, seed, length):
    rows = made_up_texts(seed)
    want = _expected(rows, words_of, length)
    for row in remove_repeated_words(table(spark, rows), length=length).collect():
        units, marked = want[row.doc_id]
        assert (row.n_words, row.n_removed) == (len(units), sum(marked))
        assert bytes(row.kept).decode() == " ".join(u for u, m in zip(units, marked) if not m)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_rows_without_id_repeated_rows_and_no_rows(spark, remove):
    text = " ".join(f"word{i}" for i in range(40))
    found = remove(table(spark, [(None, text), (3, text), (3, text), (5, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed > 0) for r in found) == [(0, False), (3, False), (3, False), (5, True)]
    assert remove(table(spark, [])).collect() == []


@pytest.mark.parametrize("order", [(9, 7, 3), (3, 9, 7), (7, 3, 9)])
def test_copies_that_repeat_a_passage_lose_all_of_it(spark, order):
    passage = " ".join(f"stone{i}" for i in range(12))
    text = f"{passage} first {passage} second {passage}"
    rows = [(i, text) for i in order] + [(5, "nothing in common")]
    found = {r.doc_id: r.n_removed for r in remove_repeated_bytes(table(spark, rows).coalesce(1)).collect()}
    assert found == {3: 0, 5: 0, 7: len(text), 9: len(text)}


def test_only_differing_stretches_are_sorted(spark):
    text = " ".join(f"pebble{i}" for i in range(200))
    edited = text.replace("pebble100 ", "boulder ")
    docs = table(spark, [(i, text) for i in range(2, 9)] + [(9, edited)], parts=8).select("doc_id", "text")
    opened = {}
    for row in differing_stretches(docs, 50, 4).collect():
        doc, _, start, size, _, is_open = read(row.load)
        for d, a, b in zip(doc[is_open].tolist(), start[is_open].tolist(), (start + size)[is_open].tolist()):
            opened.setdefault(d, []).append((a, b))
    edit = text.index("pebble100 ")
    assert set(opened) == {2, 9}  # of equal copies, only the first is looked at
    assert all(a < edit + 100 and b > edit - 100 for places in opened.values() for a, b in places)


def test_stretches_hold_every_string_once_and_stay_few_in_monotonous_text():
    texts = [b"=" * 5000, b"too short", b"ab" * 900 + bytes(range(65, 90)) * 3, b"=" * 50]
    first = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    last = first + [len(t) for t in texts]
    _, start, end = stretches(b"\0".join(texts), first, last, 50)
    strings = [i for a, b in zip(start.tolist(), end.tolist()) for i in range(a, b - 49)]
    assert strings == [i for a, b in zip(first.tolist(), last.tolist()) for i in range(a, b - 49)]
    assert (end - start).max() <= 80 and (end - start).sum() < 3 * len(b"".join(texts))
    assert [len(x) for x in stretches(b"short", np.array([0]), np.array([5]), 50)] == [0, 0, 0]


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark):
    text, other = (" ".join(f"{word}{i}" for i in range(40)) for word in ("slate", "chalk"))
    found = remove_repeated_bytes(table(spark, [(3, text), (7, text), (7, other), (7, "short")])).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed) for r in found) == sorted(
        [(3, len(text), 0), (7, len(text), len(text)), (7, len(other), 0), (7, 5, 0)])


def test_refined_buckets_equal_sorted_suffixes():
    rng = np.random.default_rng(4)
    text = rng.integers(97, 99, 600).astype("u1")
    text[300:400] = text[20:120]
    room = np.arange(len(text), 0, -1)
    for depth in (8, 13, 50):
        place, bucket = shared_prefixes(text, room, depth)
        groups = {}
        for i in range(len(text) - depth + 1):
            groups.setdefault(text[i:i + depth].tobytes(), []).append(i)
        got = {}
        for p, b in zip(place.tolist(), bucket.tolist()):
            got.setdefault(b, []).append(p)
        assert sorted(got.values()) == sorted(g for g in groups.values() if len(g) > 1)


def test_levels_double_up_to_the_wanted_length():
    assert (levels(13), levels(4), levels(50)) == ([7, 13], [2, 4], [7, 13, 25, 50])
    assert all(b <= 2 * a for n in range(2, 300) for a, b in zip(levels(n), levels(n)[1:]))
