"""Periodic runs against brute force over all periods."""

import hashlib
import random

import numpy as np

from starprep.llm.word_runs import CommonPrefixes, digest_runs, find_runs
from tests.llm.rows import made_up_texts, table, words_of


def _runs(words, min_length=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start + period >= max(min_length, 2 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def _collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _repetitive(seed):
    """Made-up texts of few different words, some of them going round in circles."""
    rng, rows = random.Random(seed), []
    for i in range(80):
        words = [rng.choice("abcdefgh"[:rng.choice((1, 2, 3, 8))]) for _ in range(rng.choice((0, 3, 12, 40, 150)))]
        if i % 2 and words:
            start, period = rng.randrange(len(words)), rng.randint(1, 9)
            words = [w if j < start else words[min(start + (j - start) % period, len(words) - 1)] for j, w in enumerate(words)]
        rows.append((i, " ".join(words)))
    return rows


def test_runs_match_brute_force(spark):
    rows = made_up_texts(3) + [(1000 + i, text) for i, text in _repetitive(1)]
    found = {r.doc_id: r for r in find_runs(table(spark, rows)).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        want = _runs(words_of(text))
        assert [tuple(r) for r in found[doc_id].runs] == want, text
        assert found[doc_id].collapsed == _collapsed(words_of(text), want)


def test_common_prefixes_match_a_plain_count():
    rng = np.random.default_rng(2)
    words = np.append(np.tile(rng.integers(1, 4, 40), 12), -1)
    words[200] = 9
    a, b = rng.integers(0, len(words), (2, 3000))
    a, b = a[a != b], b[a != b]
    plain = [next(k for k in range(len(words)) if words[x + k:x + k + 1].tolist() != words[y + k:y + k + 1].tolist()) for x, y in zip(a, b)]
    assert CommonPrefixes(words)(a, b).tolist() == plain


def test_digests_name_the_first_of_the_longest_runs(spark):
    text = "x " * 12 + "and then " + "y " * 12
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    rows = {r.doc_id: tuple(r)[1:] for r in digest_runs(table(spark, [(1, text), (2, None), (3, "no run")])).collect()}
    assert rows[1] == (2, 0, 12, 1, 12000, digest("0,12,1\n14,12,1\n"), digest("x and then y"))
    assert rows[2] == (0, None, None, None, None, digest(""), digest(""))
    assert rows[3][-1] == digest("no run")


def test_long_texts_repeated_rows_and_no_rows(spark):
    unit = [f"w{i}" for i in range(5000)]
    rows = [(1, " ".join(unit * 60)), (2, "again " * 50_000), (2, "again " * 50_000), (None, None)]
    found = sorted((r.doc_id or 0, [tuple(x) for x in r.runs]) for r in find_runs(table(spark, rows)).collect())
    assert found == [(0, []), (1, [(0, 300_000, 5000)]), (2, [(0, 50_000, 1)]), (2, [(0, 50_000, 1)])]
    assert find_runs(table(spark, [])).collect() == []
