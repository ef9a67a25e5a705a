"""Groups of similar documents against brute force over all pairs, and connected components."""

import pytest

from starprep.llm import shingle_join
from starprep.llm.components import components
from starprep.llm.shingle_join import keep_one_of_each_group, similar_groups
from tests.llm.rows import made_up_texts, table, words_of


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def _expected(rows, n, percent):
    sets = {}
    for doc_id, text in rows:
        words = words_of(_lower(text))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and group[b] < group[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
    return {d: (len(sets[d]), group[d]) for d in sets}


@pytest.mark.parametrize("seed, n, percent", [(1, 4, 85), (3, 5, 80)])
def test_groups_match_brute_force(spark, seed, n, percent):
    rows = made_up_texts(seed)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(table(spark, rows), n=n, percent=percent).collect()}
    assert got == _expected(rows, n, percent)


@pytest.mark.parametrize("crowd", [3, 1000])
def test_many_near_copies_with_few_links_between_them(spark, monkeypatch, crowd):
    monkeypatch.setattr(shingle_join, "CROWD", crowd)
    base = [f"w{i}" for i in range(60)]
    rows = [(0, " ".join(base))]
    for i in range(1, 40):  # one changed word links a copy to the first text only, two changed words link it to none
        words = list(base)
        for place in ((i,) if i % 2 else (i, (i + 25) % 60)):
            words[place] = f"new{i}"
        rows.append((i, " ".join(words)))
    got = {r.doc_id: r.component_id for r in similar_groups(table(spark, rows), n=4, percent=85).collect()}
    assert got == {d: g for d, (_, g) in _expected(rows, 4, 85).items()}


def test_repeated_rows_rows_without_id_and_no_rows(spark):
    text = "a b c d e f g h"
    found = similar_groups(table(spark, [(4, text), (4, text), (None, text), (9, text)])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (4, 4), (4, 4), (9, 4)]
    assert similar_groups(table(spark, [])).collect() == []


def test_one_document_of_each_group_stays_with_all_columns(spark):
    docs = table(spark, [(1, "a b c d e f"), (2, "A b c d e f"), (3, "other words stand here now"), (4, None)])
    docs = docs.withColumnRenamed("part", "copy_id").withColumnRenamed("load", "doc")
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(99, i) for i in range(100, 130)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()}
    assert got == {i: 10 for i in range(11, 41)} | {i: 99 for i in range(100, 130)}
