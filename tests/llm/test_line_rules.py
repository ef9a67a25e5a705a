"""Word and line figures against plain Python, and the fate of boilerplate lines."""

from collections import Counter

from starprep.llm.line_rules import keep_good_documents, line_rules
from tests.llm.rows import made_up_texts, table, words_of


def _figures(text):
    words, text = words_of(text), text or ""
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if words_of(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated), failed


def test_figures_match_plain_python(spark):
    rows = made_up_texts(8) + [(900, "a b a b a b a b\na b\na b\n #*$ 1 | <b>&"), (901, "one two three " * 30), (902, "one two three\n" * 3)]
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in line_rules(table(spark, rows)).collect()}
    assert got == {d: _figures(t) for d, t in rows}


def _body(i, k=60):
    return " ".join(f"d{i}w{j}" for j in range(k))


def test_lines_of_many_documents_go_and_depleted_documents_with_them(spark):
    banner = " ".join(f"banner{i}" for i in range(60))
    rows = [(i, f"{_body(i)}\n{_body(1000 + i)}\n {banner.upper()} ") for i in range(16)] + [(50, f"{banner}\nown words"), (51, _body(51))]
    found = {r.doc_id: r.kept for r in line_rules(table(spark, rows), min_documents=5).collect()}
    assert found == {**{i: True for i in range(16)}, 50: False, 51: True}
    kept = keep_good_documents(table(spark, rows), min_documents=5)
    assert kept.columns == table(spark, rows).columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts[3] == f"{_body(3)}\n{_body(1003)}" and texts[51] == _body(51) and 50 not in texts


def test_copies_of_one_document_are_not_boilerplate(spark):
    found = line_rules(table(spark, [(i, f"{_body(1)}\n{_body(2)}") for i in range(20)] + [(3, None), (None, _body(1))]), min_documents=5).collect()
    assert [r.kept for r in found if r.n_words] == [True] * 21
    assert line_rules(table(spark, [])).collect() == []


def _kept(spark, rows):
    return {r.doc_id: (r.kept, len(r.frequent_lines)) for r in line_rules(table(spark, rows)).collect()}


def test_a_line_is_judged_by_its_share_of_the_documents_at_every_size(spark):
    for n in (60, 3000):
        rows = [(i, _body(i) + ("\nfound on a fifth of all pages" if i % 5 == 0 else "") + ("\nan ordinary line of some texts" if i % 25 == 1 else "")) for i in range(n)]
        assert _kept(spark, rows) == {i: (True, int(i % 5 == 0)) for i in range(n)}


def test_pages_that_are_mostly_one_banner_count_one_by_one(spark):
    banner = " ".join(f"banner{i}" for i in range(95))
    rows = [(i, f"{banner}\nown{i} words{i} of{i} page{i} {i}") for i in range(60)] + [(i, _body(i)) for i in range(100, 700)]
    assert _kept(spark, rows) == {i: (False, 1) if i < 100 else (True, 0) for i, _ in rows}


def test_an_own_line_that_resembles_a_banner_line_tells_pages_apart(spark):
    banner = "\n".join([" ".join(f"b{k}w{j}" for j in range(20)) for k in range(4)] + ["read more about our many offers"])
    rows = [(i, f"{banner}\nread more about topic {i}") for i in range(200)] + [(i, _body(i)) for i in range(200, 300)]
    assert _kept(spark, rows) == {i: (False, 5) if i < 200 else (True, 0) for i, _ in rows}


def test_edited_copies_of_one_document_are_not_boilerplate(spark):
    def edited(i):  # one word in each of two lines differs from copy to copy
        lines = [[f"l{k}w{j}" for j in range(9)] for k in range(10)]
        lines[i % 10][i % 9] = lines[(i + 3) % 10][i % 7] = f"edit{i}"
        return "\n".join(map(" ".join, lines))

    rows = [(i, edited(i)) for i in range(200)] + [(i, _body(i)) for i in range(200, 600)]
    assert _kept(spark, rows) == {i: (True, 0) for i, _ in rows}
