"""Block parsing, held-out accuracy of the labeller, and whole pages."""

import random

import pytest

from starprep.llm.block_labels import compose, describe, extract_main_text, train_labeller
from starprep.llm.page_blocks import blocks
from tests.llm.rows import made_up_texts

TEXTS = [" ".join(t.split()) for _, t in made_up_texts(4) if t and len(t) > 40]


@pytest.fixture(scope="module")
def model():
    return train_labeller(TEXTS)


def test_blocks_decode_references_and_survive_bad_markup():
    page = "<title>T</title><script>var x='<p>no</p>'</script><div class='Side-Bar'>a &amp; b<br>c<p>d &eacute;<b>e <p>f</div>g<!-- h --> < i<a title='>'>j"
    assert [text for _, text in blocks(page)] == ["T", "a & b c", "d ée", "f", "g < ij"]
    assert blocks(page)[1][0] == ("div", ".side", ".bar")
    assert blocks(None) == blocks("") == blocks("<p> </p>") == []


def test_held_out_layouts_are_labelled(model):
    rng, right, total = random.Random(77), 0, 0
    for _ in range(150):
        if page := compose(TEXTS, rng):
            scores = model.scores([describe([b[:2] for b in page])])[0]
            right += sum((s >= 0.5) == bool(b[2]) for s, b in zip(scores, page))
            total += len(page)
    assert right / total > 0.98


def test_article_alone_is_extracted(spark, model):
    body = [TEXTS[0], TEXTS[1] + " &", TEXTS[2]]
    page = (f"<html><head><title>{TEXTS[3]}</title></head><body><nav><ul><li><a href='/'>{TEXTS[4]}</a></li><li><a href='/b'>b</a></li></ul></nav><div class='ad'>{TEXTS[5]}</div>"
            f"<article><h1>{body[0]}</h1><p>{body[1].replace('&', '&amp;')}</p><p>{body[2]}</p></article><div class='comments'><p>{TEXTS[6]}</p></div><footer>{TEXTS[7]}</footer></body></html>")
    rows = [(1, "u", page), (1, "u", page), (2, None, None), (3, "v", ""), (None, "w", "<nav><a href='/'>a</a></nav>")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id BIGINT, url STRING, html STRING, text STRING")
    got = sorted(((r.page_id or 0, r.text) for r in extract_main_text(pages, model=model).collect()))
    assert got == [(0, ""), (1, "\n\n".join(body)), (1, "\n\n".join(body)), (2, ""), (3, "")]
    assert extract_main_text(pages.limit(0)).collect() == []
