"""Token counts and packed sequences against the tokenizer library itself."""

import os
import zlib

import numpy as np
import pytest

from starprep.llm.packing import best_fit, pack, pack_documents, word_tokenizer
from starprep.llm.token_counts import SPACE, PieceCounter, count_tokens, read_pieces
from tests.llm.rows import made_up_texts, table


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _library(pieces):
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0)] + [(f"<0x{i:02X}>", 0.0) for i in range(256)] + list(pieces.items()), unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement=SPACE, prepend_scheme="always", split=False)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_counts_equal_the_library(spark, vocabulary):
    rows = made_up_texts(2) + [(500, " a  b "), (501, "a\n\n日本😀"), (502, " "), (503, "def f():\n    if x:\n        return  1"), (504, "a" + " " * 40 + "b  ")]
    expected = _library(read_pieces(vocabulary))
    assert {r.doc_id: r.n_tokens for r in count_tokens(table(spark, rows), vocabulary).collect()} == {d: expected(t) for d, t in rows}
    assert count_tokens(table(spark, []), vocabulary).collect() == []


def test_totals_are_near_those_of_the_vocabularys_own_encoder(spark, vocabulary, small_dir):
    import sentencepiece

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    total = count_tokens(docs, vocabulary).agg({"n_tokens": "sum"}).first()[0]
    own = sum(map(len, sentencepiece.SentencePieceProcessor(model_file=vocabulary).encode([r.text or "" for r in docs.select("text").collect()])))
    assert abs(total - own) <= 0.02 * own  # the encoder merges pairs by rank and doesn't look for the best pieces


def test_ties_go_to_the_longest_last_piece():
    pieces = {SPACE: -1.0, "a": -1.0, "b": -1.0, "ab": -2.0, "aba": -2.0, "ba": -1.0, SPACE + "a": -2.0}
    expected, counter = _library(pieces), PieceCounter(pieces)
    for text in ("a", "ab", "aba", "abab", "babaab", "aabbab", "axb"):
        assert counter.count(text) == expected(text), text


def test_pieces_rebuild_every_document_and_sequences_have_no_gaps(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(word_tokenizer())
    rows = made_up_texts(6) + [(700, "long text " * 700), (None, "no id"), (701, "Yeni BİLGİ. İyi, KEDİ! Ǆ. ŉ, ẞ. SS. Σ. ΟΔΟΣ. é. e\u0301. DON'T. 3. x!?")]
    found = pack_documents(table(spark, rows), word_tokenizer(), size=256, group_size=20).collect()
    by_doc, by_sequence = {}, {}
    for r in found:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert len(by_doc) == len(rows)
    for doc_id, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        parts = [ids[i:i + 256] for i in range(0, len(ids), 256)]
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in pieces] == [(i, 256 * i, len(p), zlib.crc32(p.tobytes())) for i, p in enumerate(parts)]
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert pack_documents(table(spark, []), word_tokenizer()).collect() == []


def test_exchanges_save_sequences_that_best_fit_leaves():
    lengths = [6, 5, 5, 4, 4, 3, 3]  # 30 in all: best fit takes four sequences of ten, three are enough
    packed = pack(lengths, 10)
    assert sorted(i for b in packed for i in b) == list(range(len(lengths))) and all(sum(lengths[i] for i in b) <= 10 for b in packed)
    rng = np.random.default_rng(3)
    saved = 0
    for _ in range(40):
        lengths = rng.integers(20, 60, 60).tolist()
        packed = pack(lengths, 100)
        assert sorted(i for b in packed for i in b) == list(range(60)) and all(0 < sum(lengths[i] for i in b) <= 100 for b in packed)
        saved += len(best_fit(lengths, 100)) - len(packed)
    assert saved > 0
