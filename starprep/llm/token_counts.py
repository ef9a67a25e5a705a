"""Token counts of a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character.  The
best segmentation is then a dynamic programme that carries two numbers per character: the
best score so far and how many pieces reach it.

Ties follow the rule of the tokenizer library: of equal scores, the one whose last piece
is longest.  A character that is no piece itself costs ten points more than the worst piece
and counts one token for each of its UTF-8 bytes.
"""

from __future__ import annotations

import math
import os
import re

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.llm.batches import map_batches

#: Stands for a space inside pieces.
SPACE = "▁"
#: A word with all spaces before it.
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
UNKNOWN_PENALTY = 10.0
#: Added to the ranks of pieces without probabilities, as the commonest pieces differ less than their ranks.
RANK_SHIFT = 10


def rank_scores(ranked: list[str]) -> dict[str, float]:
    """Log probabilities of pieces that are only ranked: the share of the piece in place ``r`` falls as ``1 / (r + RANK_SHIFT)``.

    Word frequencies follow such a law in any large text, so nothing has to be fitted.
    """
    weights = [1 / (rank + RANK_SHIFT) for rank in range(1, len(ranked) + 1)]
    total = math.log(sum(weights))
    return {piece: math.log(weight) - total for piece, weight in zip(ranked, weights)}


def read_pieces(path: str) -> dict[str, float]:
    """Piece -> log probability of a sentencepiece vocabulary file, without control, unknown and byte pieces.

    A byte-pair vocabulary holds merge ranks, which are whole numbers, in place of log probabilities: see :func:`rank_scores`.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    if all(score.is_integer() for score in pieces.values()):
        return rank_scores(sorted(pieces, key=pieces.get, reverse=True))
    return pieces


class PieceCounter:
    """Counts the pieces of texts; counts are remembered by word with the spaces before it, as no piece goes on from a word into a space."""

    _open: dict[str, "PieceCounter"] = {}

    def __init__(self, pieces: dict[str, float], max_words: int = 1_000_000):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = frozenset(p for p in pieces if len(p) == 1)
        self.unknown = min([0.0, *pieces.values()]) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}
        self.max_words = max_words

    @classmethod
    def of(cls, path: str) -> "PieceCounter":
        """The counter of a vocabulary file, built once for each Python worker."""
        if path not in cls._open:
            cls._open[path] = cls(read_pieces(path))
        return cls._open[path]

    def _word(self, word: str) -> int:
        """Pieces of the best segmentation of one word with its leading spaces."""
        score, count = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        odd = [] if self.single.issuperset(word) else [i for i, c in enumerate(word) if c not in self.single]

        def pass_unknown(until: int) -> None:
            """Step over characters that are no piece and end before or at ``until``: all pieces that end there are seen."""
            while odd and odd[0] < until:
                at = odd.pop(0)
                if (candidate := score[at] + self.unknown) > score[at + 1]:
                    score[at + 1], count[at + 1] = candidate, count[at] + len(word[at].encode("utf-8", "surrogatepass"))

        for last, (length, gain) in self.automaton.iter(word):  # by end, the longest first
            if odd:
                pass_unknown(last)
            start = last + 1 - length
            if (candidate := score[start] + gain) > score[last + 1]:
                score[last + 1], count[last + 1] = candidate, count[start] + 1
        pass_unknown(len(word))
        return count[-1]

    def count(self, text: str) -> int:
        """Tokens of a text; none for the empty text."""
        if not text:
            return 0
        text = text.replace(" ", SPACE)
        words = WORD.findall(text if text[0] == SPACE else SPACE + text)
        if len(self.known) > self.max_words:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = self._word(word)
        return sum(map(self.known.__getitem__, words))


def count_tokens(docs: DataFrame, vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens`` for every input row, by the pieces and scores of the vocabulary file.

    NULL and empty texts have no tokens.  Repeated rows give repeated results, an empty table an
    empty one, and other columns of ``docs`` are ignored.
    """
    def count(batch):
        counter = PieceCounter.of(vocabulary)
        return [(doc_id, counter.count(text or "")) for doc_id, text in zip(batch["doc_id"], batch["text"])]

    return map_batches(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), count,
                       f"doc_id {dict(docs.dtypes)[id_col]}, n_tokens bigint")


def run_count_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unigram token counts of all documents, with the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
