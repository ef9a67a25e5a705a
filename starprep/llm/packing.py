"""Best-fit packing of tokenised documents into training sequences of fixed length.

Documents are cut only where they are longer than a sequence.  The pieces are dealt into
groups, and each group is packed by itself: best fit first, then a local search that
exchanges pieces between underfull sequences.  Every exchange makes the fuller of two
sequences fuller, so the sum of squared fills grows until the emptiest sequences dissolve.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.llm.batches import map_batches
from starprep.session import cut_lineage


class WordTokens:
    """Token ids of UTF-8 texts, remembered by chunk between white space.

    Only for tokenizers that lower-case texts, drop white space and never join tokens across it: there the
    ids of a text are those of its chunks in a row.  The memory is emptied at ``max_chunks`` chunks.
    """

    _open: dict[str, "WordTokens"] = {}

    def __init__(self, path: str, max_chunks: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.known, self.max_chunks = Tokenizer.from_file(path), {}, max_chunks
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    @classmethod
    def of(cls, path: str) -> "WordTokens":
        """The tokenizer of a file, opened once for each Python worker."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def ids(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers; words new to all texts are encoded together."""
        # Special tokens are spelt in one case only, so texts that may hold one stay as they are.
        split = [(text if b"<|" in text else text.lower()).split() for text in texts]
        if len(self.known) > self.max_chunks:
            self.known.clear()
        parts = {chunk: self._parts(chunk) for chunk in set().union(*split).difference(self.known)}
        unseen = list({part for pair in parts.values() for part in pair}.difference(self.known))
        self.known.update(zip(unseen, self._encode([part.decode() for part in unseen])))
        for chunk, (word, marks) in parts.items():
            if marks:
                self.known[chunk] = self.known[word] + self.known[marks]
        for chunks in split:
            yield b"".join(map(self.known.__getitem__, chunks))

    @staticmethod
    def _parts(chunk: bytes) -> tuple[bytes, bytes]:
        """A word and the marks behind it, which are tokens of their own; so each word is encoded once.

        Only marks behind an ASCII letter or digit are split off: other letters can end in a combining mark once
        they are lower-cased, and that joins the marks behind it.
        """
        word = chunk.rstrip(b".,!")
        return (word, chunk[len(word):]) if word[-1:].isalnum() else (chunk, b"")

    def _encode(self, words: list[str], together: int = 500) -> list[bytes]:
        """Ids of each word.  Words of letters only are encoded many in one text, which is cut where words end."""
        encode = lambda texts: [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        found = [b""] * len(words)
        letters = [i for i, word in enumerate(words) if word.isalpha()]
        rest = [i for i, word in enumerate(words) if not word.isalpha()]
        groups = [letters[i:i + together] for i in range(0, len(letters), together)]
        for group, ids in zip(groups, encode([" ".join([words[i] for i in group]) for group in groups])):
            ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
            if len(ends) != len(group):  # a letter became a letter and a mark, which is a word of its own
                rest += group
                continue
            raw, start = ids.tobytes(), 0
            for i, end in zip(group, ends.tolist()):
                found[i], start = raw[start:end], end
        for i, ids in zip(rest, encode([words[i] for i in rest])):
            found[i] = ids.tobytes()
        return found


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Pieces, longest first, each into the sequence with the least room that still holds it."""
    room: dict[int, list[int]] = {}  # free places -> sequences
    free_sizes = 0  # bit n is set if a sequence has n free places
    bins: list[list[int]] = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = free_sizes >> lengths[i]
        if fitting:
            free = lengths[i] + (fitting & -fitting).bit_length() - 1
            b = room[free].pop()
            if not room[free]:
                free_sizes ^= 1 << free
        else:
            free, b = size, len(bins)
            bins.append([])
        bins[b].append(i)
        if left := free - lengths[i]:
            room.setdefault(left, []).append(b)
            free_sizes |= 1 << left
    return bins


def exchange(lengths: list[int], bins: list[list[int]], size: int) -> list[list[int]]:
    """Move pieces out of the emptiest sequences, alone or for one piece of a fuller one, until none can dissolve.

    One or two pieces go to a fuller sequence; at most one shorter piece comes back.
    """
    length, least = np.array(lengths), -(-sum(lengths) // size)
    bins = [list(b) for b in bins]
    home = np.empty(len(lengths), np.int64)
    for b, pieces in enumerate(bins):
        home[pieces] = b
    free = np.array([size - int(length[b].sum()) for b in bins])
    n_used = len(bins)
    for b in np.argsort(-free, kind="stable"):
        if n_used <= least:
            break
        before = (bins[b][:], free.copy(), home.copy(), {})
        while bins[b]:
            fuller = (free > 0) & (free <= free[b])
            fuller[b] = False
            if not fuller.any():
                break
            best = None
            for out in [(i,) for i in bins[b]] + list(combinations(bins[b], 2)):
                gone = int(length[list(out)].sum())
                a = int(np.where(fuller & (free >= gone), -free, -size - 1).argmax())
                if fuller[a] and free[a] >= gone and (best is None or gone > best[0]):
                    best = (gone, a, out, None)
                gain = gone - length
                gain[(gain <= 0) | (gain > free[home]) | ~fuller[home]] = 0
                y = int(gain.argmax())
                if gain[y] > 0 and (best is None or gain[y] > best[0]):
                    best = (int(gain[y]), int(home[y]), out, y)
            if best is None:
                break
            gained, a, out, back = best
            before[3].setdefault(a, bins[a][:])
            bins[a] = [i for i in bins[a] if i != back] + list(out)
            bins[b] = [i for i in bins[b] if i not in out] + ([back] if back is not None else [])
            home[list(out)] = a
            if back is not None:
                home[back] = b
            free[a] -= gained
            free[b] += gained
        if not bins[b]:
            n_used -= 1
            free[b] = 0
    return [b for b in bins if b]


def pack(lengths: list[int], size: int) -> list[list[int]]:
    """Indices of ``lengths`` for each sequence of at most ``size``."""
    return exchange(lengths, best_fit(lengths, size), size)


def token_pieces(docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text", size: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of every document's ids, ``end_id`` last: ``doc_id, piece, start, length, ids_crc32``."""
    end, width = np.array([end_id], "<u4").tobytes(), 4 * size

    def cut(batch):
        tokens = WordTokens.of(tokenizer)
        for first in range(0, len(batch["text"]), 1000):
            texts = [text or b"" for text in batch["text"][first:first + 1000]]
            for doc_id, ids in zip(batch["doc_id"][first:first + 1000], tokens.ids(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    yield doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)

    return map_batches(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")), cut,
                       f"doc_id {dict(docs.dtypes)[id_col]}, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text", size: int = 2048, end_id: int = 0, group_size: int = 5000) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Each document's ids, closed by ``end_id``, are cut into pieces of ``size`` (the last may be
    shorter).  Pieces of one ``sequence_id`` follow each other from ``offset`` 0 without gaps.
    About ``group_size`` pieces are packed together, which bounds the memory of a task and
    leaves at most a few underfull sequences for each group.

    NULL and empty texts are one piece of one id.  Repeated rows are packed like any others, an
    empty table gives an empty result, and other columns of ``docs`` are ignored.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer, id_col=id_col, text_col=text_col, size=size, end_id=end_id)
                         .withColumn("row", F.monotonically_increasing_id()))
    n_groups = max(1, -(-pieces.where(F.col("length") < size).count() // group_size))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(n_groups)))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].tolist()
        sequence, offset = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64)
        for number, members in enumerate(pack(lengths, size)):
            at = 0
            for i in members:
                sequence[i], offset[i] = number, at
                at += lengths[i]
        first = int(group["group"].iloc[0]) << 32
        return group.assign(sequence_id=first + sequence, offset=offset)[columns]

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    schema = f"doc_id {dict(docs.dtypes)[id_col]}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    full = dealt.where(F.col("length") == size).select(
        *columns[:5], (F.lit(-1).cast("long") - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return dealt.where(F.col("length") < size).groupBy("group").applyInPandas(place, schema).unionByName(full)


def word_tokenizer(folder: str | None = None) -> str:
    """Path of the word-level BPE vocabulary in ``folder``, or else in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), word_tokenizer())
