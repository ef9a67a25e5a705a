"""Small made-up documents for the text operators: copies, edited copies, shared passages and odd rows."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id BIGINT, text STRING, source STRING, part INT, load STRING, words INT, spans STRING, n_words STRING"


def made_up_texts(seed: int = 5, n: int = 60) -> list[tuple[int, str | None]]:
    """(id, text) rows: random texts, every third one a copy of an earlier one with some words changed."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéßñ") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    text = lambda k: "".join(rng.choice(vocabulary) + rng.choice(("  ", " ", " ", " ", ". ", "\n", "\t")) for _ in range(k))
    passage, rows = text(40), []
    for i in range(n):
        if i % 3 == 2:
            words = re.split(r"( )", rows[rng.randrange(len(rows))][1] or "")
            for _ in range(rng.choice((0, 0, 1, 3))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((i, " ".join(words) if i % 2 else "".join(words)))
        else:
            rows.append((i, text(rng.choice((3, 30, 120, 200))) + (passage + text(9) if i % 5 == 0 else "")))
    odd = [None, "", " \n\t ", "one", "A b C", "a B c", "x" * 300, "y " * 500, "<|endoftext|> ▁ 日本 😀"]
    rows += [(n + i, t) for i, t in enumerate(odd)]
    rng.shuffle(rows)
    return rows


def table(spark, rows, parts: int = 3):
    """A documents table with columns whose names the operators use for themselves."""
    full = [(i, t, "host", 1, "x", 2, "y", "z") for i, t in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(parts)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
