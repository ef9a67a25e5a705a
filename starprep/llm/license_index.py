"""License scans: a positional index of licence notices, entered by their rarest words.

The index lists, for every word of the notice templates, the templates and positions it
stands at.  A file is looked up by those words of each template that are rarest in the whole
corpus.  Each occurrence of such a word says where the notice would start in the file, and a
notice is placed only where several different rare words say the same: their postings are
intersected by relative position.  A placed template counts only if its mandatory key phrases
stand there too.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.llm.batches import map_batches, plain_words, word_weights

#: Phrases that name a licence by themselves: phrase and label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notice templates: label, text, and the phrases without which it is another notice.
TEMPLATES = [
    ("mit", "Released under the MIT License", ["mit license"]),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction", ["free of charge", "without restriction"]),
    ("apache", "Licensed under the Apache License, Version 2.0", ["apache license"]),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", ["gnu general public license"]),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", ["gnu general public license", "free software"]),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", ["lesser general public license"]),
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation", ["affero general public license"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ["source and binary forms", "redistribution and use"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ["with or without fee"]),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ["mozilla public license"]),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License", ["eclipse public license"]),
    ("unlicense", "This is free and unencumbered software released into the public domain", ["unencumbered software"]),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", ["creative commons attribution 4 0"]),
    ("cc-by", "Licensed under CC BY 4.0", ["cc by 4 0"]),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", ["cc by sa"]),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ["cc by nc"]),
    ("all-rights-reserved", "All rights reserved", ["all rights reserved"]),
]

#: Different rare words that have to agree on the start of a notice (all words of a shorter template).
AGREEING = 3


def _starts(words: list[bytes], phrase: list[bytes], first: int = 0, end: int | None = None) -> list[int]:
    """Places at which ``phrase`` stands in ``words``."""
    found, at, end = [], first, len(words) if end is None else end
    while True:
        try:
            at = words.index(phrase[0], at, end)
        except ValueError:
            return found
        if words[at:at + len(phrase)] == phrase:
            found.append(at)
        at += 1


class NoticeIndex:
    """Postings of the templates, and word weights from how many documents hold each word."""

    def __init__(self, templates: list[tuple[str, str, list[str]]]):
        self.labels = [label for label, _, _ in templates]
        self.texts = [plain_words(text) for _, text, _ in templates]
        self.keys = [[plain_words(p) for p in phrases] for _, _, phrases in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for t, text in enumerate(self.texts):
            for place, word in enumerate(text):
                self.postings[word].append((t, place))
        self.vocabulary = frozenset(self.postings)
        self.key_words = [frozenset(w for key in keys for w in key) for keys in self.keys]

    def _starts_of(self, t: int, words: list[bytes], rare: list[bytes]) -> list[int]:
        """Starts of template ``t`` in ``words`` on which enough different ``rare`` words agree."""
        said_by: dict[int, set[bytes]] = defaultdict(set)
        for word in rare:
            places = [place for o, place in self.postings[word] if o == t]
            for at in _starts(words, [word]):
                for place in places:
                    said_by[at - place].add(word)
        needed = min(AGREEING, len(set(self.texts[t])))
        return [start for start, said in said_by.items() if len(said) >= needed]

    def place(self, words: list[bytes], idf: dict[bytes, float], n_rare: int, slack: int) -> dict[str, float]:
        """Label -> share of its template's words found near their places, for templates placed with their key phrases."""
        present = self.vocabulary.intersection(words)
        found: dict[str, float] = {}
        for t, text in enumerate(self.texts):
            if not self.key_words[t] <= present or not all(_starts(words, key) for key in self.keys[t]):
                continue
            rare = sorted(present.intersection(text), key=lambda w: (-idf.get(w, 0.0), w))[:n_rare]
            for start in self._starts_of(t, words, rare):
                lo, hi = max(0, start - slack), min(len(words), start + len(text) + slack)
                if all(_starts(words, key, lo, hi) for key in self.keys[t]):
                    share = sum(w in words[max(0, start + i - slack):max(0, start + i + slack + 1)] for i, w in enumerate(text)) / len(text)
                    found[self.labels[t]] = max(found.get(self.labels[t], 0.0), share)
        return found


def scan_licenses(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    templates: list[tuple[str, str, list[str]]] = TEMPLATES, n_rare: int = 8, min_score: float = 0.6, slack: int = 6,
) -> DataFrame:
    """One row per input row: ``doc_id, n_words``, the named licences and the placed notices.

    ``phrase_places`` lists (start word, label) of every licence phrase, ``notices`` (label, score) of
    the templates placed with at least ``min_score`` of their words.  Each template is looked up by
    its ``n_rare`` rarest words in the file, of which three have to agree on its start; other words and
    the key phrases may be ``slack`` words off.  Of words equally rare, the first by alphabet are taken.
    Texts are searched whole, however long.

    NULL and empty texts have no words and no licence.  Repeated rows give repeated results, an
    empty table an empty one, and other columns of ``docs`` are ignored.
    """
    index = NoticeIndex(templates)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    idf = word_weights(texts.select("text"), index.vocabulary)
    phrases = [(plain_words(p), label) for p, label in PHRASES.items()]

    def scan(batch):
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            words = plain_words(text)
            named = sorted((at, label) for phrase, label in phrases for at in _starts(words, phrase))
            notices = index.place(words, idf, n_rare, slack)
            yield (doc_id, len(words), [{"start": a, "label": x} for a, x in named],
                   [{"label": x, "score": s} for x, s in sorted(notices.items()) if s >= min_score])

    kind = dict(docs.dtypes)[id_col]
    return map_batches(texts, scan, f"doc_id {kind}, n_words bigint, phrase_places array<struct<start:bigint,label:string>>, "
                                    "notices array<struct<label:string,score:double>>")


def run_scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences of every document: phrases that name one, and notices found through the index."""
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    starts, named, placed = F.col("phrase_places.start"), F.col("phrase_places.label"), F.col("notices.label")
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_words", F.size("phrase_places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"), joined(F.concat(named, placed)).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"))
