"""Renaming projections.

A rename here is a projection: only the listed columns survive, each under its
new name.  All source names resolve against the input at once, so two columns
can swap names and one source column can be emitted twice.  An unknown source
name is an analysis error, never silently skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_names(df: DataFrame, names: Iterable[str]) -> list[str]:
    """The columns of ``df`` that ``names`` stand for, each once; case counts only if the session says so."""
    sensitive = df.sparkSession.conf.get("spark.sql.caseSensitive") == "true"
    found = []
    for name in names:
        same = [c for c in df.columns if c == name] or [c for c in df.columns if not sensitive and c.lower() == name.lower()]
        if not same:
            raise ValueError(f"column {name!r} not found among {df.columns}")
        found.append(same[0])
    return list(dict.fromkeys(found))


def select_renamed(df: DataFrame, pairs: Mapping[str, str] | Iterable[tuple[str, str]]) -> DataFrame:
    """Keep only the listed columns, renamed, in the order given.

    ``pairs`` is a mapping ``{old: new}`` (kept in insertion order) or a sequence of
    ``(old, new)`` tuples; the sequence form may list one old name more than once.
    A dotted old name selects a struct field.
    """
    items = list(pairs.items()) if isinstance(pairs, Mapping) else [tuple(p) for p in pairs]
    return df.select([F.col(old).alias(new) for old, new in items])


def select_rename_map(df: DataFrame, name_map: Mapping[str, str]) -> DataFrame:
    """Keep only the mapped columns, renamed; column order follows the mapping."""
    return select_renamed(df, name_map)


def select_rename_ordered(df: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Keep the listed ``(old, new)`` pairs in order; duplicates and swaps allowed."""
    return select_renamed(df, list(pairs))
