"""Helpers for operators whose row work is Python code that Spark feeds with Arrow batches."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Set

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Lower-cases A-Z and turns every ASCII byte that is no letter or digit into a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def utf8(text: str | None) -> bytes:
    """A text as UTF-8; NULL is empty."""
    return (text or "").encode("utf-8", "surrogatepass")


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters, as UTF-8."""
    return utf8(text).translate(_PLAIN).split()


def map_batches(df: DataFrame, rows_of: Callable[[dict[str, list]], Iterator[tuple] | list[tuple]], schema: str) -> DataFrame:
    """Apply ``rows_of`` to each batch (column name -> values) and return the rows it gives."""
    fields = StructType.fromDDL(schema)
    names, types = fields.names, [to_arrow_type(f.dataType) for f in fields]

    def run(batches):
        for batch in batches:
            rows = rows_of(batch.to_pydict())
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return df.mapInArrow(run, schema)


def word_weights(texts: DataFrame, vocabulary: Set[bytes]) -> dict[bytes, float]:
    """Inverse document frequency of each vocabulary word over all rows of ``texts``; one number per word reaches the driver."""
    def count(batch):
        seen: Counter = Counter()
        for text in batch["text"]:
            seen[b""] += 1
            seen.update(vocabulary & set(plain_words(text)))
        return list(seen.items())

    counts = {bytes(r.word): r.n for r in map_batches(texts, count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = counts.pop(b"", 0)
    return {word: math.log((1 + total) / (1 + counts.get(word, 0))) for word in vocabulary}
