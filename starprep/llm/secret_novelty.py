"""Secret scans: strings that their surroundings can't explain.

Three patterns find the plain cases: assignments to a password-like name, cloud access
keys and long hexadecimal runs.  What they miss is found by compression.  Each token-like
string that follows a sensitive word is compressed with a zstandard dictionary made of
the text around it and common identifiers.  A name, a path or a repeated constant is
explained by that dictionary and adds few bytes; a key adds about as many bytes as random
text of its length and alphabet, and is reported as ``novel``.  Keys that go on over several
lines are followed to their end.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_right
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.llm.batches import map_batches, utf8

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "novel")

#: Words that announce a credential, in lower case.
SENSITIVE = ("password", "passwd", "secret", "token", "apikey", "api_key", "api key", "credential", "authorization",
             "bearer", "private", "access_key", "access key", "auth_key", "pwd", "signature", "client_id")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=~.-]+")
#: A further line of a key: nothing else stands on it.  Line ends may be escaped, as in JSON.
_LINE_END = r"""(?:\r|\n|\\r|\\n)"""
NEXT_LINE = re.compile(rf"""["']?[,+]?[\x20\t]*{_LINE_END}+[\x20\t]*["']?([A-Za-z0-9+/_=-]+?)(?=["']?[,+;]?[\x20\t]*(?:{_LINE_END}|-----|\Z))""")
#: What stands behind the last line of a key in a text envelope.
KEY_END = re.compile(rf"""["']?[,+]?[\x20\t]*(?:{_LINE_END}|[\x20\t"'])*-----END""")
#: Identifiers that are common in code, besides those around a candidate.
IDENTIFIERS = (b"password username secret_key access_token client_secret api_key private_key public_key authorization "
               b"bearer credentials config settings environment example placeholder localhost database connection "
               b"string default value return function import https://www. .com/ .org/ /usr/local/bin/ version 1234567890 "
               b"abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789abcdef ")

#: For each byte whether it is a lower-case hexadecimal digit.
_HEX_MAP = bytes(49 if c in b"0123456789abcdef" else 48 for c in range(256))


#: Character classes that make up the alphabets of keys.
ALPHABETS = (string.digits, "abcdef", string.ascii_lowercase[6:], "ABCDEF", string.ascii_uppercase[6:], "+/")


@lru_cache(maxsize=10_000)
def _random_cost(alphabet: str, length: int) -> int:
    """Compressed bytes of random text, the most that a key of this alphabet and length can add."""
    packer = zstandard.ZstdCompressor(level=3, write_content_size=False, write_checksum=False)
    drawn = "".join(random.Random(length).choices(alphabet, k=length)).encode()
    return len(packer.compress(drawn)) - len(packer.compress(b""))


def novelty(candidate: str, around: str) -> float:
    """Compressed bytes that ``candidate`` adds to what ``around`` and the identifiers explain, as a share of what random text adds."""
    known = zstandard.ZstdCompressionDict(IDENTIFIERS + utf8(around), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)
    raw = utf8(candidate)
    alphabet = "".join(a for a in ALPHABETS if not set(a).isdisjoint(candidate)) or candidate
    return max(0, len(packer.compress(raw)) - len(packer.compress(b""))) / min(len(raw), _random_cost(alphabet, len(raw)))


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the matches of the three patterns, in code points."""
    lower = text.lower()
    found = []
    if any(w in lower for w in ("password", "passwd", "secret", "token", "apikey", "api_key")):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    if b"1" * 16 in utf8(text).translate(_HEX_MAP):
        found += [(*m.span(), "hex") for m in HEX.finditer(text) if len(m[0]) >= 16]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _holder(spans: list[tuple[int, int, str]]) -> Callable[[int, int], bool]:
    """Whether one of ``spans`` holds a given stretch whole, found by bisection."""
    starts = sorted(start for start, _, _ in spans)
    furthest = list(accumulate((end for _, end, _ in sorted(spans)), max))
    return lambda start, stop: (i := bisect_right(starts, start)) > 0 and furthest[i - 1] >= stop


def novel_spans(text: str, taken: list[tuple[int, int, str]], min_length: int, min_novelty: float, reach: int, window: int) -> list[tuple[int, int, str]]:
    """Incompressible strings at most ``reach`` characters behind a sensitive word and not within ``taken``, and lines that continue either."""
    def is_novel(start: int, stop: int) -> bool:
        return novelty(text[start:stop], text[max(0, start - window):start] + text[stop:stop + window]) >= min_novelty

    lower = text.lower()
    if len(lower) != len(text):  # a few letters grow in lower case; places must stay those of the text
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    near = sorted({m.end() for w in SENSITIVE if w in lower for m in re.finditer(re.escape(w), lower)})
    found, done, is_taken = [], 0, _holder(taken)
    for end in near:
        for m in CANDIDATE.finditer(text, max(done, end), min(len(text), max(done, end) + reach)):
            start, stop = m.start(), CANDIDATE.match(text, m.start()).end()
            word = text[start:stop].rstrip(".")
            stop = start + len(word)
            if start < done or len(word) < min_length or not (re.search("[0-9]", word) and re.search("[A-Za-z]", word)):
                continue
            done = stop
            if is_taken(start, stop):
                continue
            if is_novel(start, stop):
                found.append((start, stop, "novel"))
    spans, followed = taken + found, set()
    is_known = _holder(spans)
    for _, stop, _ in spans:
        while m := NEXT_LINE.match(text, stop):
            start, stop = m.span(1)
            ends = m[1].endswith("=") or KEY_END.match(text, stop)
            if start in followed or is_known(start, stop) or not (ends or len(m[1]) >= min_length and is_novel(start, stop)):
                break
            followed.add(start)
            found.append((start, stop, "novel"))
    return found


def find_secrets(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    min_length: int = 16, min_novelty: float = 0.8, reach: int = 60, window: int = 2000,
) -> DataFrame:
    """One row per input row: ``doc_id`` and ``spans``, an array of (start, end, kind) ordered by start.

    Places count code points and ends are exclusive.  ``kind`` is ``assign``, ``access``, ``hex``
    or ``novel``; the last needs ``min_length`` characters, a sensitive word at most ``reach``
    characters before it, and ``min_novelty`` of the compressed bytes of random text against
    ``window`` characters on either side.  Lines that continue a secret are secrets too.

    NULL and empty texts have no spans, and very long texts are searched whole.  Matches of different
    kinds at one place are all listed, in the order of ``KINDS``.  Repeated rows give repeated results, an empty table an
    empty one, and other columns of ``docs`` are ignored.
    """
    def scan(batch):
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            text = text or ""
            base = base_spans(text)
            spans = sorted(base + novel_spans(text, base, min_length, min_novelty, reach, window), key=lambda s: (s[0], KINDS.index(s[2])))
            yield doc_id, [{"start": a, "end": b, "kind": k} for a, b, k in spans]

    kind = dict(docs.dtypes)[id_col]
    return map_batches(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), scan,
                       f"doc_id {kind}, spans array<struct<start:bigint,end:bigint,kind:string>>")


def redact(text: str | None, spans: list[tuple[int, int]], mark: str) -> str | None:
    """``text`` with each span, overlapping ones joined, replaced by ``mark``."""
    out, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]]) if spans else text


def redact_secrets(docs: DataFrame, *, mark: str = "[SECRET]", min_length: int = 16, min_novelty: float = 0.8, reach: int = 60, window: int = 2000) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("string")
    def clean(texts):
        def one(text):
            if text is None:
                return None
            base = base_spans(text)
            return redact(text, [s[:2] for s in base + novel_spans(text, base, min_length, min_novelty, reach, window)], mark)
        return texts.map(one, na_action="ignore")

    return docs.withColumn("text", clean("text"))


def run_find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the pattern matches, and all spans."""
    spans = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    of = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    return spans.select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda x: x["kind"] != "novel")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
