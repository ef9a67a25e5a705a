"""Similarity join of documents on word n-grams, by rare-first prefix filtering.

Two sets with a Jaccard similarity of at least ``t`` share one of their first few elements,
whatever order all sets follow.  With rare n-grams first, few documents meet at an element.
Documents that meet are paired only if their sizes (length filter) and the places of the
shared n-gram (positional filter) still allow the similarity.  Each pair is verified once:
a look at how the sets divide (suffix filter), then the exact intersection.

N-gram frequencies come from all documents.  They are kept as a fixed number of counters;
n-grams that share a counter only make the order a little less sharp.

What is wanted are groups, not pairs.  Where many documents meet at one n-gram, one of them
is paired with the rest first.  Only documents that are still in different groups
afterwards are paired with the next ones, so thousands of copies take thousands of pairs
and not millions, and no link between groups is missed.  No pair is verified twice.

The counters also tell in advance which n-grams draw a crowd.  Its members are dealt over
several tasks, and the few that are paired with all others visit each of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.llm.components import components
from starprep.llm.exchange import deal, home, join_arrays, n_parts, partitions_for, read, send
from starprep.llm.repeats import MAX_ENTRIES, TO_BUCKET, TO_HOME, messages
from starprep.llm.windows import Words
from starprep.session import cut_lineage

#: Counters of n-gram frequencies, a power of two.
N_COUNTERS = 1 << 20
#: Up to so many documents at one n-gram are paired at once.
FEW = 12
#: So many members of one n-gram go to one task.
CROWD = 1000


def shingles(text: bytes, n: int) -> np.ndarray:
    """Hashes of the distinct n-grams of lower-cased words, sorted; a shorter text is one n-gram."""
    words = Words(text.lower())
    return np.unique(words.hashes(min(n, len(words)))) if len(words) else np.zeros(0, "u8")


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(20)).astype("i8") & (N_COUNTERS - 1)


def count_shingles(texts: DataFrame, n: int) -> tuple[DataFrame, np.ndarray]:
    """``doc_id, n_shingles`` of every row, and in how many documents the n-grams of each counter are.

    Partial counters are added up in slices; the driver gets ``N_COUNTERS`` numbers, whatever the input.
    """
    slices = 16

    def count(batches):
        total = np.zeros(N_COUNTERS, "i8")
        for batch in batches:
            rows = batch.to_pydict()
            sizes = []
            for text in rows["text"]:
                own = shingles(text or b"", n)
                np.add.at(total, _counter(own), 1)
                sizes.append(len(own))
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(rows["doc_id"], pa.int64()), "n_shingles": pa.array(sizes, pa.int64()),
                                              "slice": pa.nulls(len(sizes), pa.int32()), "counts": pa.nulls(len(sizes), pa.binary())})
        parts = [zstandard.compress(x.tobytes(), 1) for x in np.split(total, slices)]
        yield pa.RecordBatch.from_pydict({"doc_id": pa.nulls(slices, pa.int64()), "n_shingles": pa.nulls(slices, pa.int64()),
                                          "slice": pa.array(range(slices), pa.int32()), "counts": pa.array(parts, pa.binary())})

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(*batch.to_pydict().values()):
                total[k] = total.get(k, 0) + np.frombuffer(zstandard.decompress(counts), "i8")
        yield pa.RecordBatch.from_pydict({"slice": pa.array(list(total), pa.int32()), "counts": pa.array([x.tobytes() for x in total.values()], pa.binary())})

    found = cut_lineage(texts.mapInArrow(count, "doc_id bigint, n_shingles bigint, slice int, counts binary"))
    sums = found.where(F.col("slice").isNotNull()).select("slice", "counts").repartitionById(slices, F.col("slice")).mapInArrow(add, "slice int, counts binary")
    frequency = np.zeros((slices, N_COUNTERS // slices), "i8")
    for row in sums.collect():
        frequency[row.slice] = np.frombuffer(row.counts, "i8")
    return found.where(F.col("slice").isNull()).select("doc_id", "n_shingles"), frequency.reshape(-1)


def _may_link(size_a, size_b, place_a, place_b, percent: int, least=np.minimum):
    """Length and positional filters, for numpy arrays and columns alike.

    ``place`` is where an n-gram stands in each ordered set.  It is taken for the first one that both
    sets have: then at most itself and what follows it on one side can be shared.  Sets that link pass
    at their first common n-gram, so pairs may be refused at all others.
    """
    most = 1 + least(size_a - place_a - 1, size_b - place_b - 1)
    return (100 * least(size_a, size_b) >= percent * (size_a + size_b - least(size_a, size_b))) & ((100 + percent) * most >= percent * (size_a + size_b))


def _meetings(texts: DataFrame, frequency: np.ndarray, n: int, percent: int) -> DataFrame:
    """Documents that share a prefix n-gram: ``kind, gram, piece, pieces, rank, a, b, size, place``.

    ``copy`` rows hold two documents with equal sets, ``pair`` rows two that may link, and ``crowd``
    rows one member ``a`` of a larger meeting.  ``rank`` numbers the members of the whole crowd, and
    ``piece`` is the member's part of it, out of ``pieces``.
    """
    parts = n_parts(texts)
    order_of = frequency.astype("u4")

    def flush(found, copies):
        if copies:
            a, b = np.array(copies, "i8").T
            yield from deal(home(a, parts), TO_HOME, a, b)
        gram, doc, size, place = join_arrays(found, "u8", "i8", "u4", "u4")
        pieces = 1 + order_of[_counter(gram)] // CROWD
        piece = ((doc.astype("u8") * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % pieces).astype("u4")
        yield from deal(((gram >> np.uint64(40)).astype("i8") + piece) % parts, TO_BUCKET, gram, doc, size, place, piece, pieces)

    def prefixes(batches):
        found, copies, seen, n_found = [], [], {}, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own = shingles(text or b"", n)
                if doc_id is None or not len(own):
                    continue
                first = seen.setdefault(own.tobytes() if len(own) < 3 else (len(own), int(own.sum(dtype="u8")), int(np.bitwise_xor.reduce(own * own))), doc_id)
                if first != doc_id:
                    copies.append((first, doc_id))
                    continue
                length = len(own) - -(-percent * len(own) // 100) + 1
                prefix = own[np.lexsort((own, order_of[_counter(own)]))[:length]]
                found.append((prefix, np.full(length, doc_id, "i8"), np.full(length, len(own), "u4"), np.arange(length, dtype="u4")))
                n_found += length
            if n_found > MAX_ENTRIES:
                yield from flush(found, copies)
                found, copies, seen, n_found = [], [], {}, 0
        yield from flush(found, copies)

    names = ["gram", "piece", "pieces", "rank", "a", "b", "size", "place"]

    def rows(kind, **columns):
        k = len(columns["a"])
        return pa.RecordBatch.from_arrays(
            [pa.array([kind] * k, pa.string())] + [pa.array(columns[c], pa.int64()) if c in columns else pa.nulls(k, pa.int64()) for c in names],
            names=["kind", *names])

    def match(batches):
        loads = []
        for _, kind, load in messages(b.to_pydict() for b in batches):
            if kind == TO_HOME:
                a, b = read(load)
                yield rows("copy", a=a, b=b)
            else:
                loads.append(read(load))
        gram, doc, size, place, piece, pieces = join_arrays(loads, "u8", "i8", "i8", "i8", "i8", "i8")
        order = np.lexsort((doc, piece, gram))
        gram, doc, size, place, piece, pieces = (x[order] for x in (gram, doc, size, place, piece, pieces))
        first = np.flatnonzero(np.append(True, (gram[1:] != gram[:-1]) | (piece[1:] != piece[:-1]))) if len(gram) else np.zeros(0, "i8")
        count = np.diff(np.append(first, len(gram)))
        rank, members = np.arange(len(gram)) - np.repeat(first, count), np.repeat(count, count)
        crowd = (members > FEW) | (pieces > 1)
        pairs = []
        for step in range(1, FEW):
            x = np.flatnonzero(~crowd & (rank + step < members))
            y = x + step
            x, y = (i[_may_link(size[x], size[y], place[x], place[y], percent) & (doc[x] != doc[y])] for i in (x, y))
            pairs.append(np.stack([doc[x], doc[y]], 1))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        yield rows("pair", a=np.ascontiguousarray(pairs[:, 0]), b=np.ascontiguousarray(pairs[:, 1]))
        yield rows("crowd", gram=gram[crowd].view("i8"), piece=piece[crowd], pieces=pieces[crowd], rank=(rank * pieces + piece)[crowd],
                   a=doc[crowd], size=size[crowd], place=place[crowd])

    return send(texts, prefixes, parts).mapInArrow(match, "kind string, " + ", ".join(f"{c} bigint" for c in names))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets link.  The sets are divided at a few common values first: no part can share more than its smaller side holds."""
    needed = -(-percent * (len(a) + len(b)) // (100 + percent))
    cuts = a[len(a) // 4::max(1, len(a) // 4)]
    sides = [np.diff(np.concatenate([[0], np.searchsorted(x, cuts), [len(x)]])) for x in (a, b)]
    if np.minimum(*sides).sum() < needed:
        return False
    return len(np.intersect1d(a, b, assume_unique=True)) >= needed


def _packed(texts: DataFrame) -> DataFrame:
    """``texts`` with each text compressed, as they travel once for every pair they are in."""
    def compress(batches):
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            bodies = [packer.compress(x or b"") for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bodies, pa.binary())], names=["doc_id", "text"])

    return texts.mapInArrow(compress, "doc_id bigint, text binary")


def _verify(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (``a, b``) whose texts, compressed by :func:`_packed`, link."""
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    def check(batches):
        last, own = None, None
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows, found = batch.to_pydict(), []
            for a, b, text_a, text_b in zip(rows["a"], rows["b"], rows["text_a"], rows["text_b"]):
                if a != last:
                    last, own = a, shingles(unpack(text_a), n)
                found.append(similar(own, shingles(unpack(text_b), n), percent))
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(check, "a bigint, b bigint")


def _in_all_pieces(crowds: DataFrame) -> DataFrame:
    """Rows for every piece of their crowd, so that they meet all its members."""
    return crowds.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("pieces") - 1))).drop("pieces")


def _divided(crowds: DataFrame, groups: DataFrame) -> DataFrame:
    """The crowds whose members are in several groups, with each member's ``component``."""
    members = (crowds.drop("component").join(groups.withColumnRenamed("node", "a"), "a", "left")
               .withColumn("component", F.coalesce("component", "a")))
    open_grams = members.groupBy("gram").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.max("pieces").alias("pieces")).where("x != y")
    return cut_lineage(members.join(_in_all_pieces(open_grams).select("gram", "piece"), ["gram", "piece"], "left_semi"))


def _next_pairs(crowds: DataFrame, low: int, high: int, percent: int) -> DataFrame:
    """Pairs of the crowds' members ``low`` to ``high`` (exclusive) with all later ones that are in another group."""
    first = _in_all_pieces(crowds.where(F.col("rank").between(low, high - 1))).select(
        "gram", "piece", *[F.col(c).alias(f"{c}_1") for c in ("rank", "a", "size", "place", "component")])
    may = _may_link(F.col("size_1"), F.col("size"), F.col("place_1"), F.col("place"), percent, F.least)
    return (crowds.join(first, ["gram", "piece"]).where((F.col("rank") > F.col("rank_1")) & (F.col("component") != F.col("component_1")) & may)
            .select(F.least("a", "a_1").alias("a"), F.greatest("a", "a_1").alias("b")).distinct())


def _groups(met: DataFrame, stored: DataFrame, n: int, percent: int) -> DataFrame:
    """``node, component`` of all documents that links lead to a smaller one, from their meetings and stored texts."""
    crowds = met.where("kind = 'crowd'").select("gram", "piece", "pieces", "rank", "a", "size", "place", F.col("a").alias("component"))
    tried = cut_lineage(met.where("kind = 'pair'").select("a", "b").unionByName(_next_pairs(crowds, 0, 1, percent)).distinct())
    links = met.where("kind = 'copy'").select("a", "b").unionByName(_verify(tried, stored, n, percent))
    groups, low, high = components(links), 1, 16
    crowds = _divided(crowds, groups)
    while low < (crowds.agg(F.max("rank")).first()[0] or 0):
        pairs = cut_lineage(_next_pairs(crowds, low, high, percent).join(tried, ["a", "b"], "left_anti"))
        if not pairs.isEmpty():
            found = cut_lineage(_verify(pairs, stored, n, percent))
            tried = tried.unionByName(pairs)
            if not found.isEmpty():
                groups = components(found.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))
                crowds = _divided(crowds, groups)
        low, high = high, 16 * high
    return groups


def similar_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: ``doc_id, n_shingles, component_id``.

    A document's set holds the distinct ``n``-grams of its words, which stand between ASCII white
    space, with A-Z lower-cased.  A shorter text is one n-gram as a whole.  Documents link when at
    least ``percent`` percent of the union of their sets is shared; ``component_id`` is the smallest
    id that links lead to.  Texts are compared whole, however long.  Of texts that share an id the one whose
    compressed form is smallest is compared.

    Documents without words, NULL texts among them, have no n-grams and are groups of their own, and
    so are rows without an id, whose ``component_id`` is NULL.  Rows that share an id are one
    document.  An empty table gives an empty result, and other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    sizes, frequency = count_shingles(texts, n)
    met = cut_lineage(_meetings(texts, frequency, n, percent))
    involved = met.where("kind != 'copy'").select(F.explode(F.array("a", "b")).alias("doc_id")).where("doc_id IS NOT NULL").distinct()
    stored = cut_lineage(_packed(texts).join(involved, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text")))
    with partitions_for(met, stored):
        groups = _groups(met, stored, n, percent)
    return sizes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` without near copies: of each group the document with the smallest id stays.  Columns stay too."""
    others = similar_groups(docs, **settings).where("component_id != doc_id").select(F.col("doc_id").alias("copy_id")).distinct()
    whole = docs.select(F.struct("*").alias("doc"))
    return whole.join(others, F.col("doc.doc_id") == F.col("copy_id"), "left_anti").select("doc.*")


def run_similar_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word shingles."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), n=4, percent=85)
