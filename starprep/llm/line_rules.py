"""Quality rules: boilerplate lines found by how many documents of a host carry them.

A line that many documents of one host share is furniture (a banner, a footer, a
licence note), not content.  The operator hashes every normalised line, counts the
distinct documents per host and line, drops lines that more than a given share of the
host's documents carry, and rejects documents of which too little is left.  Two word-level rules (too short, too
repetitive) come first.

Copies of one document would make all their lines look like furniture.  A document is
therefore counted by what it says outside the widely shared lines, so that pages with
one banner stay apart however little else they hold.  A line that begins or ends like a
shared one and stands in its place, as the document lacks that shared line, is an edited form
of it and says nothing new: edited copies of one document have only such lines of their own,
and count as one.

Only built-in functions are used, so the whole job stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.llm.native import let, text_key, words
from starprep.session import cut_lineage

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: White space that can stand at the ends of a line.
BLANKS = " \t\r\x0b\x0c"


def _repeat_words(windows: Column) -> Column:
    """Words covered by three-word windows that occur at least twice; ``windows`` holds their hashes in order.

    Each hash gives up its top bits for its place, so that a plain sort of numbers brings
    equal windows together with their places; neighbours are then compared by their whole hashes.
    """
    n_bits = F.length(F.bin(F.size(windows).cast("long")))
    place = lambda packed: packed.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), n_bits) - 1).cast("int")

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        same = lambda i, h: F.coalesce(F.get(windows, place(F.get(ordered, i))) == h, F.lit(False))
        twice = F.filter(ordered, lambda x, i: let(F.get(windows, place(x)), lambda h: same(i - 1, h) | same(i + 1, h)))
        return let(F.sort_array(F.transform(twice, place)), covered)

    packed = F.transform(windows, lambda h, i: F.call_function("shiftleft", h, n_bits).bitwiseOR(i.cast("long")))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        let(F.sort_array(packed), repeated))


def _line_hash(line: Column) -> Column:
    """Hash of a line without its case and outer white space."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(BLANKS))))


def _edges(line: Column) -> Column:
    """Hashes of the first and the last words of a line; an edit within the line leaves one of them as it was.

    Lines of under four words have none.
    """
    def of(found: Column) -> Column:
        k = F.least(F.lit(3), F.floor(F.size(found) / 2).cast("int"))
        edge = lambda name, start: F.when(F.size(found) >= 4, F.xxhash64(F.lit(name), F.slice(found, start, k)))
        return F.struct(edge("first", F.lit(1)).alias("first"), edge("last", F.size(found) - k + 1).alias("last"))

    return let(words(F.lower(line)), of)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Word and line figures of each row: the input of both the rules and the line counts.

    ``lines`` lists every line that has a word, as (hash, number of characters, hashes of its edges).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def by_word(found: Column) -> Column:
        windows = F.when(F.size(found) >= 3, F.transform(
            F.sequence(F.lit(0), F.size(found) - 3), lambda i: F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)))
        ).otherwise(F.array().cast("array<bigint>"))
        return let(windows, lambda hashes: F.struct(
            F.size(found).cast("long").alias("n_words"), F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
            _repeat_words(hashes).cast("long").alias("n_repeat_words"), F.array_min(hashes).alias("fingerprint")))

    by_line = lambda found: F.struct(
        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        F.transform(found, lambda line: F.struct(_line_hash(line).alias("h"), F.length(line).alias("n"), _edges(line).alias("edges"))).alias("lines"))
    full_lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return docs.select(
        F.col(id_col).alias("doc_id"), F.col(host_col).cast("string").alias("host"), text_key(F.col(text_col)).alias("text_key"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        let(words(text), by_word).alias("of_words"), let(full_lines, by_line).alias("of_lines"),
    ).select(
        "doc_id", "host", "text_key", "of_words.n_words", "of_words.word_chars", "n_symbols", "of_lines.n_dup_lines",
        "of_words.n_repeat_words", F.coalesce("of_words.fingerprint", "text_key").alias("fingerprint"), "of_lines.lines")


def frequent_lines(measured: DataFrame, max_share: float, min_documents: int) -> DataFrame:
    """(host, h) of the lines that over ``max_share`` of a host's different documents, and over ``min_documents``, carry."""
    limit = lambda n: F.greatest(F.lit(min_documents), max_share * n)
    texts = measured.select(F.coalesce("host", F.lit("")).alias("host"), "text_key", "fingerprint", "lines")
    carried = texts.select("host", "text_key", F.explode("lines").alias("line")).select("host", "text_key", "line.h", "line.edges.*")

    # Different texts are at least as many as different documents.  Half the limit takes in all lines of a
    # document with many edited copies, also those that fewer copies kept.
    least = (texts.groupBy("host", "fingerprint").agg(F.lit(1).alias("one"))
             .groupBy("host").agg(F.count("*").alias("n_least")))
    shared = cut_lineage(
        carried.groupBy("host", "h", "text_key").agg(F.max("first").alias("first"), F.max("last").alias("last"))
        .groupBy("host", "h").agg(F.count("*").alias("n_texts"), F.max("first").alias("first"), F.max("last").alias("last"))
        .join(least, "host").where(2 * F.col("n_texts") > limit(F.col("n_least"))).drop("n_least"))
    edge = lambda name: shared.where(F.col(name).isNotNull()).select("host", name, F.lit(True).alias(f"{name}_shared")).distinct()

    # A document is known by a line of its own, or else by the least common of its shared lines.
    is_shared, is_like_shared = F.col("n_texts").isNotNull(), F.col("first_shared").isNotNull() | F.col("last_shared").isNotNull()
    like = F.struct("h", F.when(F.col("first_shared"), F.col("first")).alias("first"), F.when(F.col("last_shared"), F.col("last")).alias("last"))
    # A line like a shared one is no edit of it if the document has a shared line with this beginning or end besides.
    beside = lambda name: lambda line: line[name].isNull() | F.array_contains(f"shared_{name}", line[name])
    extra = F.filter("like_shared", lambda line: beside("first")(line) & beside("last")(line))
    documents = cut_lineage(
        carried.join(shared.select("host", "h", "n_texts"), ["host", "h"], "left")
        .join(edge("first"), ["host", "first"], "left").join(edge("last"), ["host", "last"], "left")
        .groupBy("host", "text_key").agg(
            F.min(F.when(~is_shared & ~is_like_shared, F.col("h"))).alias("own"), F.min(F.when(is_shared, F.struct("n_texts", "h"))).alias("rarest"),
            F.collect_set(F.when(is_shared, F.col("h"))).alias("shared"), F.collect_set(F.when(~is_shared & is_like_shared, like)).alias("like_shared"),
            *[F.collect_set(F.when(is_shared, F.col(name))).alias(f"shared_{name}") for name in ("first", "last")])
        .select("host", F.coalesce("own", F.array_min(F.transform(extra, lambda line: line["h"])), "rarest.h", "text_key").alias("document"), "shared"))
    in_host = (documents.groupBy("host", "document").agg(F.lit(1).alias("one"))
               .groupBy("host").agg(F.count("*").alias("n_in_host")))
    return (documents.select("host", "document", F.explode("shared").alias("h"))
            .groupBy("host", "h", "document").agg(F.lit(1).alias("one"))
            .groupBy("host", "h").agg(F.count("*").alias("n_documents"))
            .join(in_host, "host").where(F.col("n_documents") > limit(F.col("n_in_host"))).select("host", "h"))


def line_rules(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
    max_share: float = 0.05, min_documents: int = 5, min_left: float = 0.3, min_words: int = 50, max_repeat_pct: int = 50,
) -> DataFrame:
    """One row per input row: its figures, the lines to drop and whether the document is kept.

    Returns ``doc_id, text_key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, n_frequent_chars, frequent_lines, kept``.  ``base_failed`` holds for texts of
    under ``min_words`` words or with over ``max_repeat_pct`` percent of them in repeated
    three-word windows.  ``kept`` needs in addition that at least ``min_left`` of the characters
    in lines stand outside frequent lines.  A line is frequent if more than ``max_share`` of the
    different documents of its host carry it, and more than ``min_documents``, as a few documents
    of a small host can share a line by chance.

    A NULL or empty text has no words and fails.  Documents without a host form a host of
    their own.  Repeated rows are judged alike and count as one document.  An empty table
    gives an empty result, and other columns of ``docs`` are ignored.
    """
    measured = cut_lineage(measure(docs, id_col, text_col, host_col))
    carried = measured.select(
        "doc_id", "text_key", F.coalesce("host", F.lit("")).alias("host"), F.explode(F.array_distinct("lines.h")).alias("h"))
    found = (carried.join(cut_lineage(frequent_lines(measured, max_share, min_documents)), ["host", "h"])
             .groupBy("doc_id", "text_key", "host").agg(F.collect_set("h").alias("frequent_lines"))
             .select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), F.col("host").alias("found_host"), "frequent_lines"))
    joined = measured.join(
        found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
        & (F.coalesce("host", F.lit("")) == F.col("found_host")), "left")
    chars = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: total + line["n"])
    in_frequent = F.when(F.col("frequent_lines").isNull(), F.lit(0)).otherwise(
        chars(F.filter("lines", lambda line: F.array_contains("frequent_lines", line["h"]))))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    return joined.withColumn("n_frequent_chars", in_frequent.cast("long")).select(
        "doc_id", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "n_frequent_chars",
        F.coalesce("frequent_lines", F.array().cast("array<bigint>")).alias("frequent_lines"),
        (~failed & (F.col("n_frequent_chars") <= (1 - min_left) * chars(F.col("lines")))).alias("kept"))


def keep_good_documents(docs: DataFrame, **rules) -> DataFrame:
    """``docs`` without rejected documents; frequent lines are taken out of the texts of the rest.

    The columns stay those of ``docs`` (``doc_id``, ``text`` and ``source`` among them).
    """
    verdicts = (line_rules(docs, **rules).where("kept").groupBy("doc_id", "text_key")
                .agg(F.first("frequent_lines").alias("frequent_lines")))
    whole = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), text_key(F.col("text")).alias("key"))
    joined = whole.join(verdicts, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
    left = F.array_join(F.filter(F.split("doc.text", "\n"), lambda line: ~F.array_contains("frequent_lines", _line_hash(line))), "\n")
    text = F.when(F.size("frequent_lines") > 0, left).otherwise(F.col("doc.text"))
    return joined.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def run_line_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document by the word rules and by the boilerplate lines of its source."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return line_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_frequent_chars")
