"""Quality rules on single documents and on lines that many documents of a host share.

Everything is built from Spark SQL functions.  A line is normalised (lower
case, digits as 0, single spaces) and hashed; the number of different texts per host
that hold it is counted over the whole corpus.  Lines that a large enough share of the
host's texts hold are boilerplate: they are removed, and a document that loses most of
its words with them is rejected.  Exact copies count as one text, so copying a text does
not turn its lines into boilerplate, and the share holds for hosts of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 5


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _windows(words: Column) -> Column:
    """Hash of the five words from each position on."""
    last = F.size(words) - REPEAT_WINDOW + 1
    return F.when(
        last > 1,
        F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, REPEAT_WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))


def _sorted_windows(windows: Column) -> Column:
    """Windows with their positions by hash; none where all windows differ."""
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), pairs)


def _repeated_words(pairs: Column) -> Column:
    """Words covered by windows that occur twice or more, from :func:`_sorted_windows`.

    Windows with an equal neighbour are repeats, and each covers the words up
    to the next repeat, five at most.
    """
    repeated = F.filter(
        F.transform(
            F.arrays_zip(pairs.alias("p"), F.concat(F.slice(pairs, 2, F.size(pairs)), F.array(F.lit(None))).alias("next"),
                         F.concat(F.array(F.lit(None)), pairs).alias("before")),
            lambda x: F.when((x["p"]["h"] == x["next"]["h"]) | (x["p"]["h"] == x["before"]["h"]), x["p"]["i"]),
        ),
        lambda i: i.isNotNull(),
    )
    starts = F.sort_array(repeated)
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(REPEAT_WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )
    return F.coalesce(covered, F.lit(0))


def _host(host: str) -> Column:
    return F.coalesce(F.col(host), F.lit(""))


def _same_text(left: str, right: str) -> Column:
    """Rows of two tables with equal ``doc_id``, ``host`` and ``copy`` (hash of the text), nulls included."""
    return F.expr(" and ".join(f"{left}.{c} <=> {right}.{c}" for c in ("doc_id", "host", "copy")))


def document_statistics(docs: DataFrame, host: str | None = None) -> DataFrame:
    """Counts per document: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and ``base_failed``.

    All counts of a null or empty text are 0, and it fails for having fewer than
    ten words.  With ``host``, rows also carry ``host`` and ``copy`` (hash of the text).
    """
    keys = [_host(host).alias("host"), F.xxhash64("text").alias("copy")] if host else []
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    rows = docs.select("doc_id", *keys, text.alias("text"), words(F.col("text")).alias("words"), lines.alias("lines"))
    # Columns of their own, so that each is worked out once per text.
    rows = rows.withColumn("windows", _windows(F.col("words"))).withColumn("sorted_windows", _sorted_windows(F.col("windows")))
    counts = rows.select(
        "doc_id",
        *(["host", "copy"] if host else []),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("sorted_windows")).cast("long").alias("n_repeat_words"),
    )
    return counts.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def document_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """Normalised lines of every document: ``doc_id, host, copy`` (hash of the whole text), ``place``, ``line`` (hash) and ``n_words``."""
    lines = F.filter(F.split(F.coalesce(F.col("text"), F.lit("")), "\n"), lambda x: x.rlike(WORD))
    rows = docs.select("doc_id", _host(host).alias("host"), F.xxhash64("text").alias("copy"), F.posexplode(lines).alias("place", "text"))
    plain = F.trim(F.regexp_replace(F.regexp_replace(F.lower("text"), r"\p{N}", "0"), r"[\x20\x09-\x0D]+", " "))
    return rows.select("doc_id", "host", "copy", "place", F.xxhash64(plain).alias("line"), (F.length(plain) - F.length(F.translate(plain, " ", "")) + 1).alias("n_words"))


def _shared_lines(docs: DataFrame, lines: DataFrame, limit: int, share: float, host: str) -> DataFrame:
    """``host, line`` of lines that more than ``limit`` different texts and more than ``share`` of all texts of the host hold."""
    texts = docs.filter(F.col("text").rlike(WORD)).groupBy(_host(host).alias("host"))
    hosts = texts.agg(F.countDistinct(F.xxhash64("text")).alias("host_texts"))
    seen = lines.groupBy("host", "line").agg(F.countDistinct("copy").alias("n_texts")).filter(F.col("n_texts") > limit)
    return seen.join(hosts, "host").filter(F.col("n_texts") > share * F.col("host_texts")).select("host", "line")


def shared_line_words(docs: DataFrame, limit: int, share: float, host: str = "source") -> DataFrame:
    """Words per ``doc_id, host, copy`` in lines that more than ``limit`` texts and ``share`` of the texts of the host hold.

    A row given several times counts each of its lines once.
    """
    lines = document_lines(docs, host)
    seen = _shared_lines(docs, lines, limit, share, host)
    held = lines.join(seen, ["host", "line"]).groupBy("doc_id", "host", "copy").agg(F.collect_set(F.struct("place", "n_words")).alias("held"))
    return held.select("doc_id", "host", "copy", F.aggregate("held.n_words", F.lit(0).cast("long"), lambda a, n: a + n).alias("shared_words"))


def apply_line_rules(docs: DataFrame, limit: int = 3, most_removed: float = 0.5, host: str = "source", share: float = 0.05) -> DataFrame:
    """Statistics of every document with ``shared_words`` and the verdict ``kept``.

    A document is kept unless its own counts fail or shared lines make up more
    than ``most_removed`` of its words: those held by more than ``limit``
    different texts of its host and by more than ``share`` of them.  Documents
    without a host form a host of their own.  Every row is judged by its own
    text, also where rows share a ``doc_id``; an empty table gives no rows.
    """
    shared = shared_line_words(docs, limit, share, host)
    rows = document_statistics(docs, host).alias("d").join(shared.alias("s"), _same_text("d", "s"), "left")
    shared_words = F.coalesce("shared_words", F.lit(0)).cast("long")
    return rows.select("d.*", shared_words.alias("shared_words")).drop("host", "copy").withColumn(
        "kept", ~F.col("base_failed") & (F.col("shared_words") <= most_removed * F.col("n_words"))
    )


def without_shared_lines(docs: DataFrame, limit: int = 3, host: str = "source", share: float = 0.05) -> DataFrame:
    """The documents without lines that more than ``limit`` different texts and ``share`` of the texts of their host hold.

    A text that loses all its lines becomes null.
    """
    keys = ["doc_id", "host", "copy"]
    numbered = docs.select("doc_id", _host(host).alias("host"), F.xxhash64("text").alias("copy"), F.posexplode(F.split("text", "\n")).alias("place", "text"))
    plain = F.trim(F.regexp_replace(F.regexp_replace(F.lower("text"), r"\p{N}", "0"), r"[\x20\x09-\x0D]+", " "))
    lines = numbered.withColumn("line", F.xxhash64(plain))
    seen = _shared_lines(docs, lines.filter(F.col("text").rlike(WORD)), limit, share, host)
    left = lines.join(seen, ["host", "line"], "left_anti")
    texts = left.groupBy(*keys).agg(F.array_sort(F.collect_set(F.struct("place", "text"))).alias("lines"))
    cleaned = texts.select(*keys, F.array_join(F.col("lines.text"), "\n").alias("cleaned"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", _host(host).alias("host"), F.xxhash64("text").alias("copy"))
    joined = rows.alias("d").join(cleaned.alias("c"), _same_text("d", "c"), "left")
    return joined.select(*[F.col("c.cleaned").alias(c) if c == "text" else F.col("d.row").getField(c).alias(c) for c in docs.columns])
