"""Document quality rules: text statistics, and lines that too many documents of a host share.

Everything runs as Spark SQL expressions. Menus, licence notes and other boilerplate
show up as lines that many documents of one host have in common. Such lines are
removed, and a document that was hardly more than boilerplate is rejected.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, free_name, row_key, stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A line is boilerplate if over MIN_LINE_DOCS documents of its host have it, and over this share of them.
MIN_LINE_DOCS = 10
MAX_LINE_SHARE = 0.005
# A document is depleted if boilerplate leaves it with less than this share of its words.
MIN_LEFT_SHARE = 0.2

# Hashes of the windows that start at each word; ``v`` holds the words.
_WINDOWS = (f"transform(sequence(0, size(v) - {WINDOW_WORDS}), i -> xxhash64("
            + ", ".join(f"v[i + {k}]" for k in range(WINDOW_WORDS)) + "))")

# Words covered by windows whose hash occurs twice or more. Sorting brings equal hashes
# together; the positions of repeated ones, in order, then say how many words are new in each.
_REPEATED_WORDS = f"""
case when size(windows) = size(array_distinct(windows)) then 0L else aggregate(
  transform(array(sort_array(transform(windows, (h, i) -> struct(h as h, i as i)))), s ->
    sort_array(transform(filter(transform(s, (w, i) -> struct(w.i as at,
        (i > 0 and s[greatest(i - 1, 0)].h = w.h) or (i < size(s) - 1 and s[least(i + 1, size(s) - 1)].h = w.h) as twice)),
      w -> w.twice), w -> w.at)))[0],
  struct(0L as words, -{WINDOW_WORDS} as last),
  (a, at) -> struct(a.words + least({WINDOW_WORDS}, at - a.last) as words, at as last), a -> a.words) end"""


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a struct column ``statistics`` to every row; null text counts as empty.

    Fields (long): ``n_words`` (runs without ASCII white space), ``word_chars`` (code points
    in them), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word
    that equal an earlier line) and ``n_repeat_words`` (words in five-word windows found
    twice or more in the text).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words, windows = free_name(docs, "words"), free_name(docs, "windows")
    split = docs.withColumn(words, F.array_remove(F.split(text, SPACE), ""))
    split = split.withColumn(windows, F.expr(
        f"case when size({words}) >= {WINDOW_WORDS} then transform(array({words}), v -> {_WINDOWS})[0] "
        "else array() end"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    lines = F.transform(F.array(lines), lambda each: F.size(each) - F.size(F.array_distinct(each)))[0]
    return split.withColumn("statistics", F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        lines.cast("long").alias("n_dup_lines"),
        F.expr(_REPEATED_WORDS.replace("windows", windows)).cast("long").alias("n_repeat_words"),
    )).drop(words, windows)


def _normalised(line: Column) -> Column:
    """Lower case, with every run of punctuation, digits and spaces as one space."""
    return F.trim(F.lower(F.regexp_replace(line, r"[^\p{L}]+", " ")))


def shared_lines(docs: DataFrame, host_col: str = "source", min_docs: int = MIN_LINE_DOCS,
                 max_share: float = MAX_LINE_SHARE) -> DataFrame:
    """(row, lines, chars): for each row with boilerplate, its line numbers from 0 and their length.

    ``row`` is ``row_key("doc_id", host_col, "text")``. Lines are compared by the hash of
    their normalised form; lines without a letter don't count. Copies count as one
    document, both for a line and for its host: they agree in all their normalised lines.
    A null host is a host of its own.
    """
    host = F.xxhash64(host_col)
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line, at: F.struct(
        at.alias("at"), F.length(line).alias("chars"),
        F.when(F.length(_normalised(line)) > 0, F.xxhash64(host, _normalised(line))).alias("line")))
    each = docs.select(row_key("doc_id", host_col, "text").alias("row"), host.alias("host"), lines.alias("lines"))
    each = each.select("row", "host", F.xxhash64("lines.line").alias("copy"), F.explode("lines").alias("each"))
    # The first line always stays, so that documents without a letter count for their host.
    each = stored(each.select("row", "host", "copy", "each.*").where("line is not null or at = 0"), "document_lines")
    documents_with = (each.where("line is not null").groupBy("host", "line", "copy").agg(F.lit(1).alias("one"))
                      .groupBy("host", "line").agg(F.count("*").alias("documents")))
    limits = each.groupBy("host").agg((F.count_distinct("copy") * max_share).alias("limit"))
    boilerplate = (documents_with.where(F.col("documents") > min_docs).join(limits, "host")
                   .where("documents > limit").select("line").hint("rebalance"))
    return (each.join(boilerplate, "line").groupBy("row").agg(F.collect_set(F.struct("at", "chars")).alias("found"))
            .select("row", F.col("found.at").alias("lines"),
                    F.aggregate("found.chars", F.lit(0), lambda total, chars: total + chars).alias("chars")))


def quality_rules(docs: DataFrame, host_col: str = "source", min_docs: int = MIN_LINE_DOCS,
                  max_share: float = MAX_LINE_SHARE) -> DataFrame:
    """Add ``clean_text`` and a struct ``quality`` to every row.

    ``quality`` has the fields of ``text_statistics`` and ``base_failed`` (under ten words,
    or over 20 % of them in repeated windows), ``removed_lines`` (boilerplate lines) and
    ``kept`` (false if ``base_failed`` or if boilerplate takes up over 80 % of the text).
    ``clean_text`` is the text without its boilerplate lines. A null text counts as empty,
    fails and stays null. Repeated rows get the same result. Input columns named like an
    added one are replaced.
    """
    row, lines, chars = (free_name(docs, name) for name in ("row", "lines", "chars"))
    found = shared_lines(docs, host_col, min_docs, max_share).toDF(row, lines, chars)
    rated = text_statistics(docs).withColumn(row, row_key("doc_id", host_col, "text")).withColumn(
        "quality", F.struct("statistics.*", F.length("text").alias("chars"))).drop("statistics")
    rated = rated.join(found.hint("shuffle_hash"), row, "left")
    failed = F.expr(f"quality.n_words < {MIN_WORDS} or "
                    f"100 * quality.n_repeat_words > {MAX_REPEATED_PERCENT} * quality.n_words")
    depleted = F.coalesce(F.col("quality.chars") - F.col(chars) < MIN_LEFT_SHARE * F.col("quality.chars"), F.lit(False))
    left = F.filter(F.split("text", "\n"), lambda _, at: ~F.array_contains(lines, at))
    return rated.withColumns({
        "clean_text": F.when(F.col(lines).isNull(), F.col("text")).otherwise(F.array_join(left, "\n")),
        "quality": F.struct(*[f"quality.{c}" for c in STATISTICS], failed.alias("base_failed"),
                            F.coalesce(F.size(lines), F.lit(0)).alias("removed_lines"),
                            (~failed & ~depleted).alias("kept")),
    }).drop(row, lines, chars)


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """The kept rows, with the same columns and boilerplate lines taken out of ``text``."""
    kept = quality_rules(docs).where("quality.kept")
    return kept.select(*[F.col("clean_text").alias("text") if c == "text" else c for c in docs.columns])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and verdict of every document, without the texts."""
    return quality_rules(documents(spark, tables_dir)).select("doc_id", "quality.*")
