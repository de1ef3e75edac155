"""Remove personal data from documents: identifiers, and the words that give them away.

Identifiers (mail and IP addresses, card and phone numbers) are found by pattern. A word
such as a surname can still say whose identifier was there. How much it says is measured
in the corpus: the pointwise mutual information of word and identifier, as a share of
the identifier's own information. Near 1, whoever reads the word can name the
identifier. Words above one limit are cut to their initial, above a higher one removed.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, free_name, row_key, stored

# Patterns by kind. Possessive repeats, and starts only where a run of characters starts or the
# last match ended, find the same matches as plain greedy ones, in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
# What a text must hold for a kind to be worth searching.
MARKS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# Words of at least four letters within this many characters of an identifier are its context.
TERM = r"\p{L}{4,}"
CONTEXT_CHARS = 80
# A word must stand by an identifier in this many different contexts, so that copies are no evidence.
# Contexts differ if their other words do by the smallest hash, which near copies mostly share.
MIN_CONTEXTS = 3
# Shares of an identifier's information from which a word is cut to its initial, or removed.
GENERALISE, REMOVE = 0.75, 0.9
# Numbers that are summed in one go; see ``running_total``.
SUM_BLOCK = 256


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def running_total(values: Column) -> Column:
    """Sums of the first 1, 2, ... numbers of an array; in blocks, as every step copies the sums before it."""
    def totals(numbers: Column, start: Column) -> Column:
        done = F.aggregate(numbers, F.array(start), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))
        return F.slice(done, 2, F.size(numbers))

    last = F.greatest(F.ceil(F.size(values) / SUM_BLOCK) - 1, F.lit(0)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(values, b * SUM_BLOCK + 1, F.lit(SUM_BLOCK)))
    sums = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, n: total + n))
    before = F.concat(F.array(F.lit(0)), totals(sums, F.lit(0)))
    return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), totals))


def _split(df: DataFrame, text: str, pattern: Column, when: Column, name: str) -> DataFrame:
    """Add ``name``: a struct of the matches in a text column, and of the ``pieces`` around them."""
    none = F.array().cast("array<string>")
    matches, pieces = free_name(df, "matches"), free_name(df, "pieces")
    df = df.withColumn(matches, F.when(when, F.regexp_extract_all(text, pattern, 0)).otherwise(none))
    df = df.withColumn(pieces, F.when(F.size(matches) > 0, F.split(text, pattern, -1)).otherwise(F.array(text)))
    return df.withColumn(name, F.struct(F.col(matches).alias("matches"), F.col(pieces).alias("pieces"))).drop(matches, pieces)


def _spans(parts: str, kind: str) -> Column:
    """Array of (start, kind, end) in code points, of the valid matches; ``kind`` is an index into KINDS."""
    matches = F.col(f"{parts}.matches")
    lengths = F.zip_with(F.slice(f"{parts}.pieces", 1, F.size(matches)), matches, lambda p, m: F.length(p) + F.length(m))
    spans = F.zip_with(matches, running_total(lengths), lambda m, end: F.when(_valid(kind, m), F.struct(
        (end - F.length(m)).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))))
    return F.when(F.size(matches) > 0, F.filter(spans, lambda s: s.isNotNull())).otherwise(
        F.array().cast("array<struct<start: int, kind: int, end: int>>"))


def _replaced(parts: str, replacement) -> Column:
    """The text with ``replacement(match)`` in place of every match."""
    matches = F.concat(F.transform(f"{parts}.matches", replacement), F.array(F.lit("")))
    return F.array_join(F.flatten(F.zip_with(f"{parts}.pieces", matches, lambda piece, match: F.array(piece, match))), "")


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ",")


def identifier_terms(docs: DataFrame) -> DataFrame:
    """(identifier, term, documents, contexts, identifier_documents) of words that often stand by an identifier.

    ``documents`` counts the rows where the word is in the identifier's context, ``contexts``
    the different contexts, at least MIN_CONTEXTS. Only hashes of identifiers leave their text.
    """
    any_kind = F.lit("|".join(f"(?:{p})" for p in PATTERNS.values()))
    parts = _split(docs.select(row_key("doc_id", "text").alias("row"), "text"), "text", any_kind,
                   F.col("text").rlike("[0-9@]"), "parts").where("size(parts.matches) > 0").select("row", "parts")
    sides = parts.select("row", F.explode(F.filter(F.transform("parts.matches", lambda m, i: F.struct(
        F.when(reduce(Column.__or__, [m.rlike(f"^(?:{p})$") & _valid(kind, m) for kind, p in PATTERNS.items()]),
               F.xxhash64(F.lower(F.regexp_replace(m, r"[\x20()-]", "")))).alias("identifier"),
        F.col("parts.pieces")[i].alias("left"), F.col("parts.pieces")[i + 1].alias("right"))),
        lambda s: s.identifier.isNotNull())).alias("side")).select("row", "side.*")
    # A word that the border of the context cuts is left out.
    left = F.when(F.length("left") > CONTEXT_CHARS, F.regexp_replace(F.right("left", F.lit(CONTEXT_CHARS)), r"^\p{L}+", "")
                  ).otherwise(F.col("left"))
    right = F.when(F.length("right") > CONTEXT_CHARS, F.regexp_replace(F.left("right", F.lit(CONTEXT_CHARS)), r"\p{L}+$", "")
                   ).otherwise(F.col("right"))
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.concat_ws(" ", left, right)), F.lit(TERM), 0))
    near = stored(sides.select("row", "identifier", words.alias("terms")).withColumn(
        "lowest", F.slice(F.sort_array(F.transform("terms", lambda t: F.xxhash64(t))), 1, 2)), "contexts")
    known = near.select("identifier", "row").distinct().groupBy("identifier").agg(F.count("*").alias("identifier_documents"))
    each = near.select("identifier", "row", "lowest", F.explode("terms").alias("term")).withColumn(
        "context", F.when(F.get("lowest", F.lit(0)) == F.xxhash64("term"), F.get("lowest", F.lit(1))).otherwise(
            F.get("lowest", F.lit(0))))
    often = (each.select("identifier", "term", "context").distinct().groupBy("identifier", "term")
             .agg(F.count("*").alias("contexts")).where(F.col("contexts") >= MIN_CONTEXTS))
    rows = each.select("identifier", "term", "row").distinct().groupBy("identifier", "term").agg(F.count("*").alias("documents"))
    return often.join(rows, ["identifier", "term"]).join(known.hint("rebalance"), "identifier")


def revealing_terms(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(terms, rows): the words that reveal an identifier, and the rows that hold them.

    ``terms`` has (term, disclosure): the largest share of an identifier's information
    that the word gives away, at least GENERALISE. ``rows`` has (row, terms), ``row`` being
    ``row_key("doc_id", "text")`` and ``terms`` an array of (term, disclosure).
    """
    words = docs.select(row_key("doc_id", "text").alias("row"), F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(TERM), 0))).alias("term"))
    # Counted before the join: a common word near a common identifier has very many rows, and reveals nothing.
    spread = words.groupBy("term").agg(F.count("*").alias("term_documents"))
    total = docs.count()
    disclosure = (F.log(total * F.col("documents") / F.col("identifier_documents") / F.col("term_documents"))
                  / F.log(total / F.col("identifier_documents")))
    terms = stored(identifier_terms(docs).join(spread, "term").groupBy("term").agg(F.max(disclosure).alias("disclosure"))
                   .where(F.col("disclosure") >= GENERALISE), "revealing_terms")
    rows = words.join(terms, "term").groupBy("row").agg(F.sort_array(F.collect_set(F.struct("term", "disclosure"))).alias("terms"))
    return terms, rows


def sanitise_documents(docs: DataFrame) -> DataFrame:
    """Add ``clean_text`` and a struct ``privacy`` to every row.

    Fields of ``privacy``: ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``n_term`` (long), ``base_spans`` (identifiers)
    and ``spans`` (with revealing words) as ``kind:start:end`` by start and kind, joined by commas; code
    points, end exclusive. In ``clean_text`` an identifier becomes its kind in angle brackets, a
    word its initial or ``<term>``. A null text counts as empty and stays null. Repeated rows get
    the same result. Input columns named like an added one are replaced.
    """
    docs = docs.drop("clean_text", "privacy")
    names = {n: free_name(docs, n) for n in ("body", "row", "terms", "blanked", "pattern", "clean", *KINDS)}
    body, terms, blanked, clean = (F.col(names[n]) for n in ("body", "terms", "blanked", "clean"))
    _, rows = revealing_terms(docs)
    df = docs.withColumn(names["row"], row_key("doc_id", "text")).join(
        rows.toDF(names["row"], names["terms"]), names["row"], "left")
    df = df.withColumn(names["body"], F.coalesce("text", F.lit("")))
    for kind, pattern in PATTERNS.items():
        df = _split(df, names["body"], F.lit(pattern), F.contains(body, F.lit(MARKS[kind])), names[kind])
    # Words inside an identifier are no terms of their own: blanks take its place.
    any_kind = "|".join(f"(?:{p})" for p in PATTERNS.values())
    df = _split(df, names["body"], F.lit(any_kind), terms.isNotNull(), names["blanked"])
    df = df.withColumn(names["blanked"], _replaced(names["blanked"], lambda m: F.repeat(F.lit(" "), F.length(m))))
    df = df.withColumn(names["pattern"], F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(
        F.transform(terms, lambda t: t.term), "|"), F.lit(r")(?!\p{L})")))
    df = _split(df, names["blanked"], F.col(names["pattern"]), terms.isNotNull(), names["term"])
    df = df.withColumns({names[kind]: _spans(names[kind], kind) for kind in KINDS})
    base = F.sort_array(F.concat(*[names[kind] for kind in PATTERNS]))
    df = df.withColumn("privacy", F.struct(
        *[F.size(names[kind]).cast("long").alias(f"n_{kind}") for kind in KINDS], _joined(base).alias("base_spans"),
        _joined(F.sort_array(F.concat(*[names[kind] for kind in KINDS]))).alias("spans")))
    df = df.withColumn(names["clean"], body)
    for kind, pattern in PATTERNS.items():
        df = _split(df, names["clean"], F.lit(pattern), F.contains(clean, F.lit(MARKS[kind])), names[kind])
        df = df.withColumn(names["clean"], _replaced(names[kind], lambda m: F.when(_valid(kind, m), f"<{kind}>").otherwise(m)))
    df = _split(df, names["clean"], F.col(names["pattern"]), terms.isNotNull(), names["term"])
    df = df.withColumn(names["clean"], _replaced(names["term"], lambda m: F.when(
        F.exists(terms, lambda t: (t.term == F.lower(m)) & (t.disclosure >= REMOVE)), "<term>").otherwise(
            F.concat(F.left(m, F.lit(1)), F.lit(".")))))
    return df.withColumn("clean_text", F.when(F.col("text").isNotNull(), clean)).select(*docs.columns, "clean_text", "privacy")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts per pattern, a digest of the pattern spans, and all spans."""
    found = sanitise_documents(documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("doc_id", *[f"privacy.n_{kind}" for kind in PATTERNS], F.sha2("privacy.base_spans", 256).alias(
        "base_sha256"), "privacy.spans", "privacy.n_term")
