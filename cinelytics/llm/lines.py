"""Line deduplication across documents: equal lines, and lines that differ by one word.

Two lines within one word of each other become equal when the right word is taken out
of one or both. Each line therefore offers all its variants with one word deleted as
hashed keys; where keys are equal the true distance is checked, and the line of the
earliest document stays. Lines that share neither half with another line can't be
within one word of any, so only the others offer variants.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, free_name, row_key, stored

# One changed word in this many leaves lines four fifths alike; shorter lines must be equal.
MIN_WORDS = 5
# Stands for a missing doc_id: such documents come after all others.
NO_ID = (1 << 63) - 1
# Modulus and base of the hash that drops one word from a line without hashing the rest again.
PRIME, BASE = (1 << 61) - 1, 0x1F0A3B5C7D9E2B47


def half_keys(words: list[str]) -> list[int]:
    """Keys of which two lines within one word of each other share at least one.

    If ``c`` is the word count of the shorter line, the one changed word leaves either the
    first ``c // 2`` or the last ``c - c // 2`` words alike. The longer line may have one
    word more, so a line gives the keys for its own count and for one less.
    """
    import xxhash

    keys, digest = [], xxhash.xxh64_intdigest
    for count in (len(words), len(words) - 1):
        half = count // 2
        keys += [digest(" ".join(words[:half]), 2 * count), digest(" ".join(words[len(words) - count + half:]), 2 * count + 1)]
    return keys


def deletion_keys(words: list[str]) -> list[int]:
    """Hash of the whole line, then of the line without its first word, without its second, and so on."""
    import xxhash

    values = [xxhash.xxh64_intdigest(w) % PRIME for w in words]
    after, power = [0], [1]
    for value in reversed(values):
        after.append((after[-1] + value * power[-1]) % PRIME)
        power.append(power[-1] * BASE % PRIME)
    keys, before = [after[-1]], 0
    for at, value in enumerate(values):
        rest = len(values) - at - 1
        keys.append((before * power[rest] + after[rest]) % PRIME)
        before = (before * BASE + value) % PRIME
    return keys


def one_word_apart(a: list[str], b: list[str]) -> bool:
    """Whether the lines are equal but for one word inserted, deleted or replaced."""
    shorter, start, end = min(len(a), len(b)), 0, 0
    while start < shorter and a[start] == b[start]:
        start += 1
    while end < shorter - start and a[-1 - end] == b[-1 - end]:
        end += 1
    return max(len(a), len(b)) - start - end <= 1


def document_lines(docs: DataFrame) -> DataFrame:
    """(doc, row, pos, again, line, halves): every line with a word, compared in lower case without extra spaces.

    ``row`` is ``row_key("doc_id", "text")``, ``pos`` the line's number from 0, ``again`` true if
    an earlier line of the row is equal, ``halves`` null for lines under ``MIN_WORDS`` words.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            source, pos, again, line, halves, ends = [], [], [], [], [], [0]
            for at, text in enumerate(batch["text"].to_pylist()):
                seen = set()
                for number, words in enumerate(map(str.split, text.lower().split("\n"))):
                    if words:
                        key = xxhash.xxh64_intdigest(" ".join(words))
                        source.append(at)
                        pos.append(number)
                        again.append(key in seen)
                        line.append(key)
                        seen.add(key)
                        if len(words) >= MIN_WORDS:
                            halves += half_keys(words)
                        ends.append(len(halves))
            rows = pa.array(source, pa.int64())
            signed = [pa.array(np.array(x, dtype=np.uint64).view(np.int64)) for x in (line, halves)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc"].take(rows), batch["row"].take(rows), pa.array(pos, pa.int32()), pa.array(again, pa.bool_()),
                 signed[0], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), signed[1])],
                names=["doc", "row", "pos", "again", "line", "halves"])

    rows = docs.where("text is not null").select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc"),
                                                 row_key("doc_id", "text").alias("row"), "text")
    return rows.mapInArrow(split, "doc long, row long, pos int, again boolean, line long, halves array<long>")


def near_earlier_lines(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """(line): the lines that are one word apart from a line of an earlier document.

    ``distinct`` has (line, doc, place, halves): each different line with its earliest
    document and ``xxhash64(row, pos)`` of one place where it stands.
    """
    halves = distinct.select("line", F.posexplode("halves").alias("half", "key"))
    common = halves.groupBy("key").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b").select("key")
    candidates = halves.join(common.hint("rebalance"), "key").groupBy("line").agg(
        F.bool_or(F.col("half") % 2 == 0).alias("head"), F.bool_or(F.col("half") % 2 == 1).alias("tail"))
    places = distinct.join(candidates, "line").select("line", "doc", "place", "head", "tail")

    @F.pandas_udf("struct<words: array<string>, keys: array<long>>")
    def variants(texts: pd.Series) -> pd.DataFrame:
        words = [t.lower().split() for t in texts]
        return pd.DataFrame({"words": words, "keys": [deletion_keys(w) for w in words]})

    texts = docs.where("text is not null").select(row_key("doc_id", "text").alias("row"), F.posexplode(F.split("text", "\n")))
    texts = texts.select(F.xxhash64("row", "pos").alias("place"), F.col("col").alias("text"))
    found = (texts.join(places.hint("shuffle_hash"), "place").groupBy("line", "doc", "head", "tail")
             .agg(F.first("text").alias("text")).withColumn("v", variants("text")))
    found = stored(found.select("line", "doc", "head", "tail", "v.*"), "line_variants")

    # Equal after losing the same word: one word replaced. Equal to a whole line after losing one: one inserted.
    # A line whose first half others share differs from them in the second, and the other way round.
    each = found.select("line", "doc", "head", "tail", F.expr("(size(words) - 1) div 2 + 1 as middle"), F.posexplode("keys"))
    each = each.where("pos = 0 or (head and pos >= middle) or (tail and pos <= middle)")
    sides = F.when(F.col("pos") == 0, F.array(F.struct(F.lit("whole").alias("side"), F.col("col").alias("key")))).otherwise(
        F.array(F.struct(F.lit("same").alias("side"), F.xxhash64("col", "pos").alias("key")),
                F.struct(F.lit("less").alias("side"), F.col("col").alias("key"))))
    offers = each.select("line", "doc", F.explode(sides).alias("offer")).select("line", "doc", "offer.*")
    first = offers.groupBy("key").agg(
        *[f(F.when(F.col("side") == side, F.col("doc"))).alias(f"{name}_{side}")
          for side in ("same", "whole", "less") for name, f in (("first", F.min), ("last", F.max))],
        *[F.min_by("line", F.when(F.col("side") == side, F.col("doc"))).alias(side) for side in ("same", "whole", "less")])
    first = first.where("first_same < last_same or first_whole < last_less or first_less < last_whole")
    partner = {"same": "same", "whole": "less", "less": "whole"}
    earlier = [F.when((F.col("side") == side) & (F.col(f"first_{other}") < F.col("doc")), F.col(other))
               for side, other in partner.items()]
    pairs = offers.join(first.hint("rebalance"), "key").select("line", F.coalesce(*earlier).alias("other"))
    pairs = pairs.where("other is not null").distinct()

    @F.pandas_udf("boolean")
    def near(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([one_word_apart(list(a), list(b)) for a, b in zip(left, right)], dtype=bool)

    words = found.select("line", "words")
    both = pairs.join(words, "line").join(words.toDF("other", "other_words"), "other")
    return both.where(near("words", "other_words")).select("line").distinct()


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """Take repeated lines out of ``text``; all rows stay, with ``removed_lines`` (int) added.

    A line goes if an earlier line of its own text or any document with a smaller doc_id
    has an equal one, or if a document with a smaller doc_id has one that is one word
    apart, both of at least ``MIN_WORDS`` words. Case and extra white space don't count.
    Lines without words stay. A null text stays null; rows without an id come after all
    others; rows that repeat an id are one document and take nothing from each other. An
    input column ``removed_lines`` is replaced.
    """
    each = stored(document_lines(docs), "lines")
    distinct = stored(each.groupBy("line").agg(
        F.min("doc").alias("doc"), F.max("doc").alias("last"), F.min_by(F.xxhash64("row", "pos"), "doc").alias("place"),
        F.first("halves").alias("halves")), "distinct_lines")
    near = near_earlier_lines(docs, distinct.where(F.size("halves") > 0)).withColumn("near", F.lit(True))
    repeated = distinct.select("line", F.col("doc").alias("first"), "last").join(near, "line", "left").where(
        "near or first < last")
    gone = each.where("again").select("row", "pos").unionByName(
        each.join(repeated.hint("rebalance"), "line").where("near or doc > first").select("row", "pos"))
    row, lines = free_name(docs, "row"), free_name(docs, "lines")
    gone = gone.groupBy("row").agg(F.collect_set("pos").alias("lines")).toDF(row, lines)
    left = F.filter(F.split("text", "\n"), lambda _, at: ~F.array_contains(lines, at))
    return docs.withColumn(row, row_key("doc_id", "text")).join(gone.hint("shuffle_hash"), row, "left").withColumns({
        "text": F.when(F.col(lines).isNull(), F.col("text")).otherwise(F.array_join(left, "\n")),
        "removed_lines": F.coalesce(F.size(lines), F.lit(0)),
    }).drop(row, lines)


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents have: doc_id, text, removed_lines."""
    return deduplicate_lines(documents(spark, tables_dir).select("doc_id", "text"))
