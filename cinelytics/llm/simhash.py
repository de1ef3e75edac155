"""Near-duplicate documents by SimHash, with pigeonring filtering of the candidates.

A fingerprint is cut into ``max_bits + 1`` segments on a ring. If two fingerprints
differ in at most ``max_bits`` bits, then from some segment on every chain of
consecutive segments holds fewer differences than segments: none in the first, at
most one in the first two, and so on. The first segment and one half of the second
are therefore equal and serve as join keys; the rest of the chain prunes candidates
step by step, and its last step is the full distance.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import component_roots
from .common import documents, free_name, row_key, stored

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
# Shingles whose bits are counted at once, and fingerprints of one key compared in one task.
SHINGLE_BLOCK = 1 << 15
KEY_BLOCK = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash; zero for a text without words."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    shingles, digest = len(words) - size + 1, xxhash.xxh64_intdigest
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, shingles, SHINGLE_BLOCK):
        stop = min(at + SHINGLE_BLOCK, shingles)
        starts = [ends[at - 1] if at else 0, *ends[at:stop - 1]]
        hashes = np.array([digest(joined[a:b - 1], HASH_SEED)
                           for a, b in zip(starts, ends[at + size - 1:stop + size - 1])], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > shingles, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (long) to every row, from its whole ``text``."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", simhash("text"))


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, number of bits) of each segment."""
    cuts = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _keys(max_bits: int) -> list:
    """Key columns (start, half, value): the start segment with one half of the segment after it."""
    parts, keys = segments(max_bits), []
    for start, (at, width) in enumerate(parts):
        after, wide = parts[(start + 1) % len(parts)]
        for half, (first, bits) in enumerate(((after, wide // 2), (after + wide // 2, wide - wide // 2))):
            value = [F.shiftrightunsigned("fingerprint", b).bitwiseAND((1 << n) - 1) for b, n in ((at, width), (first, bits))]
            keys.append(F.struct(F.lit(start).alias("start"), F.lit(half).alias("half"),
                                 (F.shiftleft(value[0], bits) + value[1]).alias("value")))
    return keys


def chained(left: np.ndarray, right: np.ndarray, start: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs keep every chain from segment ``start`` on within its budget."""
    masks = np.array([((1 << n) - 1) << b for b, n in segments(max_bits)], dtype=np.uint64)
    differ, alive = left ^ right, np.arange(len(left))
    total = np.zeros(len(left), dtype=np.int64)
    for step in range(len(masks)):
        total = total + np.bitwise_count(differ[alive] & masks[(start[alive] + step) % len(masks)])
        within = total * len(masks) <= (step + 1) * max_bits
        alive, total = alive[within], total[within]
    kept = np.zeros(len(left), dtype=bool)
    kept[alive] = True
    return kept


def _group_links(prints: np.ndarray, start: int, max_bits: int) -> list[tuple[np.ndarray, int]]:
    """Links that join each component within one key's fingerprints to its first member."""
    links, left = [], prints
    while len(left):
        root, left, frontier = left[0], left[1:], [left[0]]
        while frontier and len(left):
            at = frontier.pop()
            near = chained(left, np.full(len(left), at), np.full(len(left), start), max_bits)
            if near.any():
                links.append((left[near], root))
                frontier.extend(left[near])
                left = left[~near]
    return links


def _linked(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links among rows sorted by key: few rows of a key by shifted comparison, many by component."""
    prints = rows["fingerprint"].to_numpy().view(np.uint64)
    start, group = rows["start"].to_numpy(), rows["group"].to_numpy()
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    size = np.diff(np.r_[first, len(group)])
    found = []
    for at, n in zip(first[size > 16], size[size > 16]):
        found += [(near, np.full(len(near), root, dtype=np.uint64))
                  for near, root in _group_links(np.unique(prints[at:at + n]), start[at], max_bits)]
    small = np.repeat(size <= 16, size)
    prints, start, group = prints[small], start[small], group[small]
    for shift in range(1, 16):
        same = np.flatnonzero(group[shift:] == group[:-shift])
        if not len(same):
            break
        near = same[chained(prints[same], prints[same + shift], start[same], max_bits)]
        found.append((prints[near + shift], prints[near]))
    a, b = (np.concatenate([f[i] for f in found]) if found else np.empty(0, np.uint64) for i in (0, 1))
    return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)}).drop_duplicates()


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) that connect all distinct fingerprints within ``max_bits`` bits of each other.

    Not every such pair is returned: fingerprints that share a key are joined to one of
    their component, so a large group of near copies yields about one link a member.
    A key with more than ``KEY_BLOCK`` fingerprints is compared block against block.
    """
    keyed = prints.select("fingerprint", F.explode(F.array(*_keys(max_bits))).alias("key")).select(
        "fingerprint", "key.start", F.xxhash64("key").alias("key"))
    blocks = keyed.groupBy("key").agg(F.ceil(F.count("*") / KEY_BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    dealt = keyed.join(blocks, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks")).withColumn(
        "other", F.explode(F.expr("sequence(0, blocks - 1)")))
    grouped = dealt.select("fingerprint", "start",
                           F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []
        for batch in batches:
            last = batch["group"].iloc[-1] if len(batch) else None
            ends = int(np.searchsorted(batch["group"].to_numpy(), last)) if len(batch) else 0
            if ends or (rest and len(batch) and rest[0]["group"].iloc[-1] != last):
                yield _linked(pd.concat([*rest, batch.iloc[:ends]]), max_bits)
                rest = []
            rest.append(batch.iloc[ends:])
        if rest:
            yield _linked(pd.concat(rest), max_bits)

    return grouped.repartition("group").sortWithinPartitions("group").mapInPandas(link, "a long, b long")


def _components(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """(doc_id, row, fingerprint, component_id, first_row) of every row.

    ``row`` is ``row_key("doc_id", "text")``, and ``first_row`` that of the component's first row:
    the one with the smallest id, nulls last.
    """
    keyed = docs.select("doc_id", row_key("doc_id", "text").alias("row"), "text")
    prints = stored(with_fingerprints(keyed, shingle_words).drop("text"), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    distinct = stored(prints.groupBy("fingerprint").agg(first), "distinct_fingerprints")
    roots = component_roots(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    member = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = member.groupBy("root").agg(F.min("first").alias("named")).hint("rebalance")
    components = member.join(named, "root").select(
        "fingerprint", F.col("named.doc_id").alias("component_id"), F.col("named.row").alias("first_row")).hint("rebalance")
    return prints.join(components, "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row; other columns are left out.

    Fingerprints link at ``max_bits`` or fewer differing bits, and links chain. The
    component is named by its smallest doc_id (null if all are null). Texts that are null
    or hold no words have fingerprint zero and are linked like any others.
    """
    return _components(docs, shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The row of each component's smallest doc_id, with all columns.

    Every component so keeps one text, also where its ids are null or shared with other
    texts. Rows that repeat both id and text can't be told apart and stay or go together.
    """
    row = free_name(docs, "row")
    components = _components(docs, shingle_words, max_bits)
    dropped = components.where("row <> first_row").select(F.col("row").alias(row)).distinct()
    return docs.withColumn(row, row_key("doc_id", "text")).join(dropped.hint("shuffle_hash"), row, "left_anti").select(*docs.columns)


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    groups = near_duplicate_groups(documents(spark, tables_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
