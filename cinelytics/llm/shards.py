"""Write token sequences as fixed-stride binary shards in a keyed, repeatable training order.

Every sequence gets a slot in one global order by a keyed permutation, without sorting
by random numbers. Shards hold equal runs of slots and records of equal length, so a
reader finds any training step by arithmetic and can resume there.
"""

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir, shuffles_removed_early
from .common import documents, stored
from .tokens import tiktoken_encoding, token_ids

SEQUENCE_IDS = 2048
END_ID = 1
ID_TYPE = np.dtype("<u2")
# A zero id closes each record: Spark's text writer puts it between rows.
RECORD_END = "\0" * ID_TYPE.itemsize
SHARD_SEQUENCES = 8192
# Runs of shards that are written one after another, so that disk never holds a shuffled copy of all sequences.
PASSES = 3
ROUNDS = 6


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0..size-1: a Feistel network on an even number of bits, walked until inside."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    round_keys = [np.uint64(zlib.crc32(f"{key}:{r}".encode())) for r in range(ROUNDS)]

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for round_key in round_keys:
            mixed = (right ^ round_key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return left << half | right

    slots = network(index.astype(np.uint64))
    while (outside := slots >= size).any():
        slots[outside] = network(slots[outside])
    return slots.astype(np.int64)


def token_sequences(docs: DataFrame, ranks_file: str, sequence_ids: int = SEQUENCE_IDS,
                    end_id: int = END_ID) -> DataFrame:
    """(part, at, n_ids, ids_crc32, ids): the documents' ids end to end, cut to equal length.

    ``ids`` are unsigned 16-bit numbers. Each task cuts its own stream; its last sequence is
    filled up with zeros after ``n_ids``. A null text counts as empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoding, part, at = tiktoken_encoding(ranks_file), TaskContext.get().partitionId(), 0
        rest = np.empty(0, ID_TYPE)

        def rows(ids: np.ndarray, filled: int) -> pa.RecordBatch:
            records = [r.tobytes() for r in ids.reshape(-1, sequence_ids)]
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part] * len(records), pa.int32()), "at": pa.array(range(at, at + len(records)), pa.int64()),
                "n_ids": pa.array([filled] * len(records), pa.int32()),
                "ids_crc32": pa.array([zlib.crc32(r) for r in records], pa.int64()), "ids": pa.array(records, pa.binary())})

        for batch in batches:
            stream = np.concatenate([rest, *[token_ids(t.as_py(), encoding, end_id).astype(ID_TYPE) for t in batch["text"]]])
            whole = len(stream) // sequence_ids * sequence_ids
            yield rows(stream[:whole], sequence_ids)
            at, rest = at + whole // sequence_ids, stream[whole:]
        if len(rest):
            yield rows(np.pad(rest, (0, sequence_ids - len(rest))), len(rest))

    return docs.select("text").mapInArrow(cut, "part int, at long, n_ids int, ids_crc32 long, ids binary")


def write_shards(sequences: DataFrame, path: str, key: int = 0, shard_sequences: int = SHARD_SEQUENCES,
                 sequence_ids: int = SEQUENCE_IDS) -> DataFrame:
    """Write ``sequences`` (see ``token_sequences``) below ``path``; return where each one went.

    Folder ``shard=S`` holds one file with the slots from ``S * shard_sequences`` on, in order;
    a record is the ids and one zero id. Returns (slot, shard, byte_start, n_ids, ids_crc32)
    per sequence. ``sequences`` must come from stored files, as it is read more than once.
    """
    size = sequences.count()
    parts = sequences.groupBy("part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), size, key))

    # One row per task that cut sequences, so small enough to broadcast.
    placed = sequences.join(F.broadcast(parts.select("part", before.alias("before"))), "part").withColumn(
        "slot", slot(F.col("before") + F.col("at"))).withColumn("shard", F.expr(f"slot div {shard_sequences}"))
    shards = max(1, -(-size // shard_sequences))
    run = -(-shards // PASSES)
    with shuffles_removed_early(sequences.sparkSession):
        for first in range(0, shards, run):
            # The session sets the number of partitions; each writes its range of shards one after another.
            (placed.where(F.col("shard").between(first, first + run - 1)).select("shard", "slot", "ids")
             .repartitionByRange("shard").sortWithinPartitions("shard", "slot").select(F.col("ids").cast("string"), "shard")
             .write.mode("append" if first else "error").partitionBy("shard").option("lineSep", RECORD_END).text(path))
    stride = F.lit(sequence_ids * ID_TYPE.itemsize + len(RECORD_END))
    return placed.select("slot", "shard", (F.col("slot") % shard_sequences * stride).alias("byte_start"), "n_ids",
                         "ids_crc32")


def read_shards(spark: SparkSession, path: str, first_slot: int = 0, shard_sequences: int = SHARD_SEQUENCES,
                sequence_ids: int = SEQUENCE_IDS) -> DataFrame:
    """(slot, ids) of all sequences from ``first_slot`` on, as ``write_shards`` wrote them with the same sizes.

    Earlier shards aren't opened, so training can resume at any step. ``ids`` has ``sequence_ids`` numbers,
    zeros at the end of a sequence that was filled up. Each shard's rows come in order.
    """
    stride = sequence_ids * ID_TYPE.itemsize + len(RECORD_END)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                table = np.frombuffer(content.as_buffer(), dtype=np.uint8).reshape(-1, stride)
                slots = shard * shard_sequences + np.arange(len(table))
                table, slots = table[slots >= first_slot], slots[slots >= first_slot]
                ids = np.ascontiguousarray(table[:, :-len(RECORD_END)]).view(ID_TYPE).astype(np.int32)
                ends = np.arange(len(ids) + 1, dtype=np.int32) * sequence_ids
                yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(ids.ravel()))],
                                                 names=["slot", "ids"])

    files = spark.read.format("binaryFile").load(path)
    return files.where(F.col("shard") >= first_slot // shard_sequences).select("shard", "content").mapInArrow(
        records, "slot long, ids array<int>")


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenise all documents, write them as shards in training order, and list every sequence's place."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    sequences = stored(token_sequences(documents(spark, tables_dir), ranks_file), "sequences")
    return write_shards(sequences, f"{new_run_dir(spark, 'shards')}/shards")
