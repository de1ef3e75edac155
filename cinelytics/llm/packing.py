"""Pack training examples into sequences under limits on tokens, segments and loss-bearing tokens."""

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .common import documents
from .tokens import tiktoken_encoding, token_ids

MAX_TOKENS = 2048
MAX_SEGMENTS = 64
END_ID = 1
# Examples packed together; sequences never mix blocks.
BLOCK_EXAMPLES = 8192


def pack_block(needs: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, place) of each example by the dot-product heuristic.

    ``needs`` has a row per example and a column per limit. The open sequence takes,
    among the examples that fit, the one whose needs point most along what is left of
    its limits; once none fits, the next sequence opens. ``place`` counts the examples
    of a sequence from 0.
    """
    share = needs / limits
    order = np.argsort(-share.sum(axis=1), kind="stable")
    needs, share = needs[order], share[order]
    sequence, place = np.zeros(len(needs), dtype=np.int64), np.zeros(len(needs), dtype=np.int64)
    waiting, opened = np.arange(len(needs)), 0
    while len(waiting):
        left, taken = limits.copy(), 0
        while True:
            fits = np.flatnonzero((needs[waiting] <= left).all(axis=1))
            if not len(fits):
                break
            pick = fits[np.argmax(share[waiting[fits]] @ (left / limits))]
            chosen = waiting[pick]
            sequence[chosen], place[chosen] = opened, taken
            left, taken = left - needs[chosen], taken + 1
            waiting = np.delete(waiting, pick)
        if not taken:
            raise ValueError("an example exceeds the limits of a sequence")
        opened += 1
    back = np.argsort(order)
    return sequence[back], place[back]


def pack_examples(examples: DataFrame, max_tokens: int = MAX_TOKENS, max_segments: int = MAX_SEGMENTS,
                  max_loss_tokens: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (long) to every example.

    ``examples`` needs the columns ``length`` and ``loss_tokens`` (null counts as 0); all
    others are kept, and input columns named like an added one are replaced. Each sequence
    holds at most ``max_tokens`` tokens, ``max_segments`` examples and ``max_loss_tokens``
    tokens that bear loss (default: no further limit). An example that exceeds a limit by
    itself raises an error. Examples are dealt evenly and packed in blocks of bounded size.
    """
    limits = np.array([max_tokens, max_segments, max_loss_tokens or max_tokens], dtype=np.float64)
    kept = examples.drop("sequence_id", "offset")
    schema = T.StructType([*kept.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        next_id = TaskContext.get().partitionId() << 40
        for rows in _blocks(batches, BLOCK_EXAMPLES):
            length = rows["length"].fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            loss = rows["loss_tokens"].fill_null(0).to_numpy(zero_copy_only=False)
            sequence, place = pack_block(np.stack([length, np.ones(len(length)), loss], axis=1).astype(float), limits)
            order = np.lexsort((place, sequence))
            ends = np.cumsum(length[order])
            first = np.r_[True, np.diff(sequence[order]) > 0]
            before = ends - length[order]
            offset = np.empty(len(length), dtype=np.int64)
            offset[order] = before - np.repeat(before[first], np.diff(np.r_[np.flatnonzero(first), len(order)]))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(sequence + next_id), pa.array(offset)],
                                             names=[*rows.schema.names, "sequence_id", "offset"])
            next_id += int(sequence.max()) + 1

    return kept.hint("rebalance").mapInArrow(packed, schema)


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``size``, the last one smaller."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while sum(map(len, held)) + len(batch) >= size:
            cut = size - sum(map(len, held))
            yield pa.concat_batches([*held, batch[:cut]])
            held, batch = [], batch[cut:]
        if len(batch):
            held.append(batch)
    if held:
        yield pa.concat_batches(held)


def document_pieces(docs: DataFrame, ranks_file: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID,
                    with_ids: bool = False) -> DataFrame:
    """Token ids of each whole text, cut into pieces of ``max_tokens``; the last one is shorter.

    Columns: doc_id, start (ids of the document before the piece), length, ids_crc32 (of the
    ids as little-endian unsigned 32-bit numbers), doc_tokens (of the whole document, with
    the closing ``end_id``), loss_tokens (all ids but the first, which nothing predicts) and,
    if asked for, ids. A null text counts as empty and yields its end id alone.
    """
    numbers = ("start", "length", "ids_crc32", "doc_tokens", "loss_tokens")
    schema = T.StructType([docs.schema["doc_id"], *[T.StructField(n, T.LongType()) for n in numbers]])
    if with_ids:
        schema.add("ids", T.ArrayType(T.IntegerType()))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken_encoding(ranks_file)
        for batch in batches:
            source, rows, cut = [], [], []
            for at, text in enumerate(batch["text"]):
                ids = token_ids(text.as_py(), encoding, end_id)
                for start in range(0, len(ids), max_tokens):
                    piece = ids[start:start + max_tokens]
                    source.append(at)
                    rows.append((start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), len(ids), len(piece) - 1))
                    if with_ids:
                        cut.append(piece)
            columns = [batch["doc_id"].take(pa.array(source, pa.int64())),
                       *[pa.array(c) for c in np.array(rows, dtype=np.int64).reshape(-1, len(numbers)).T]]
            if with_ids:
                ends = np.cumsum([0, *map(len, cut)], dtype=np.int32)
                flat = np.concatenate(cut).astype(np.int32) if cut else np.empty(0, np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def pack_documents(docs: DataFrame, ranks_file: str, with_ids: bool = False) -> DataFrame:
    """The pieces of all documents with the sequence and the offset in it that each is packed to."""
    return pack_examples(document_pieces(docs, ranks_file, with_ids=with_ids)).drop("loss_tokens")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(documents(spark, tables_dir), ranks_file)
