import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinelytics.llm import packing

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_pieces_hold_every_id_once_and_fit(spark):
    texts = [None, "", "A b's  c\n\n d", "née 漢字 " * 1500, "word " * 5000, "x", "a<|endoftext|>b <|endoftext|>"] + [f"text {i} " * (i % 90) for i in range(300)]
    rows = [(i if i != 5 else None, t, i) for i, t in enumerate(texts)] + [(2, texts[2], 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    found = packing.pack_documents(docs, RANKS, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r["doc_id"]].append((r["start"], r["ids"], r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], dtype="<u4").tobytes()) and r["length"] == len(r["ids"])
    for i, text in enumerate(texts):
        if i not in (2, 5):
            ids = [x for _, part, _ in sorted(pieces[i]) for x in part]
            assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
            assert all(total == len(ids) for *_, total in pieces[i])
    assert len(pieces[2]) == 2 and len(pieces[None]) == 1
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048 and len(parts) <= packing.MAX_SEGMENTS
    assert sum(r["length"] for r in found) > 0.9 * 2048 * (len(sequences) - 1)


def test_all_limits_hold(spark):
    rows = [(i, 10 + i % 50, i % 40, "keep") for i in range(500)]
    examples = spark.createDataFrame(rows, "id int, length int, loss_tokens int, sequence_id string")
    totals = defaultdict(lambda: np.zeros(3))
    for r in packing.pack_examples(examples, max_tokens=200, max_segments=4, max_loss_tokens=60).collect():
        totals[r["sequence_id"]] += (r["length"], 1, r["loss_tokens"])
    assert sum(t[1] for t in totals.values()) == 500
    assert all((t <= (200, 4, 60)).all() for t in totals.values())


def test_too_large_an_example_is_refused():
    with pytest.raises(ValueError, match="exceeds"):
        packing.pack_block(np.array([[300.0, 1, 0]]), np.array([200.0, 4, 60]))


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
