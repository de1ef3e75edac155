import glob
import os
import tempfile
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from cinelytics.llm import common, shards

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_permutation_covers_every_slot_and_depends_on_the_key():
    for size in (1, 2, 3, 17, 1000):
        assert sorted(shards.permuted(np.arange(size), size, 7)) == list(range(size))
    assert (shards.permuted(np.arange(1000), 1000, 7) != shards.permuted(np.arange(1000), 1000, 8)).any()


def test_shards_hold_all_ids_at_their_slots(spark):
    texts = [None, "", "née\n", "a<|endoftext|>b"] + [f"document {i} " * (i % 40) for i in range(400)]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, part int").repartition(5)
    sequences = common.stored(shards.token_sequences(docs, RANKS, sequence_ids=64), "sequences")
    path = tempfile.mkdtemp(prefix="shards-") + "/out"
    places = shards.write_shards(sequences, path, key=3, shard_sequences=10, sequence_ids=64).collect()
    assert sorted(r["slot"] for r in places) == list(range(len(places)))
    ids = []
    for r in places:
        (name,) = glob.glob(f"{path}/shard={r['shard']}/part-*")
        with open(name, "rb") as file:
            file.seek(r["byte_start"])
            record = file.read(128)
        assert zlib.crc32(record) == r["ids_crc32"] and r["byte_start"] == r["slot"] % 10 * 130
        ids += np.frombuffer(record, "<u2")[:r["n_ids"]].tolist()
    crc = {r["slot"]: r["ids_crc32"] for r in places}
    for first in (0, 37, len(places) - 1, len(places)):  # reading on from the middle of a shard, the last step, and the end
        rest = shards.read_shards(spark, path, first, shard_sequences=10, sequence_ids=64).collect()
        assert {r["slot"]: zlib.crc32(np.array(r["ids"], "<u2").tobytes()) for r in rest} == {
            s: c for s, c in crc.items() if s >= first}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = [i for t in texts for i in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]]
    assert sorted(ids) == sorted(expected)


def test_empty_table(spark):
    none = common.stored(shards.token_sequences(spark.createDataFrame([], "text string"), RANKS), "sequences")
    assert shards.write_shards(none, tempfile.mkdtemp(prefix="shards-") + "/out").count() == 0


def test_shards_are_written_in_passes(spark):
    docs = spark.createDataFrame([(f"document {i} " * 30,) for i in range(200)], "text string")
    sequences = common.stored(shards.token_sequences(docs, RANKS, sequence_ids=64), "sequences")
    path = tempfile.mkdtemp(prefix="shards-") + "/out"
    shards.write_shards(sequences, path, shard_sequences=10, sequence_ids=64)
    files = glob.glob(f"{path}/shard=*/part-*")
    # Files of one write share the id after the task's number.
    writes = Counter(os.path.basename(file).split("-", 2)[2].split(".")[0] for file in files)
    assert len(files) > 6 and max(writes.values()) <= -(-len(files) // shards.PASSES)
