"""Byte-level BPE token ids of texts, from public vocabulary files."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

# Splits text as the byte-level BPE vocabularies expect; possessive runs spare backtracking.
SPLIT_PATTERN = (r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s""")


@lru_cache(maxsize=4)
def tiktoken_encoding(ranks_file: str):
    """The encoding of a ``.tiktoken`` rank file, kept per worker process.

    Added tokens, such as ``<|endoftext|>``, come from the ``.json`` tokenizer of the same
    name beside it.
    """
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as tokenizer:
        added = {token["content"]: token["id"] for token in json.load(tokenizer)["added_tokens"]}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def token_ids(text: str | None, encoding, end_id: int):
    """Ids of the whole text, then ``end_id``, as unsigned 32-bit numbers.

    An added token spelled out in the text gets its own id.
    """
    import numpy as np

    ids = encoding.encode_to_numpy(text, allowed_special="all") if text else np.empty(0, np.uint32)
    return np.append(ids, np.uint32(end_id))
