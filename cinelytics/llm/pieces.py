"""Encode texts into SentencePiece vocabulary ids by the best total piece score, and decode them.

The best segmentation is a longest path, and longest paths over neighbouring stretches
of text combine by max-plus matrix products. A giant text is cut into chunks. For every
place where a piece may reach into a chunk and out of it again, a transfer matrix holds
the best score between them. A scan over the matrices gives the best score up to every
cut, from which each chunk is traced back by itself. Ordinary texts are cut at word
starts, where no piece can reach across, and each different word is encoded once. Scores
are whole numbers and ties go to the longer last piece, so both ways give the same ids.
"""

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, free_name

SPACE = "▁"
UNKNOWN, PADDING = -1, -2
# An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
ZIPF_SHIFT = 10.0
# Log-probabilities are rounded to this part of one, so that sums are exact in any order.
SCORE_STEPS = 1024
CHUNK_CHARS = 64
# Longer texts are cut into longer chunks, which need fewer matrices.
LONG_CHARS, LONG_CHUNK_CHARS = 4096, 512
GIANT_CHARS = 1 << 20
# Rows of one table of path scores, and words remembered by a worker.
BLOCK_ROWS = 2048
KNOWN_WORDS = 300_000
# Characters of ordinary texts that are encoded together.
TEXT_BLOCK = 1 << 21


def _log_probabilities(scores: dict[int, float]) -> dict[int, float]:
    """Scores as they are, or, where they only number the merges of a BPE model, by Zipf's law from that rank."""
    if any(score != int(score) for score in scores.values()):
        return scores
    total = sum(1 / (ZIPF_SHIFT - score) for score in scores.values())
    return {i: -math.log((ZIPF_SHIFT - score) * total) for i, score in scores.items()}


class Vocabulary:
    """Pieces of a ``.model`` file as a trie of arrays."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.texts = [model.IdToPiece(i).replace(SPACE, " ") for i in range(len(model))]
        usable = [i for i in range(len(model)) if not (model.IsByte(i) or model.IsControl(i) or model.IsUnknown(i))]
        self.bytes = {int(self.texts[i][3:5], 16): i for i in range(len(model)) if model.IsByte(i)}
        self.encoded = [b"" if model.IsControl(i) or model.IsUnknown(i) else text.encode() for i, text in enumerate(self.texts)]
        for value, i in self.bytes.items():
            self.encoded[i] = bytes([value])
        self.unknown_id = model.unk_id()
        self.longest = max(len(self.texts[i]) for i in usable)
        scores = {i: float(round(SCORE_STEPS * score))
                  for i, score in _log_probabilities({i: model.GetScore(i) for i in usable}).items()}
        self.unknown_score = min(scores.values()) - SCORE_STEPS * UNKNOWN_PENALTY
        # Whether a space can only begin a piece or follow other spaces, so that words are independent.
        self.splits = not any(" " in self.texts[i].lstrip(" ") for i in usable)
        children: dict[tuple[int, int], int] = {}
        piece, score = [UNKNOWN], [0.0]
        for i in usable:
            node = 0
            for char in self.texts[i]:
                node = children.setdefault((node, ord(char)), len(piece))
                if node == len(piece):
                    piece.append(UNKNOWN)
                    score.append(0.0)
            piece[node], score[node] = i, scores[i]
        keys = np.array([node << 21 | char for node, char in children], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.nodes = keys[order], np.array(list(children.values()))[order]
        self.piece, self.score = np.array(piece), np.array(score)

    def edges(self, codes: np.ndarray, starts: int) -> tuple[np.ndarray, np.ndarray]:
        """(score, piece) by length - 1, row and start, for pieces that start in the first ``starts`` columns.

        ``codes`` has a text per row; -1 fills rows up and matches a free piece of its own.
        """
        rows, width = codes.shape
        score = np.full((self.longest, rows, starts), -np.inf)
        piece = np.full((self.longest, rows, starts), UNKNOWN, dtype=np.int32)
        at = np.flatnonzero(codes[:, :starts].ravel() >= 0)
        row, start = np.divmod(at, starts)
        score[0][codes[:, :starts] >= 0] = self.unknown_score
        score[0][codes[:, :starts] < 0] = 0
        piece[0][codes[:, :starts] < 0] = PADDING
        node = np.zeros(len(at), dtype=np.int64)
        for length in range(self.longest):
            inside = start + length < width
            row, start, node = row[inside], start[inside], node[inside]
            key = node << 21 | np.maximum(codes[row, start + length], 0)
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[found] == key
            row, start, node = row[hit], start[hit], self.nodes[found[hit]]
            whole = self.piece[node] >= 0
            score[length, row[whole], start[whole]] = self.score[node[whole]]
            piece[length, row[whole], start[whole]] = self.piece[node[whole]]
        return score, piece

    def expand(self, pieces: np.ndarray, text: str) -> np.ndarray:
        """Final ids: no padding, and unknown characters as their UTF-8 bytes, or as the unknown id."""
        pieces = pieces[pieces != PADDING].astype(np.int32)
        if not (pieces == UNKNOWN).any():
            return pieces
        ids, at = [], 0
        for piece in pieces.tolist():
            if piece == UNKNOWN:
                ids += [self.bytes.get(b, self.unknown_id) for b in text[at].encode()] if self.bytes else [self.unknown_id]
                at += 1
            else:
                ids.append(piece)
                at += len(self.texts[piece])
        return np.array(ids, dtype=np.int32)


@lru_cache(maxsize=2)
def _vocabulary(model_file: str) -> tuple[Vocabulary, dict]:
    """The vocabulary and the words encoded so far, kept per worker process."""
    return Vocabulary(model_file), {}


def longest_paths(score: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(best, back): best score up to each column of each row, and the last piece's length.

    ``entry`` has the scores with which paths enter each of the first columns; where one of
    them stays the best, the length is 0.
    """
    longest, rows, starts = score.shape
    best = np.full((rows, starts + longest), -np.inf)
    best[:, :entry.shape[1]] = entry
    back = np.zeros(best.shape, dtype=np.int8)
    for end in range(1, best.shape[1]):
        for length in range(min(end, longest), max(0, end - starts), -1):
            through = best[:, end - length] + score[length - 1, :, end - length]
            better = through > best[:, end]
            best[better, end] = through[better]
            back[better, end] = length
    return best, back


def trace_back(piece: np.ndarray, back: np.ndarray, exit_: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pieces, ends, entry): each row's best path to column ``exit_``, row after row, and the column where it entered."""
    rows, at, steps = np.arange(len(exit_)), exit_.copy(), []
    while (on := back[rows, at] > 0).any():
        length = back[rows[on], at[on]].astype(np.int64)
        at[on] -= length
        steps.append((rows[on], piece[length - 1, rows[on], at[on]]))
    none = np.empty(0, np.int32)
    row, found = (np.concatenate([none, *[s[i] for s in steps[::-1]]]) for i in (0, 1))
    order = np.argsort(row, kind="stable")
    return found[order].astype(np.int32), np.cumsum(np.bincount(row, minlength=len(exit_))), at


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Max-plus products of two stacks of transfer matrices; associative."""
    return (left[:, :, :, None] + right[:, None, :, :]).max(axis=2)


def encode_chunked(vocabulary: Vocabulary, text: str, chunk: int | None = None) -> np.ndarray:
    """Ids of one text by a parallel scan over its chunks."""
    chunk = chunk or (CHUNK_CHARS if len(text) < LONG_CHARS else LONG_CHUNK_CHARS)
    reach = vocabulary.longest
    chunks = -(-len(text) // chunk)
    codes = np.full(chunks * chunk + reach, -1, dtype=np.int64)
    codes[:len(text)] = _codes(text)
    windows = np.lib.stride_tricks.sliding_window_view(codes, chunk + reach)[::chunk][:chunks]
    blocks = [slice(at, min(at + BLOCK_ROWS // reach, chunks)) for at in range(0, chunks, BLOCK_ROWS // reach)]
    single = np.where(np.eye(reach, dtype=bool), 0.0, -np.inf)
    transfer = np.empty((chunks, reach, reach))
    for block in blocks:
        score, _ = vocabulary.edges(windows[block], chunk)
        best, _ = longest_paths(np.repeat(score, reach, axis=1), np.tile(single, (score.shape[1], 1)))
        transfer[block] = best[:, chunk:chunk + reach].reshape(-1, reach, reach)
    step = 1
    while step < chunks:
        transfer[step:] = np.concatenate([combine(part, own) for part, own in zip(
            np.array_split(transfer[:-step], chunks // 1024 + 1), np.array_split(transfer[step:], chunks // 1024 + 1))])
        step *= 2
    # Scores of the best paths into each chunk, by the column they reach.
    entry = np.concatenate([single[:1], transfer[:-1, 0]])
    found: list[np.ndarray] = []
    leave = 0
    for block in reversed(blocks):
        score, piece = vocabulary.edges(windows[block], chunk)
        _, back = longest_paths(score, entry[block])
        # Each chunk is traced from every column where the text may leave it; the next chunk says which one counts.
        rows = np.repeat(np.arange(len(back)), reach)
        pieces, ends, into = trace_back(piece[:, rows], back[rows], chunk + np.tile(np.arange(reach), len(back)))
        starts = np.concatenate([[0], ends])
        for row in range(len(back) - 1, -1, -1):
            path = row * reach + leave
            found.append(pieces[starts[path]:starts[path + 1]])
            leave = into[path]
    return vocabulary.expand(np.concatenate(found[::-1]), text)


def encode_words(vocabulary: Vocabulary, words: list[str]) -> list[bytes]:
    """Ids of each word as 32-bit numbers, many words of similar length at a time."""
    ids: list = [None] * len(words)
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    while order:
        width = 4 * -(-len(words[order[0]]) // 4)
        if width > CHUNK_CHARS:
            for i in order:
                ids[i] = encode_chunked(vocabulary, words[i]).tobytes()
            break
        part = []
        while len(part) < min(BLOCK_ROWS, len(order)) and len(words[order[len(part)]]) <= width:
            part.append(order[len(part)])
        order = order[len(part):]
        codes = _codes("".join(words[i].ljust(width, "\0") for i in part)).reshape(-1, width)
        length = np.array([len(words[i]) for i in part])
        codes = np.where(np.arange(width) < length[:, None], codes, -1)
        score, piece = vocabulary.edges(codes, width)
        _, back = longest_paths(score, np.zeros((len(part), 1)))
        found, ends, _ = trace_back(piece, back, length)
        ids_of, at = found.tobytes(), 0
        for i, end in zip(part, (4 * ends).tolist()):
            ids[i], at = ids_of[at:end], end
        for row in set(np.searchsorted(ends, np.flatnonzero(found == UNKNOWN), side="right").tolist()):
            word = words[part[row]]
            ids[part[row]] = vocabulary.expand(np.frombuffer(ids[part[row]], np.int32), word).tobytes()
    return ids


def encode_texts(vocabulary: Vocabulary, texts: list[str], known: dict | None = None) -> list[np.ndarray]:
    """Ids of each text, which is read with a space in front; an empty text has none."""
    known = {} if known is None else known
    if len(known) > KNOWN_WORDS:
        known.clear()
    parts: list = []
    for text in texts:
        if not text:
            parts.append([])
        elif len(text) >= GIANT_CHARS or not vocabulary.splits:
            parts.append(None)
        else:
            words = text.split(" ")
            if "" in words:  # spaces in a row belong to the word after them
                joined, held = [], ""
                for word in words[:-1]:
                    held += " "
                    if word:
                        joined.append(held + word)
                        held = ""
                parts.append([*joined, held + " " + words[-1]])
            else:
                parts.append([" " + w for w in words])
    new = list({w for words in parts if words for w in words if w not in known})
    known.update(zip(new, encode_words(vocabulary, new)))
    return [encode_chunked(vocabulary, " " + text) if words is None else
            np.frombuffer(b"".join([known[w] for w in words]), np.int32)
            for text, words in zip(texts, parts)]


def decode_ids(vocabulary: Vocabulary, ids) -> str:
    """The text that ``ids`` stand for, without the space put in front of it; unknown ids and controls are left out."""
    return b"".join(map(vocabulary.encoded.__getitem__, ids)).decode(errors="replace")[1:]


def _encoded(vocabulary: Vocabulary, known: dict, texts: list[str | None]) -> Iterator[np.ndarray]:
    """Ids of each text, encoded some texts at a time."""
    block = np.cumsum([len(t or "") for t in texts]) // TEXT_BLOCK
    for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(block)) + 1):
        yield from encode_texts(vocabulary, [texts[i] or "" for i in part], known)


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "piece_ids",
                  restored_col: str | None = None) -> DataFrame:
    """Add the ids of each whole text as an array; null for a null text.

    With ``restored_col``, also add whether the ids decode to the exact text, tested in the
    same pass; null for a null text. Columns of these names are replaced.
    """

    @F.arrow_udf("ids array<int>, restored boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, known = _vocabulary(model_file)
        for batch in batches:
            texts = batch.to_pylist()
            ids, restored = [], []
            for text, found in zip(texts, _encoded(vocabulary, known, texts)):
                ids.append(found)
                restored.append(restored_col is None or decode_ids(vocabulary, found.tolist()) == (text or ""))
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = pa.array(np.concatenate(ids) if ids else [], pa.int32())
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, values), pa.array(restored, pa.bool_())],
                                             names=["ids", "restored"])

    pieces = free_name(docs, "pieces")
    added = {ids_col: "ids"} | ({restored_col: "restored"} if restored_col else {})
    encoded = docs.withColumn(pieces, F.when(F.col(text_col).isNotNull(), encode(text_col)))
    return encoded.withColumns({name: F.col(pieces)[field] for name, field in added.items()}).drop(pieces)


def decode_pieces(docs: DataFrame, model_file: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of each array of ids; null for a null array. A column of that name is replaced."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary, _ = _vocabulary(model_file)
        for arrays in batches:
            yield pd.Series([None if a is None else decode_ids(vocabulary, a.tolist()) for a in arrays], dtype=object)

    return docs.withColumn(text_col, decode(ids_col))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its exact text."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return encode_pieces(docs, model_file, restored_col="restored").select(
        "doc_id", "piece_ids", F.coalesce("restored", F.lit(True)).alias("restored"))
