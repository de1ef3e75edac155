"""Find credentials in texts: fixed patterns, and random strings by token efficiency.

Ordinary words cost a subword vocabulary few tokens; keys and passwords fall apart
into many. A string whose characters per token stay low is therefore reported,
unless it is a digest or an identifier of a known shape. Only strings of at least 20
characters with a letter and a digit are tested this way.
"""

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents
from .tokens import tiktoken_encoding

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")

# A run this long with letters and digits mixed is worth counting tokens for.
MIN_RANDOM_CHARS = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % MIN_RANDOM_CHARS)
# What can join a run to the credential beside it.
JOINING = tuple("+/_=-")
# Characters per token below which a mixed run counts as random.
MAX_CHARS_PER_TOKEN = 2.2
# Digests (MD5, SHA-1, SHA-2 in hex), UUIDs, and names made of whole words and short numbers.
KNOWN = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                   r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
                   r"|(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4})(?:[_/+=-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4}))*[_/+=-]*)")
KINDS = ("assign", "access", "hex", "random")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns; kind is an index into ``KINDS``."""
    spans = []
    low = text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def blanked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with spaces for all spans and for one joining character on either side; positions stay."""
    out, at = [], 0
    for start, _, end in spans:
        start -= text[start - 1:start] in JOINING
        end += text[end:end + 1] in JOINING
        if end > at:
            out += [text[at:start], " " * (end - max(at, start))]
            at = end
    return "".join([*out, text[at:]])


def random_spans(text: str, taken: list[tuple[int, int, int]], encoding) -> list[tuple[int, int, int]]:
    """Runs that cost many tokens, in what the sorted spans in ``taken`` leave of the text."""
    spans = []
    for m in CANDIDATE.finditer(blanked(text, taken)):
        run = m.group()
        if run.isalpha() or not (any(c.isdigit() for c in run) and any(c.isalpha() for c in run)):
            continue
        if KNOWN.fullmatch(run):
            continue
        if len(run) < MAX_CHARS_PER_TOKEN * len(encoding.encode_ordinary(run)):
            spans.append((m.start(), 3, m.end()))
    return spans


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def redacted(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    """The text with each stretch covered by spans replaced by one ``mask``."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame, ranks_file: str, text_col: str = "text", mask: str | None = None) -> DataFrame:
    """Add a struct column ``secrets`` to every row; null text counts as empty.

    Fields: ``n_assign``, ``n_access``, ``n_hex``, ``n_random`` (counts per kind),
    ``base_spans`` (fixed patterns only) and ``spans`` (all) as ``kind:start:end`` joined
    by commas, in code points, and ``redacted``: the text with secrets replaced by
    ``mask`` (null when no mask is given). An input column ``secrets`` is replaced.
    ``ranks_file`` is a tiktoken vocabulary that every worker can read.
    """

    @F.pandas_udf("n_assign long, n_access long, n_hex long, n_random long, base_spans string, spans string,"
                  "redacted string")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = tiktoken_encoding(ranks_file)
        for texts in batches:
            rows = []
            for text in texts:
                text = text or ""
                base = pattern_spans(text)
                spans = sorted(base + random_spans(text, base, encoding))
                counts = [sum(k == kind for _, k, _ in spans) for kind in range(4)]
                clean = None if mask is None else redacted(text, spans, mask) if spans else text
                rows.append((*counts, joined(base), joined(spans), clean))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_random", "base_spans", "spans",
                                              "redacted"])

    return docs.withColumn("secrets", scan(text_col))


def redact_secrets(docs: DataFrame, ranks_file: str, mask: str = "<secret>") -> DataFrame:
    """The same rows and columns, with every secret in ``text`` replaced by ``mask``; null text stays null."""
    clean = scan_secrets(docs.select(F.struct("*").alias("row"), "text"), ranks_file, mask=mask)
    text = F.when(F.col("text").isNotNull(), F.col("secrets.redacted")).alias("text")
    return clean.select(*[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern spans, and all spans."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = scan_secrets(documents(spark, tables_dir).select("doc_id", "text"), ranks_file)
    return found.select("doc_id", "secrets.n_assign", "secrets.n_access", "secrets.n_hex",
                        F.sha2("secrets.base_spans", 256).alias("base_sha256"), "secrets.spans", "secrets.n_random")
