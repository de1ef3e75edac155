"""Allow and block rules for URLs, matched in a trie of host labels and path segments.

Host labels are stored in reverse (``com``, ``example``, ``www``), so a rule for a
host also covers its subdomains; below a host follow the path segments. The most
specific rule on a URL's way through the trie decides.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

# (verdict, host, path) of the standard crawl rules.
CRAWL_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]

# Keys of a trie node that no host label or path segment can equal.
_PATHS, _RULE, _PARTIAL = ("paths",), ("rule",), ("partial",)


def _segments(path: str) -> tuple[list[str], str]:
    """The path's complete segments, each with its closing slash, and what follows them."""
    *whole, rest = path.split("/")
    return [s + "/" for s in whole], rest


def build_trie(rules: list[tuple[str, str, str]]) -> dict:
    """Nested dictionaries; for equal host and path the last rule counts."""
    root: dict = {}
    for verdict, host, path in rules:
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(_PATHS, {})
        whole, rest = _segments(path)
        for segment in whole:
            node = node.setdefault(segment, {})
        rule = (host.lower() + path, verdict)
        if rest:
            node.setdefault(_PARTIAL, {})[rest] = rule
        else:
            node[_RULE] = rule
    return root


def _deepest_path(node: dict, path: str) -> tuple[str, str] | None:
    """The rule with the longest path that ``path`` starts with."""
    whole, rest = _segments(path)
    found = node.get(_RULE)
    for segment in [*whole, rest]:
        fitting = [p for p in node.get(_PARTIAL, ()) if segment.startswith(p)]
        if fitting:
            found = node[_PARTIAL][max(fitting, key=len)]
        node = node.get(segment)
        if node is None:
            break
        found = node.get(_RULE, found)
    return found


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """(rule, verdict) of the longest host, then the longest path, that fits; else None."""
    found, node = None, trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if _PATHS in node:
            found = _deepest_path(node[_PATHS], path) or found
    return found


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], default: str = ALLOW,
                url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``host`` is lower-cased ASCII up to the first ``/``, ``?`` or ``#`` after ``://``;
    ``path`` follows it up to ``?`` or ``#``. A null URL, or one without ``://``, has
    both empty, fits no rule and gets ``default``. Input columns named like an added
    one are replaced. The trie is broadcast: its size is that of ``rules``.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [longest_match(trie.value, h, p) or (None, default) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    after = F.when(F.instr(url_col, "://") > 0, F.expr(f"substring(`{url_col}`, instr(`{url_col}`, '://') + 3)"))
    after = F.coalesce(after, F.lit(""))
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    split = pages.withColumns({"host": host, "path": path})
    judged = split.withColumn("verdict", judge("host", "path"))
    return judged.withColumns({"rule": F.col("verdict.rule"), "verdict": F.col("verdict.verdict")})


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl rules' verdict on every page: page_id, host, path, rule, verdict."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages, CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict")
