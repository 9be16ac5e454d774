"""Finding and masking credentials in documents.

All rules run at once: they are compiled into one deterministic automaton
(:mod:`clientela.llm.automaton`) that reads every text a single time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.llm.automaton import compile_patterns, longest_end, match_starts
from clientela.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a match counts if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Kinds whose spans :func:`secret_report` counts and digests.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", group=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Further kinds: GitHub tokens and JSON web tokens.
RULES = BASE_RULES + (
    Rule("github", r"gh[opsur]_[A-Za-z0-9]+", least=40),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_spans(text: str | None, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """Secrets of one text as (kind, start, end) in characters, end exclusive.

    Each kind's matches are leftmost, longest and do not overlap each other; a
    match that is too short is dropped but still uses up its text.  Sorted by
    start, then by the order of ``rules``.
    """
    data = (text or "").encode("utf-8", "replace")
    scanner, anchored = compile_patterns(tuple(r.pattern for r in rules))
    spans = []
    for order, starts in enumerate(match_starts(scanner, data, len(rules))):
        rule, free = rules[order], 0
        for start in reversed(starts):
            if start < free:
                continue
            free = longest_end(anchored[order], data, start)
            value = re.compile(rule.pattern.encode()).match(data, start, free)
            if value.end(rule.group) - value.start(rule.group) >= rule.least:
                spans.append((start, order, free))
    if not spans:
        return []
    spans.sort()
    chars, done, count = {}, 0, 0
    for at in sorted({x for s, _, e in spans for x in (s, e)}):
        count += len(data[done:at].decode("utf-8"))
        chars[at], done = count, at
    return [(rules[order].kind, chars[s], chars[e]) for s, order, e in spans]


def secret_spans(text, rules: tuple[Rule, ...] = RULES):
    """Column with the secrets of ``text``; an empty array for null or clean texts."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t, rules)]
                          for t in texts], dtype=object)

    return spans(text)


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets.

    Overlapping secrets are masked as one, under the first one's kind.  All
    rows and columns stay, null texts stay null, and ``n_chars``, where there
    is such a column, follows the new text.
    """

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _mask(t, find_spans(t, rules)) for t in texts],
                         dtype=object)

    out = docs.withColumn("text", masked("text"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.coalesce(F.char_length("text").cast(kind), "n_chars"))
    return out


def _mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per base kind, a digest of them, and all spans.

    Spans read ``kind:start:end`` and are joined by commas.  A null text counts
    as empty; every row of the table gives one row.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    kinds = [r.kind for r in BASE_RULES]

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("found", lambda s: s["kind"].isin(kinds))
    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in kinds],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
