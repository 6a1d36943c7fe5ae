"""Secrets in texts: a trigram index picks the texts that a rule could match, the rule's pattern verifies them.

From each pattern a Boolean query over trigrams is derived that every match
must satisfy. Each block of documents gets an inverted index of just those
trigrams; intersecting its postings leaves the candidates. Patterns without a
mandatory trigram run on every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from re import _constants as op
from re import _parser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Alternatives, each a set of trigrams that must all occur. ``ANY`` holds for every text.
Query = frozenset[frozenset[str]]
ANY: Query = frozenset([frozenset()])
#: Literal alternatives followed at once; beyond this they are turned into trigrams.
MAX_STRINGS = 64


class Rule(NamedTuple):
    """A kind of secret; ``group`` of the match must have ``min_length`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def _needed(strings: set[str]) -> Query:
    """Trigrams that a text with one of ``strings`` must hold; weaker alternatives absorb stronger ones."""
    return _weakest({frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings})


def _weakest(alternatives: set[frozenset[str]]) -> Query:
    return frozenset(a for a in alternatives if not any(b < a for b in alternatives))


def _both(a: Query, b: Query) -> Query:
    return _weakest({x | y for x in a for y in b})


def _analyse(parsed) -> tuple[set[str] | None, Query]:
    """All strings a pattern can match, if they are few, and the trigrams that any match needs."""
    needed, run, exact = ANY, {""}, True
    for code, value in parsed:
        strings, inner, repeats = None, ANY, False
        if code is op.LITERAL:
            strings = {chr(value).lower()}
        elif code is op.IN and all(c is op.LITERAL for c, _ in value):
            strings = {chr(v).lower() for _, v in value}
        elif code is op.SUBPATTERN:
            strings, inner = _analyse(value[-1])
        elif code is op.BRANCH:
            parts = [_analyse(p) for p in value[1]]
            strings = None if any(s is None for s, _ in parts) else set().union(*(s for s, _ in parts))
            inner = _weakest(set().union(*(q for _, q in parts)))
        elif code in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
            low, high, part = value
            strings, inner = _analyse(part)
            repeats = high > 1
            if low == 0:
                strings, inner = (strings | {""} if strings and not repeats else None), ANY
        elif code in (op.AT, op.ASSERT, op.ASSERT_NOT):
            continue
        if strings is not None and len(run) * len(strings) <= MAX_STRINGS:
            run = {a + b for a in run for b in strings}
            if not repeats:
                continue
        else:
            needed = _both(needed, inner)
        needed, run, exact = _both(needed, _needed(run)), {""}, False
    return (run if exact else None), _both(needed, _needed(run))


def trigram_query(pattern: str) -> Query:
    """Lower-case trigrams that every text with a match of ``pattern`` holds, as alternatives of sets."""
    return _analyse(_parser.parse(pattern))[1]


def _candidates(query: Query, postings: dict[str, set[int]], rows: range) -> set[int] | range:
    """Rows that satisfy the query, by intersecting the postings of each alternative."""
    if query == ANY:
        return rows
    return set().union(*(reduce(set.intersection, (postings[t] for t in sorted(a))) for a in query))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``key`` and ``secrets``, spans (``start``, ``rank``, ``end``, ``kind``) by start, then rule.

    Positions count characters from 0, the end excluded; spans of one rule are
    leftmost and do not overlap. Null and empty texts have none, repeated rows
    are searched alike, an empty table gives an empty result, and other columns
    are ignored.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for q in queries for a in q for t in a})

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        span = pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64()), ("kind", pa.string())])
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            lowered = [t.lower() for t in texts]
            postings = {t: {i for i, low in enumerate(lowered) if t in low} for t in trigrams}
            found: list[list[tuple]] = [[] for _ in texts]
            for rank, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
                for i in _candidates(query, postings, range(len(texts))):
                    found[i] += [(m.start(), rank, m.end(), rule.kind) for m in pattern.finditer(texts[i]) if len(m[rule.group]) >= rule.min_length]
            spans = [[dict(zip(("start", "rank", "end", "kind"), s)) for s in sorted(row)] for row in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], [key, "secrets"])

    kind = docs.select(key).dtypes[0][1]
    return docs.select(key, text).mapInArrow(searched, f"`{key}` {kind}, secrets array<struct<start:long,rank:int,end:long,kind:string>>")
