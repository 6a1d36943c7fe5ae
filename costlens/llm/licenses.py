"""License notices in texts: an exact set-similarity join of text blocks with license templates.

Words of the templates are ordered by their frequency in all documents, rarest
first. A block that holds enough of a template's words must share one of the
few rarest, so only blocks around those words are looked at; the numbers and
positions of their words rule out most of these, and the rest are compared.
Templates are a table of policy, small enough for every task; documents are
never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """Wording of a license. With ``exact`` its words must stand together in this order, else a share of them is enough."""

    label: str
    text: str
    exact: bool = False


#: Phrases that name a license, and the opening words of common notices under their usual short names.
TEMPLATES = (
    Template("cc-by", "cc by", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("reserved", "all rights reserved", exact=True),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution International License"),
    Template("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    Template("mit", "Released under the MIT License"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
)

#: Bytes of a text with ASCII letters in lower case and every other ASCII character but digits as a space.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

_MATCH = pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: runs of ASCII letters (in lower case), digits and all characters beyond ASCII."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def _frequencies(docs: DataFrame, text: str, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """How often each word of ``vocabulary`` occurs in all documents; what returns is as small as the templates."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for whole in batch.column(0):
                found.update(filter(vocabulary.__contains__, words_of(whole.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counted.collect()}


class _Entry(NamedTuple):
    """A template as the join sees it: its ``words`` in text order, its set in frequency order, and how many must be shared."""

    template: Template
    words: list[bytes]
    rare_first: list[bytes]
    needed: int


class Index:
    """Templates by their rarest words, for looking up the blocks of a text.

    A block of a template is a window of twice its length; windows start at
    every multiple of the length, so any passage no longer than the template
    lies in one of them.
    """

    def __init__(self, templates: tuple[Template, ...], frequency: dict[bytes, int], containment: float):
        split = [(t, words_of(t.text)) for t in templates]
        order = sorted({w for _, words in split for w in words}, key=lambda w: (frequency.get(w, 0), w))
        self.rank = {word: i for i, word in enumerate(order)}
        self.prefixes: dict[bytes, list[tuple[_Entry, int]]] = {}
        for template, words in split:
            rare_first = sorted(set(words), key=self.rank.__getitem__)
            entry = _Entry(template, words, rare_first, len(rare_first) if template.exact else ceil(containment * len(rare_first) - 1e-9))
            for place, word in enumerate(rare_first[: len(rare_first) - entry.needed + 1]):
                self.prefixes.setdefault(word, []).append((entry, place))

    def matches(self, words: list[bytes]) -> list[dict]:
        """Blocks that hold enough of a template's words, and all places of exact phrases, by word position."""
        blocks: dict[tuple[int, int], tuple[_Entry, bytes]] = {}
        for at in [i for i, word in enumerate(words) if word in self.prefixes]:
            for entry, place in self.prefixes[words[at]]:
                own = at // len(entry.words)
                for block in (own - 1, own) if own else (own,):
                    key = (id(entry), block)
                    if key not in blocks or self.rank[words[at]] < self.rank[blocks[key][1]]:
                        blocks[key] = (entry, words[at])
        return [match for (_, block), (entry, first) in blocks.items() for match in self._verified(words, entry, block, first)]

    def _verified(self, words: list[bytes], entry: _Entry, block: int, first: bytes) -> Iterator[dict]:
        size = len(entry.words)
        start = block * size
        held = {word for word in words[start : start + 2 * size] if word in self.rank}
        # Words before the first shared one can't be shared, so enough must be left from there on.
        if len(held) < entry.needed or sum(self.rank[word] >= self.rank[first] for word in held) < entry.needed:
            return
        shared = held.intersection(entry.rare_first)
        if len(shared) < entry.needed:
            return
        found = {"label": entry.template.label, "exact": entry.template.exact}
        if entry.template.exact:
            for at in range(start, start + size):
                if words[at : at + size] == entry.words:
                    yield found | {"start": at, "end": at + size, "score": 1.0}
        else:
            places = [i for i, word in enumerate(words[start : start + 2 * size], start) if word in shared]
            yield found | {"start": places[0], "end": places[-1] + 1, "score": len(shared) / len(entry.rare_first)}


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: tuple[Template, ...] = TEMPLATES, containment: float = 0.8) -> DataFrame:
    """One row per document: ``key``, ``n_words`` and ``licenses``, its matches ordered by start, then label.

    A match has ``label``, ``exact``, ``start`` and ``end`` (word positions from
    0, the end excluded) and ``score``, the share of the template's different
    words that the block holds; it is at least ``containment``. A passage that
    lies in two blocks is reported for both. Null and empty texts have no words
    and no matches; repeated rows are judged alike; an empty table gives an
    empty result; other columns are ignored.
    """
    vocabulary = frozenset(word for t in templates for word in words_of(t.text))
    index = Index(templates, _frequencies(docs, text, vocabulary), containment)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for whole in batch.column(1):
                words = words_of(whole.as_py())
                counts.append(len(words))
                found.append(sorted(index.matches(words), key=lambda m: (m["start"], m["label"], m["end"])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(_MATCH))], [key, "n_words", "licenses"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    matches = "array<struct<label:string,exact:boolean,start:long,end:long,score:double>>"
    return docs.select(key, F.col(text).cast("string")).mapInArrow(search, f"`{key}` {kind}, n_words long, licenses {matches}")
