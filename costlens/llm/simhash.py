"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has the majority bit of its shingles' 64-bit hashes.
Fingerprints that differ in at most ``max_bits`` bits link; linked documents
form a group. Candidates come from an inverted index over byte positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.common import stored
from costlens.llm.components import connected_components

#: A posting with more fingerprints than this is joined by single-bit variants instead of pairs.
MAX_POSTING = 64

_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text: majority bits of XXH64 (seed 42) over its word shingles.

    ASCII letters are lower-cased and words are split at ASCII white space.
    A text with fewer words than a shingle is one shingle; one without words
    has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for bit in range(8):
        # Eight one-byte counters are summed at once; 255 additions cannot overflow them.
        lanes = (hashes >> np.uint64(bit)) & _LANES
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255))
        ones[bit::8] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in range(64) if 2 * ones[i] > len(hashes))


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """Columns ``key`` and ``fingerprint`` (signed 64-bit) for every row of ``docs``; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], [key, "fingerprint"])

    keys = docs.select(key)
    return docs.select(key, text).mapInArrow(hashed, f"`{key}` {keys.dtypes[0][1]}, fingerprint long")


def _byte(mark: Column, position: int) -> Column:
    return F.shiftrightunsigned(mark, 8 * position).bitwiseAND(F.lit(255))


def _groups_of_bytes(max_bits: int) -> list[tuple[int, ...]]:
    """Byte sets to index: whichever ``max_bits`` bytes differ, one set is free of them."""
    blocks = [(0, 1), (2, 3), (4, 5), (6, 7)] if max_bits <= 3 else [(i,) for i in range(8)]
    return [sum(chosen, ()) for chosen in combinations(blocks, len(blocks) - max_bits)]


def links(marks: DataFrame, max_bits: int = 2, max_posting: int = MAX_POSTING) -> DataFrame:
    """Edges (``src``, ``dst``) that connect all distinct ``fingerprint`` values at most ``max_bits`` bits apart.

    At least ``8 - max_bits`` of the eight bytes of such a pair agree. Postings
    of single bytes would each hold 1/256 of the corpus, so the index stores
    intersections: the bytes at several positions together. Pairs within a
    posting are kept when they share enough positional bytes, and verified bit
    by bit. A posting above ``max_posting`` is not paired: each fingerprint is
    filed under itself and its single-bit variants, and all that meet under one
    variant, being at most two bits apart, link to the smallest. That finds the
    same groups with work linear in the posting (``max_bits`` of 2 only; for
    other distances all postings are paired).
    """
    sets = _groups_of_bytes(max_bits)
    mark = F.col("fingerprint")
    mask = lambda positions: sum(255 << 8 * p for p in positions)
    signed = lambda value: value - (1 << 64) if value >= 1 << 63 else value
    postings = F.array(*[F.struct(F.lit(i).alias("set"), mark.bitwiseAND(F.lit(signed(mask(s))).cast("long")).alias("bytes")) for i, s in enumerate(sets)])
    index = marks.select("fingerprint").distinct().select("fingerprint", F.explode(postings).alias("p")).select("fingerprint", "p.*")
    sizes = index.groupBy("set", "bytes").agg(F.count("*").alias("size")).filter("size > 1")
    index = stored(index.join(sizes, ["set", "bytes"]), "postings")

    small = index if max_bits != 2 else index.filter(F.col("size") <= max_posting)
    left, right = small.drop("size").withColumnRenamed("fingerprint", "src"), small.drop("size").withColumnRenamed("fingerprint", "dst")
    differ = F.col("src").bitwiseXOR(F.col("dst"))
    shared_bytes = sum((F.when(_byte(differ, p) == 0, 1).otherwise(0) for p in range(8)), F.lit(0))
    pairs = left.join(right, ["set", "bytes"]).filter("src < dst").filter((shared_bytes >= 8 - max_bits) & (F.bit_count(differ) <= max_bits)).select("src", "dst")
    if max_bits != 2:
        return pairs.distinct()

    flips = F.array(F.lit(0).cast("long"), *[F.lit(signed(1 << b)).cast("long") for b in range(64)])
    large = index.filter(F.col("size") > max_posting).select("fingerprint").distinct()
    filed = large.select("fingerprint", F.explode(flips).alias("flip")).select("fingerprint", F.col("flip").bitwiseXOR(mark).alias("variant"))
    nearest = filed.groupBy("variant").agg(F.min("fingerprint").alias("src"), F.collect_set("fingerprint").alias("met")).filter(F.size("met") > 1)
    stars = nearest.select("src", F.explode("met").alias("dst")).filter("src != dst")
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest key reachable over links, the document's
    own included. Documents with equal fingerprints are one node of the graph,
    so copies are never paired. Null and empty texts share fingerprint zero and
    link like any other; an empty table gives an empty result; other columns of
    ``docs`` are ignored.
    """
    marks = stored(fingerprints(docs, key, text, shingle_words), "fingerprints")
    nodes = marks.groupBy("fingerprint").agg(F.min(key).alias("first"))
    parts = connected_components(links(marks, max_bits))
    linked = parts.join(nodes, parts["node"] == nodes["fingerprint"])
    lowest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    by_mark = nodes.join(parts, nodes["fingerprint"] == parts["node"], "left").join(lowest, "component", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return marks.join(by_mark, "fingerprint").select(
        key, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without near copies: one row of each group stays, the one with the smallest key.

    Rows are told apart by their place in the table, not by their key: rows
    with a null key or a key used before stay unless their text is a near copy.
    Null keys come last.
    """
    place = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"))
    # Written once, as numbers given anew could differ.
    placed = stored(docs.withColumn("_place", place), "placed")
    groups = near_duplicates(placed, "_place", text, shingle_words, max_bits)
    kept = groups.filter(F.col("_place") == F.col("component_id")).select(F.col("_place.row").alias("_row"))
    return placed.join(kept, F.col("_place.row") == F.col("_row"), "left_semi").drop("_place")
