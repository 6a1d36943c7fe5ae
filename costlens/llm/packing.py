"""Pack tokenised documents into sequences of fixed length by concatenating and cutting.

The corpus is one long stream of token ids. Each task numbers the tokens of
its own documents; prefix sums over the tasks' totals turn those numbers into
positions in the stream; fixed windows then cut documents at their boundaries.
Only one small row per task crosses between tasks.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from costlens.llm.common import let, stored

#: Split pattern of the byte-level vocabulary, as its publisher states it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary(ranks_file: str) -> tuple[bytes, bytes]:
    """Content of a rank file and of the tokenizer file (``.json``) beside it, which lists the added tokens."""
    return Path(ranks_file).read_bytes(), Path(ranks_file).with_suffix(".json").read_bytes()


@cache
def encoder(ranks: bytes, tokenizer: bytes) -> tiktoken.Encoding:
    """Byte-level BPE from the contents of a rank file and of its tokenizer file; an added token in a text has its own id."""
    pairs = (line.split() for line in ranks.splitlines())
    added = {token["content"]: token["id"] for token in json.loads(tokenizer)["added_tokens"]}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens=added)


@cache
def whole_tokenizer(tokenizer: bytes) -> Tokenizer:
    """The tokenizer file itself, for texts that the encoder can't split."""
    return Tokenizer.from_str(tokenizer.decode())


def token_ids(text: str, ranks: bytes, tokenizer: bytes) -> list[int]:
    """Ids of a text of any length.

    The encoder gives up on white space of about a million characters in a row;
    such texts go to the slower tokenizer, which gives the same ids.
    """
    try:
        return encoder(ranks, tokenizer).encode(text, allowed_special="all")
    except ValueError:
        return whole_tokenizer(tokenizer).encode(text, add_special_tokens=False).ids


def tokenised(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text", end_id: int = 0) -> DataFrame:
    """Token ids of every document, written once: ``key``, ``ids`` (little-endian 32-bit), ``n``, ``part`` and ``before``.

    ``before`` counts the tokens of earlier documents in the same ``part`` (the
    task that wrote the row). The vocabulary is read where the job is started
    and travels to the tasks, so workers need no copy of it.
    """
    files = docs.sparkSession.sparkContext.broadcast(vocabulary(ranks_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies, part, before = files.value, TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500)
                ids = [np.array([*token_ids(t.as_py() or "", *vocabularies), end_id], "<u4") for t in rows.column(1)]
                counts = np.array([len(x) for x in ids], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(counts), pa.array(np.full(len(ids), part)), pa.array(before + np.cumsum(counts) - counts)],
                    [key, "ids", "n", "part", "before"])
                before += int(counts.sum())

    kind = docs.select(key).dtypes[0][1]
    return stored(docs.select(key, text).mapInArrow(encode, f"`{key}` {kind}, ids binary, n long, part long, before long"), "tokens")


def pack(docs: DataFrame, ranks_file: str, length: int = 1024, key: str = "doc_id", text: str = "text", end_id: int = 0) -> DataFrame:
    """One row per piece of a document in a sequence.

    Columns: ``key``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence. Every document ends with ``end_id``, so
    null and empty texts have one token. All sequences but the last are full.
    Repeated rows are packed as often as they come; an empty table gives no
    pieces; other columns are ignored.
    """
    tokens = tokenised(docs, ranks_file, key, text, end_id)
    totals = tokens.groupBy("part").agg(F.sum("n").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task that wrote tokens.
    parts = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(parts), "part").withColumn("at", F.col("base") + F.col("before"))
    at, n = F.col("at"), F.col("n")

    def piece(ids, window):
        start = F.greatest(window * length - at, F.lit(0))
        size = F.least((window + 1) * length - at, n) - start
        return F.struct(
            start.alias("start"), size.alias("length"), F.substring(ids, (start * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"),
            window.alias("sequence_id"), (at + start - window * length).alias("offset"))

    windows = F.sequence(F.floor(at / length), F.floor((at + n - 1) / length))
    pieces = let(F.col("ids"), lambda ids: F.transform(windows, lambda w: piece(ids, w)))
    return placed.select(key, F.col("n").alias("doc_tokens"), F.explode(pieces).alias("p")).select(
        key, "p.start", "p.length", "p.ids", "doc_tokens", "p.sequence_id", "p.offset")


def sequences(pieces: DataFrame, length: int = 1024, pad_id: int = 0) -> DataFrame:
    """Whole sequences: ``sequence_id``, ``input_ids`` (little-endian 32-bit) and ``n_tokens`` without padding.

    A sequence holds at most ``length`` pieces, which bounds the group. Short
    ones are padded to ``length`` unless their size is a power of two.
    """
    joined = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("p"), F.sum("length").alias("n_tokens"))
    content = F.aggregate("p", F.lit(b""), lambda done, p: F.concat(done, p["ids"]))
    padding = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(length - F.col("n_tokens")).cast("int")
    filler = F.unhex(F.repeat(F.lit(int(pad_id).to_bytes(4, "little").hex()), padding))
    return joined.select("sequence_id", F.concat(content, filler).alias("input_ids"), "n_tokens")
