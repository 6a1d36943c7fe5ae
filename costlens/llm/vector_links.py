"""Near-duplicate embeddings: an exact range join by cosine, within equal labels.

On unit vectors a cosine threshold is a distance, so pivots can divide the
vectors into cells: each vector lives in the cell of its nearest pivot and is
copied to every other cell that something within reach of it may live in.
Cells are then joined independently, large ones in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.common import stored
from costlens.llm.components import connected_components

#: Vectors wanted per cell, pivots at most, and vectors of each side of a block.
CELL, MAX_PIVOTS, BLOCK = 1000, 256, 512


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; the largest component goes first, so nothing overflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _distinct_vectors(rows: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """Usable vectors once per label: smallest ``id``, number of ``copies`` and a ``space`` of label and dimension."""
    values = F.transform(vector, lambda x: x.cast("double") + 0.0)  # turns -0.0 into 0.0
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    found = rows.select(F.col(key).alias("id"), F.struct(F.col(label).alias("label"), F.size(vector).alias("dimension")).alias("space"), values.alias("v"))
    return found.filter(F.col("space.label").isNotNull() & F.col("v").isNotNull()).filter(usable)


def _pivots(nodes: DataFrame, total: int) -> dict[int, np.ndarray]:
    """Unit vectors per dimension, at most ``MAX_PIVOTS`` each, drawn by a hash of the id."""
    wanted = min(MAX_PIVOTS, total // CELL + 1)
    part = F.pmod(F.xxhash64("id", F.lit("pivot")), F.lit(1_000_000)) < min(1.0, 4 * wanted / total) * 1_000_000
    drawn = nodes.filter(part).select("v", F.col("space.dimension").alias("d")).limit(4 * MAX_PIVOTS).toPandas()
    return {int(d): _unit(np.stack(g["v"].to_numpy()))[:MAX_PIVOTS] for d, g in drawn.groupby("d")}


def _placed(nodes: DataFrame, sizes: DataFrame, reach: float, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Each vector in its home ``cell`` and, with ``home`` false, in all other cells within ``reach``.

    A space uses one pivot per ``CELL`` vectors. For x at home in another cell,
    d(x, q) <= d(x, p) for its pivot q; with d(x, y) <= reach, y can't lie
    further than ``reach`` beyond the plane halfway between p and q.
    """

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for (dimension, used), g in frame.groupby([frame["space"].map(lambda s: s["dimension"]), "pivots"]):
                points = pivots.get(int(dimension), np.zeros((0, int(dimension))))[: int(used)]
                if len(points) < 2:
                    yield g.assign(cell=0, home=True)[["id", "space", "v", "copies", "cell", "home"]]
                    continue
                near = _unit(np.stack(g["v"].to_numpy())) @ points.T
                own = near.argmax(axis=1)
                between = np.linalg.norm(points[own][:, None, :] - points[None, :, :], axis=2)
                beyond = near[np.arange(len(g)), own][:, None] - near
                row, cell = np.nonzero(beyond <= (reach + 1e-9) * between + 1e-12)
                yield g.iloc[row].assign(cell=cell, home=cell == own[row])[["id", "space", "v", "copies", "cell", "home"]]

    wide = nodes.join(sizes, "space")
    fields = {f.name: f.dataType.simpleString() for f in nodes.schema}
    return wide.mapInPandas(place, f"id {fields['id']}, space {fields['space']}, v array<double>, copies long, cell int, home boolean")


def _joined(placed: DataFrame, threshold: float) -> DataFrame:
    """Links counted per vector and edges that hold each block's groups together: ``id``, ``n_links``, ``linked_to``.

    Home vectors of a cell meet all vectors of the cell. Both sides are dealt
    to slots by a hash, one slot per ``BLOCK`` vectors, and each pair of slots
    is one group, so a crowded cell becomes many groups of bounded size.
    """
    cells = placed.groupBy("space", "cell").agg(
        F.ceil(F.count_if("home") / BLOCK).cast("int").alias("home_slots"), F.ceil(F.count("*") / BLOCK).cast("int").alias("all_slots"))
    dealt = placed.join(cells.filter("home_slots > 0"), ["space", "cell"])
    slot = lambda side, slots: F.pmod(F.xxhash64("id", F.lit(side)), F.col(slots)).cast("int")
    every = lambda slots: F.explode(F.sequence(F.lit(0), F.col(slots) - 1))
    columns = ["space", "cell", "id", "v", "copies"]
    left = dealt.filter("home").select(*columns, F.lit(True).alias("left"), slot("left", "home_slots").alias("a"), every("all_slots").alias("b"))
    right = dealt.select(*columns, F.lit(False).alias("left"), every("home_slots").alias("a"), slot("right", "all_slots").alias("b"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        home, others = group[group["left"]], group[~group["left"]]
        empty = pd.DataFrame({"id": group["id"][:0], "n_links": pd.Series(dtype="int64"), "linked_to": group["id"][:0]})
        if home.empty or others.empty:
            return empty
        ids, order = np.unique(group["id"].to_numpy(), return_inverse=True)
        a, b = order[group["left"].to_numpy()], order[~group["left"].to_numpy()]
        close = (_unit(np.stack(home["v"].to_numpy())) @ _unit(np.stack(others["v"].to_numpy())).T >= threshold) & (a[:, None] != b)
        links = close @ others["copies"].to_numpy()
        # The smallest member of each linked group in the block, found by passing minima to and fro.
        low = np.arange(len(ids))
        while True:
            before = low.copy()
            low[a] = np.minimum(low[a], np.where(close, low[b], len(ids)).min(axis=1))
            low[b] = np.minimum(low[b], np.where(close, low[a][:, None], len(ids)).min(axis=0))
            if (low == before).all():
                break
        counted = pd.DataFrame({"id": home["id"].to_numpy(), "n_links": links, "linked_to": home["id"].to_numpy()})
        edges = pd.DataFrame({"id": ids, "n_links": 0, "linked_to": ids[low]})
        return pd.concat([counted[links > 0], edges[low != np.arange(len(ids))]])

    kind = placed.select("id").dtypes[0][1]
    return left.union(right).groupBy("space", "cell", "a", "b").applyInPandas(compare, f"id {kind}, n_links long, linked_to {kind}")


def link_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", min_cosine: float = 0.98) -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their labels and dimensions are equal and their
    cosine, in double precision, is ``min_cosine`` or more. Vectors that are
    null or zero, hold null or non-finite components, or have a null label link
    with nothing. ``component_id`` is the smallest key reachable over links;
    ``kept`` marks it. Equal vectors are compared once and counted as often as
    they occur. An empty table gives an empty result.
    """
    valid = stored(_distinct_vectors(rows, key, vector, label), "vectors")
    nodes = stored(valid.groupBy("space", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    total = nodes.count()
    reach = float(np.sqrt(max(0.0, 2 - 2 * min_cosine)))
    sizes = nodes.groupBy("space").agg(F.least(F.lit(MAX_PIVOTS), F.ceil(F.count("*") / CELL)).cast("int").alias("pivots"))
    placed = stored(_placed(nodes, sizes, reach, _pivots(nodes, total) if total else {}), "cells")
    found = stored(_joined(placed, min_cosine), "links")
    parts = connected_components(found.filter("id != linked_to").select(F.col("id").alias("src"), F.col("linked_to").alias("dst")))
    links = found.groupBy("id").agg(F.sum("n_links").alias("n"))
    judged = nodes.join(links, "id", "left").join(parts, nodes["id"] == parts["node"], "left").select(
        "space", "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    per_row = valid.join(judged, ["space", "v"]).select(F.col("id").alias("_id"), "n_links", "component_id").dropDuplicates(["_id"])
    every = rows.select(F.col(key)).join(per_row, F.col(key) == F.col("_id"), "left")
    component = F.coalesce("component_id", key)
    return every.select(key, F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col(key)).alias("kept"))
