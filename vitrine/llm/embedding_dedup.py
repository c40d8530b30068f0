"""Near-duplicate embeddings by int8 tile products with error bounds.

Vectors of one label are dealt into tiles by hash, and each pair of tiles is one task's work. Every
unit vector is stored as int8 codes and a scale, together with the length of the remainder, which
bounds how far any product of codes can be from the true cosine. Only pairs whose bound leaves the
threshold open are computed again in double precision.

A tile pair returns no pairs of vectors but, for each vector, its number of links and one vector
that it is connected with, so a large group of near copies stays as small as its number of members.
Equal vectors are one node with a count."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import components
from vitrine.llm.store import stored

THRESHOLD = 0.93
TILE_ROWS = 1536
_EXACT_DIMENSIONS = 1024  # so many products of int8 codes add up exactly in single precision


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, scales and remainder lengths of unit vectors."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    rest = np.linalg.norm(unit - codes * scale[:, None], axis=1) + 1e-12
    return codes, scale, rest


def tile_links(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """Boolean matrix: which rows of x and y have a cosine of at least ``threshold``."""
    norm_x, norm_y = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    unit_x, unit_y = x / norm_x[:, None], y / norm_y[:, None]
    (cx, sx, ex), (cy, sy, ey) = quantised(unit_x), quantised(unit_y)
    near = np.zeros((len(x), len(y)))
    for d in range(0, x.shape[1], _EXACT_DIMENSIONS):
        part = slice(d, d + _EXACT_DIMENSIONS)
        near += cx[:, part].astype(np.float32) @ cy[:, part].astype(np.float32).T
    near *= sx[:, None] * sy
    # |x.y - x'.y'| <= |x'| |y - y'| + |x - x'| |y|, with |x'| <= 1 + |x - x'|
    error = (1 + ex)[:, None] * ey + ex[:, None] + 1e-9
    links = near - error >= threshold
    i, j = np.nonzero(~links & (near + error >= threshold))
    for k in range(0, len(i), 1 << 16):
        a, b = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
        links[a, b] = np.einsum("ij,ij->i", x[a], y[b]) / (norm_x[a] * norm_y[b]) >= threshold
    return links


def _leaders(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows and columns of a link matrix the smallest row that they are connected with."""
    far = links.shape[0]
    rows, columns = np.arange(far), np.full(links.shape[1], far)
    while True:
        columns = np.where(links, rows[:, None], far).min(axis=0, initial=far)
        new = np.minimum(rows, np.where(links, columns, far).min(axis=1, initial=far))
        if (new == rows).all():
            return rows, columns
        rows = new


def _tile_pair(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, copies, side = (table.column(c).to_numpy() for c in ("node", "copies", "side"))
        values = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        vectors = values.astype(np.float64).reshape(len(node), -1)
        same = not (side == 1).any()
        a, b = np.flatnonzero(side == 0), np.flatnonzero(side == (0 if same else 1))
        out = []
        if len(a) and len(b):
            links = tile_links(vectors[a], vectors[b], threshold)
            if same:
                np.fill_diagonal(links, False)
            # Within one tile rows and columns are the same vectors: each is connected with itself.
            rows, columns = _leaders(links | np.eye(len(a), dtype=bool) if same else links)
            out.append((node[a], links @ copies[b].astype(np.float64), node[a][rows]))
            if not same:
                columns = np.minimum(columns, len(a) - 1)
                out.append((node[b], copies[a].astype(np.float64) @ links, node[a][columns]))
        found = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.empty(0)] * 3
        linked = found[1] > 0
        return pa.table({"node": found[0][linked].astype(np.int64),
                         "links": found[1][linked].astype(np.int64),
                         "leader": found[2][linked].astype(np.int64)})
    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD,
                           tile_rows: int = TILE_ROWS) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links (other rows with
    the same label and a cosine of at least ``threshold``), component_id (smallest vec_id reachable
    by links) and kept (vec_id = component_id).

    Vectors that are null, empty or zero, hold null or non-finite components, or have no label link
    with nothing; so do vectors of different lengths. Rows that repeat a vec_id count each. A null
    vec_id is never kept. Further columns are ignored."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label"),
                          F.col("embedding").cast("array<double>"))
    sound = (F.col("label").isNotNull() & (F.size("embedding") > 0)
             & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v)
                        & (F.abs(v) < float("inf")))
             & F.exists("embedding", lambda v: v != 0))
    rows = rows.withColumn("node", F.when(sound, F.xxhash64("label", "embedding")))
    ids = stored(rows.select("vec_id", "node"), "vector-nodes")
    nodes = stored(rows.filter("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least"),
        F.first("label").alias("label"), F.first("embedding").alias("embedding"))
        .withColumn("length", F.size("embedding")), "vectors")

    tiles = (nodes.groupBy("label", "length")
             .agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles")))
    dealt = (nodes.join(tiles, ["label", "length"])
             .withColumn("tile", F.pmod(F.xxhash64("node", F.lit(1)), "tiles").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("label", "length", F.least("tile", "other").alias("first"),
                     F.greatest("tile", "other").alias("second"),
                     (F.col("tile") > F.col("other")).cast("int").alias("side"),
                     "node", "copies", "embedding"))
    found = stored(dealt.groupBy("label", "length", "first", "second")
                   .applyInArrow(_tile_pair(threshold), "node long, links long, leader long"),
                   "tile-links")

    groups = components(found.select("node", "leader"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    of_node = stored(nodes.select("node", "copies", "least").join(links, "node", "left")
                     .join(groups, "node", "left")
                     .withColumn("component", F.coalesce("component", "node")), "node-links")
    smallest = of_node.groupBy("component").agg(F.min("least").alias("component_id"))
    of_node = of_node.join(smallest, "component").select(
        "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        "component_id")
    component = F.coalesce("component_id", "vec_id")
    return (ids.join(of_node, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept")))
