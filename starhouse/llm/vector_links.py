"""Pairs of embeddings with a high cosine, compared in tiles with the strongest dimensions first."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from starhouse.operators.components import connected_components
from starhouse.session import stage

TILE = 2_000  # vectors on each side of a tile
PCA_SAMPLE = 5_000  # vectors that fix the order of comparison; results don't depend on them
STEP = 16  # dimensions added between two checks of the bound
PAIRS = 50_000  # pairs compared at once after the first check


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthonormal axes, the one with the largest variance first."""
    values, axes = np.linalg.eigh(vectors.T @ vectors)
    return axes[:, np.argsort(-values)]


def close_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the unit vectors whose cosine is ``least`` or more.

    What the remaining dimensions can add to a product is at most the product of
    the two vectors' norms there; pairs that cannot reach ``least`` stop early.
    """
    a, b = left @ axes, right @ axes
    rest = [np.sqrt(np.cumsum((x**2)[:, ::-1], axis=1)[:, ::-1]) for x in (a, b)]
    rest = [np.hstack([x, np.zeros((len(x), 1))]) for x in rest]
    first = min(STEP, a.shape[1])
    so_far = a[:, :first] @ b[:, :first].T
    i, j = np.nonzero(so_far + np.outer(rest[0][:, first], rest[1][:, first]) >= least - 1e-9)
    found = []
    for at in range(0, len(i), PAIRS):
        p, q = i[at:at + PAIRS], j[at:at + PAIRS]
        dot = so_far[p, q]
        for d in range(first, a.shape[1], STEP):
            dot = dot + np.einsum("ij,ij->i", a[p, d:d + STEP], b[q, d:d + STEP])
            on = dot + rest[0][p, min(d + STEP, a.shape[1])] * rest[1][q, min(d + STEP, a.shape[1])] >= least - 1e-9
            p, q, dot = p[on], q[on], dot[on]
        sure = np.einsum("ij,ij->i", left[p], right[q]) >= least
        found.append((p[sure], q[sure]))
    return (np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])) if found else (i, j)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest number reachable from each of ``n`` nodes over the links ``a``-``b``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def vector_groups(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """Links between vectors of one label whose cosine is ``least`` or more.

    Returns ``vec_id``, ``n_links`` (other rows linked directly) and ``component_id``,
    the smallest vec_id reachable by links.  A vector links with nothing if it or its label is
    NULL, if it is zero, or if a component is NULL or not finite; vectors of
    different length don't link either.  Equal vectors are compared once.
    """
    usable = F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = stage(embeddings.select("vec_id", "label", "embedding", F.when(
        usable, F.xxhash64("label", "embedding")).alias("node")), "vectors")
    distinct = stage(rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"))
        .withColumn("size", F.size("embedding")), "distinct-vectors")
    sample = distinct.select("embedding", "size").orderBy("node").limit(PCA_SAMPLE).toPandas()
    axes = {}
    for size, some in sample.groupby("size"):
        vectors = np.stack(some["embedding"]).astype(float)
        axes[size] = principal_axes(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(frame["embedding"]).astype(float)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        side, other = frame["side"].to_numpy(), frame["other"].to_numpy()
        one = np.flatnonzero(side == min(side.min(), other.min()))
        two = one if (side == other).all() else np.flatnonzero(side != side[one[0]]) if len(one) else one
        a, b = close_pairs(vectors[one], vectors[two], axes.get(vectors.shape[1], np.eye(vectors.shape[1])), least)
        a, b = one[a], two[b]
        apart = a != b
        a, b = a[apart], b[apart]
        copies, node = frame["copies"].to_numpy(), frame["node"].to_numpy()
        links = np.bincount(a, copies[b], len(frame))
        if two is not one:
            links = links + np.bincount(b, copies[a], len(frame))
        return pd.DataFrame({"node": node, "links": links.astype("int64"), "root": node[_roots(len(frame), a, b)]})

    parts = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    tiled = (distinct.join(parts, ["label", "size"]).withColumn("side", F.pmod("node", "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .groupBy("label", "size", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")))
    found = stage(tiled.applyInPandas(compare, "node long, links long, root long").where("links > 0"), "vector-links")
    components = connected_components(found.select(F.col("node").alias("u"), F.col("root").alias("v")))
    nodes = (distinct.select("node", "copies").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(components, "node", "left").withColumn("component", F.coalesce("component", "node")))
    lowest = (rows.groupBy("node").agg(F.min("vec_id").alias("lowest")).join(nodes, "node")
              .groupBy("component").agg(F.min("lowest").alias("lowest")))
    owner = stage(nodes.join(lowest, "component").select(
        "node", "lowest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "vector-groups")
    return rows.join(owner, "node", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("lowest", "vec_id").alias("component_id"))
