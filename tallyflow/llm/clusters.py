"""Clusters of vectors around moving centres, with most distances skipped.

Each vector keeps a lower bound on its distance to every centre but its own.
When centres move, that bound must be loosened. The usual way is by the
farthest move of any centre. Here a move counts only as far as it can bring
the centre closer to some vector of the cluster: all of them lie in a sphere
around the cluster's old centre, and plane geometry tells how much closer a
point of the sphere can get. A vector whose own centre is nearer than its
bound keeps its cluster; only the others are compared with all centres.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.vectors import as_numbers, means_by_code, scaled_vectors
from tallyflow.plans.tables import load
from tallyflow.session import InterimTables

#: More than rounding can add to a distance.
SLACK = 1e-6


def closest_approach(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """By how much any other centre can have come closer to a vector of each cluster.

    ``radius`` is that of the sphere around each old centre that holds the
    cluster's vectors. Take a centre that moves from a to b, and the middle m
    between them. From a point x, the distance shrinks by at most |ab| times the
    cosine of the angle between m-x and the direction of the move, because
    |xa| + |xb| is at least 2|xm|. The smallest such angle in a sphere lies in
    the plane through its centre and the move: the angle to the sphere's centre
    less half the angle under which m sees the sphere.
    """
    move = new - old
    length = np.sqrt((move ** 2).sum(axis=1))
    from_middle = old[:, None] - (old + new)[None] / 2
    away = np.sqrt((from_middle ** 2).sum(axis=2))
    size = np.maximum(away * length, 1e-300)
    angle = np.arccos(np.clip((from_middle * move).sum(axis=2) / size, -1, 1))
    half = np.arcsin(np.minimum(radius[:, None] / np.maximum(away, 1e-300), 1))
    nearest = np.where(radius[:, None] >= away, 0, np.maximum(angle - half, 0))
    closer = length * np.maximum(np.cos(nearest), 0)
    np.fill_diagonal(closer, 0)
    return closer.max(axis=1, initial=0)


def _assigner(centres: np.ndarray, closer: np.ndarray):
    """Assign each vector to its nearest centre; ``closer`` loosens each cluster's bounds."""
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = as_numbers(batch.column("vector"), np.int32).astype(np.float64)
            cluster = batch.column("cluster").to_numpy().copy()
            bound = batch.column("bound").to_numpy() - closer[cluster]
            distance = ((vectors - centres[cluster]) ** 2).sum(axis=1)
            unsure = np.flatnonzero(~(np.sqrt(distance) < bound - SLACK))
            some = vectors[unsure]
            # Whole numbers below 2**53, so these sums are exact and ties are real.
            every = (some ** 2).sum(axis=1)[:, None] - 2 * some @ centres.T + (centres ** 2).sum(axis=1)
            best = every.argmin(axis=1)
            cluster[unsure], distance[unsure] = best, every[np.arange(len(best)), best]
            every[np.arange(len(best)), best] = np.inf
            bound[unsure] = np.sqrt(every.min(axis=1))
            scans = batch.column("scans").to_numpy().copy()
            scans[unsure] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.array(cluster),
                 pa.array(distance.astype(np.int64)), pa.array(bound), pa.array(scans)],
                ["id", "vector", "cluster", "distance", "bound", "scans"])
    return assign


def cluster_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 16,
                    rounds: int = 3, scale: int = 64, dims: int = 64, seed: int = 1) -> DataFrame:
    """The cluster of each vector among ``k``, after ``rounds`` moves of the centres.

    Components become floor(scale * x). Centres start as the ``k`` vectors with
    the smallest SHA-256 of ``seed:key``, and move to the mean of their vectors,
    rounded down; a centre without vectors stays. Ties go to the lower number.

    Columns: the key, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances added up over the cluster and over all),
    ``centroid_sha256`` (of the centre's components, comma-joined) and ``scans``
    (how often the vector was compared with all centres).

    Vectors that are null, of another length than ``dims``, or with a null, NaN
    or infinite component have no row. Repeated rows count each time. Fewer
    than ``k`` vectors give as many centres; a null key never starts one before
    others. An empty table gives an empty result. Other columns are ignored.
    """
    tables = InterimTables(table.sparkSession, "clusters")
    ints = tables.save("vectors", scaled_vectors(table, vector, scale, dims, key)
                       .withColumnRenamed(key, "id"))
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = ints.orderBy(first.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centres = np.array([np.frombuffer(r[0], np.int32) for r in chosen], np.float64).reshape(-1, dims)
    state = ints.select("id", "vector", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"),
                        F.lit(-1.0).alias("bound"), F.lit(0).alias("scans"))
    closer = np.zeros(len(centres))
    for left in range(rounds, -1, -1):
        state = tables.save("state", state.mapInArrow(_assigner(centres, closer), state.schema))
        tables.drop("vectors")
        spread = {r[0]: r[1:] for r in state.groupBy("cluster").agg(
            F.max("distance"), F.sum("distance")).collect()}
        if left:
            moved = means_by_code(state.select("vector", "cluster"), lambda b: b.column("cluster").to_numpy(),
                                  centres.astype(np.int64)[None])[0].astype(np.float64)
            radius = np.sqrt([spread.get(c, (0, 0))[0] for c in range(len(centres))])
            closer, centres = closest_approach(centres, moved, radius), moved

    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
             for c in centres.astype(np.int64).tolist()]
    sums = [spread.get(c, (0, 0))[1] for c in range(len(centres))]

    def of_cluster(values: list, kind: str) -> Column:
        return F.get(F.lit(values).cast(f"array<{kind}>"), F.col("cluster"))
    return state.select(F.col("id").alias(key), "cluster", "distance",
                        of_cluster(sums, "long").alias("cluster_inertia"),
                        F.lit(sum(sums)).cast("long").alias("inertia"),
                        of_cluster(names, "string").alias("centroid_sha256"), "scans")


def run_cluster_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return cluster_vectors(load(spark, folder, "embeddings"))
