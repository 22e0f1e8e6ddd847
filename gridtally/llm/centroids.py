"""K-means over whole-number vectors that skips distances by bounds on how far centroids have moved."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.storage import remove_stored
from gridtally.session import scratch_path

#: Components are kept as whole numbers of 1/256.
SCALE = 256
#: Distances between vectors of smaller components are exact, as sums of doubles.
LARGEST = 1 << 22

# A vector between rounds: its cluster, bounds on its distances from its own and from all other centroids, and the
# round that measured them.  Rows with ``sums`` hold the number and the sum of a task's vectors in a cluster instead.
_STATE = ("vec_id {id}, vector binary, cluster int, upper double, lower double, measured int, distance bigint, "
          "sums array<bigint>")


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each whole-number vector (row) from each centroid (column)."""
    v, c = vectors.astype(np.float64), centroids.astype(np.float64)
    return ((v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def reassign(vectors: np.ndarray, history: list[np.ndarray], cluster: np.ndarray, upper: np.ndarray,
             lower: np.ndarray, measured: np.ndarray) -> int:
    """Give each vector the nearest of the latest centroids, the smaller number if two are as near, in place.

    Bounds date from the round ``measured`` (-1: never).  They are loosened by
    the distance between the centroids of then and now, whatever way they took
    in between.  Where that can't tell, the own centroid's distance is measured,
    and where that can't either, all are.  Returns for how many all were.
    """
    now = history[-1]
    unsure = measured < 0
    for then in np.unique(measured[~unsure]):
        rows = np.flatnonzero(measured == then)
        moved = np.sqrt(((now - history[then]).astype(np.float64) ** 2).sum(axis=1))
        farthest = moved.argmax()
        others = np.where(cluster[rows] == farthest, np.delete(moved, farthest).max(initial=0.0), moved[farthest])
        low = (lower[rows] - others) * (1 - 1e-9) - 1e-6  # a margin for rounding
        close = upper[rows] + moved[cluster[rows]] >= low
        rows, low = rows[close], low[close]
        unsure[rows] = np.sqrt(((vectors[rows] - now[cluster[rows]]) ** 2).sum(axis=1)) >= low
    rows = np.flatnonzero(unsure)
    if len(rows):
        distances = squared_distances(vectors[rows], now)
        nearest, at = distances.argmin(axis=1), np.arange(len(rows))
        cluster[rows], upper[rows] = nearest, np.sqrt(distances[at, nearest])
        distances[at, nearest] = np.iinfo(np.int64).max
        lower[rows], measured[rows] = np.sqrt(distances.min(axis=1)), len(history) - 1
    return len(rows)


def _whole_numbers(vectors: pa.ListArray, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can take part, and their components as whole numbers."""
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    fitting = np.flatnonzero(sizes == dimensions)
    values = vectors.take(pa.array(fitting)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.floor(SCALE * values.reshape(-1, dimensions))
    usable = (np.abs(scaled) < LARGEST).all(axis=1)
    return fitting[usable], scaled[usable].astype(np.int32)


def _start(dimensions: int):
    def run(batches):
        for batch in batches:
            rows, vectors = _whole_numbers(batch.column("embedding"), dimensions)
            n = len(rows)
            nothing = np.zeros(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)), pa.array([v.tobytes() for v in vectors], pa.binary()),
                 pa.array(nothing, pa.int32()), pa.array(nothing), pa.array(nothing), pa.array(nothing - 1, pa.int32()),
                 pa.nulls(n, pa.int64()), pa.nulls(n, pa.list_(pa.int64()))], names=_names())
    return run


def _names() -> list[str]:
    return [part.split()[0] for part in _STATE.split(", ")]


def _round(history: list[np.ndarray], dimensions: int, last: bool):
    """Reassign stored vectors; the sums of a task's clusters follow its vectors."""
    def run(batches):
        sums = np.zeros((len(history[-1]), dimensions + 1), np.int64)
        ids = None
        for batch in batches:
            ids = batch.column("vec_id").type
            state = {c: batch.column(c).to_numpy(zero_copy_only=False).copy() for c in ("cluster", "upper", "lower", "measured")}
            packed = batch.column("vector")
            vectors = np.frombuffer(b"".join(packed.to_pylist()), np.int32).reshape(-1, dimensions).astype(np.int64)
            reassign(vectors, history, **state)
            distance = pa.nulls(len(vectors), pa.int64())
            if last:
                distance = pa.array(((vectors - history[-1][state["cluster"]]) ** 2).sum(axis=1))
            sums[:, 0] += np.bincount(state["cluster"], minlength=len(sums))
            np.add.at(sums[:, 1:], state["cluster"], vectors)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), packed, *[pa.array(x) for x in state.values()], distance,
                 pa.nulls(len(vectors), pa.list_(pa.int64()))], names=_names())
        used = np.flatnonzero(sums[:, 0])
        if len(used):
            n = len(used)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(n, ids), pa.nulls(n, pa.binary()), pa.array(used, pa.int32()), pa.nulls(n, pa.float64()),
                 pa.nulls(n, pa.float64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64()),
                 pa.array(sums[used].tolist(), pa.list_(pa.int64()))], names=_names())
    return run


def _seeds(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    order = [F.col("vec_id").isNull(), F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), F.col("vector")]
    first = vectors.orderBy(*order).select("vector").limit(clusters).collect()
    return np.array([np.frombuffer(r.vector, np.int32) for r in first], np.int64)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to the mean, rounded down, of their vectors; one without vectors stays."""
    moved = centroids.copy()
    each = state.where("sums is not null").select("cluster", F.posexplode("sums").alias("i", "n"))
    totals = {(r.cluster, r.i): int(r.n) for r in each.groupBy("cluster", "i").agg(
        F.sum(F.col("n").cast("decimal(20,0)")).alias("n")).collect()}
    for (cluster, i), total in totals.items():
        if i:
            moved[cluster, i - 1] = total // totals[cluster, 0]
    return moved


def cluster_vectors(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2) -> DataFrame:
    """Cluster the vectors of ``embeddings`` (vec_id, embedding) by k-means in whole numbers.

    Returns for each vector ``vec_id``, ``cluster``, ``distance`` (squared, from
    its centroid), ``cluster_inertia`` and ``inertia`` (its sum over the cluster
    and over all) and ``centroid_sha256``, a digest of the centroid.

    Components are rounded down to 1/256, centroids to whole units of that, so
    results don't depend on how rows are spread.  The first centroids are the
    vectors with the smallest hash of ``seed`` and id, those without an id last;
    fewer vectors than ``clusters`` give fewer clusters.  Null vectors, those of
    another length, and those with a null, non-finite or huge component (beyond
    +-16,384) take no part; without any vector the result is empty.  Repeated
    rows count each time.  Other columns are left out.

    Bounds lie beside the vectors in a table that each round writes anew; the
    driver holds nothing but centroids.
    """
    spark = embeddings.sparkSession
    schema = _STATE.format(id=embeddings.schema["vec_id"].dataType.simpleString())
    state, path = _written(spark, embeddings.select("vec_id", "embedding").mapInArrow(_start(dimensions), schema))
    history = [_seeds(state, clusters, seed)]
    for step in range(rounds + 1 if len(history[0]) else 0):
        vectors = state.where("vector is not null")
        before = path
        state, path = _written(spark, vectors.mapInArrow(_round(history, dimensions, step == rounds), schema))
        remove_stored(spark, before)
        if step < rounds:
            history.append(_means(state, history[-1]))
    found = state.where("vector is not null").select("vec_id", "cluster", "distance")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in history[-1].tolist()]
    of_clusters = spark.createDataFrame(
        [(r.cluster, r.n, sum(x.n for x in inertia), digests[r.cluster]) for r in inertia],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(of_clusters), "cluster").select("vec_id", "cluster", "distance", *of_clusters.columns[1:])


def _written(spark: SparkSession, state: DataFrame) -> tuple[DataFrame, str]:
    path = scratch_path(spark, "clustering")
    state.write.parquet(path)
    return spark.read.schema(state.schema).parquet(path), path
