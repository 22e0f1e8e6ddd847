"""Nearest neighbours by cosine, through a forest of random-projection trees.

Every tree splits space by hyperplanes at medians of a sample.  A query walks
all trees through one priority queue, nearest hyperplanes first, until it has
reached enough leaves; the rows in those leaves are then ranked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.llm.storage import stored

#: Rows of one leaf that are compared with its queries at a time.
BLOCK_ROWS = 20_000


@dataclass(frozen=True)
class Forest:
    """``planes[t, n]`` and ``cuts[t, n]`` split node n of tree t; node n leads to 2n + 1 (at or under the cut) and 2n + 2."""

    planes: np.ndarray
    cuts: np.ndarray

    @property
    def inner(self) -> int:
        return self.cuts.shape[1]

    def leaves(self, units: np.ndarray) -> np.ndarray:
        """Leaf number (tree * leaves a tree + place) of each unit vector in each tree."""
        found = np.empty((len(units), len(self.cuts)), np.int64)
        for tree in range(len(self.cuts)):
            node = np.zeros(len(units), np.int64)
            while len(node) and node[0] < self.inner:
                side = np.einsum("ij,ij->i", units, self.planes[tree, node]) > self.cuts[tree, node]
                node = 2 * node + 1 + side
            found[:, tree] = tree * (self.inner + 1) + node - self.inner
        return found

    def search(self, units: np.ndarray, probes: int) -> Iterator[list[int]]:
        """The ``probes`` leaves nearest to each vector, over all trees together."""
        inner = self.inner
        for unit in units:
            margins = (self.planes @ unit - self.cuts).tolist()
            queue = [(0.0, tree, 0) for tree in range(len(margins))]
            reached: list[int] = []
            while queue and len(reached) < probes:
                far, tree, node = heappop(queue)
                while node < inner:
                    margin = margins[tree][node]
                    near = 2 * node + 1 + (margin > 0)
                    heappush(queue, (max(far, abs(margin)), tree, 4 * node + 3 - near))
                    node = near
                reached.append(tree * (inner + 1) + node - inner)
            yield reached


def fit_forest(sample: np.ndarray, trees: int, leaf_rows: int, seed: int = 11) -> Forest:
    """Trees whose leaves each hold about ``leaf_rows`` of the ``sample`` of unit vectors."""
    draw = np.random.default_rng(seed)
    depth = max(0, int(np.ceil(np.log2(max(1, len(sample)) / leaf_rows))))
    width = sample.shape[1]
    planes, cuts = np.zeros((trees, (1 << depth) - 1, width)), np.zeros((trees, (1 << depth) - 1))
    for tree in range(trees):
        parts = [np.arange(len(sample))]
        for node in range((1 << depth) - 1):
            here = parts[node]
            plane = draw.normal(size=width)
            if len(here) > 1:
                one, other = sample[draw.choice(here, 2, replace=False)]
                plane = one - other if (one != other).any() else plane
            planes[tree, node] = plane / np.linalg.norm(plane)
            heights = sample[here] @ planes[tree, node]
            cuts[tree, node] = np.median(heights) if len(here) else 0.0
            parts += [here[heights <= cuts[tree, node]], here[heights > cuts[tree, node]]]
    return Forest(planes, cuts)


def _usable(rows: DataFrame) -> DataFrame:
    """One finite, non-zero vector per id; of a repeated id's vectors the smallest counts."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def _matrix(column: pd.Series | pa.Array) -> np.ndarray:
    return np.array(column.to_pylist() if isinstance(column, pa.Array) else column.tolist(), float)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # else squares of tiny or huge numbers are lost
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _nearest_in_block(count: int):
    """Scores one block of rows against one block of queries; keeps each query's ``count`` nearest."""

    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = {"probe": [], "vec_id": [], "score": []}
        if len(rows) and len(queries):
            units, ids = _unit(_matrix(rows["embedding"])), rows["vec_id"].to_numpy()
            for begin in range(0, len(queries), 256):
                part = queries.iloc[begin : begin + 256]
                wanted = _unit(_matrix(part["embedding"]))
                rough = wanted @ units.T
                least = np.partition(rough, -min(count, len(units)), axis=1)[:, -min(count, len(units))] - 1e-9
                for probe, unit, scores, low in zip(part["probe"], wanted, rough, least):
                    near = np.nonzero(scores >= low)[0]
                    exact = (units[near] * unit).sum(axis=1)  # equal vectors get equal scores, whatever block they are in
                    best = np.lexsort((ids[near], -exact))[:count]
                    found["probe"] += [probe] * len(best)
                    found["vec_id"] += ids[near][best].tolist()
                    found["score"] += exact[best].tolist()
        return pd.DataFrame(found)

    return run


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, count: int = 5, trees: int = 4, leaves: int = 64, probes: int = 80,
    sample_rows: int = 16_000, block_queries: int = 4_000,
) -> DataFrame:
    """For each of ``queries`` its ``count`` nearest among ``rows`` (both vec_id, embedding), itself left out.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision; ties go to the smaller id.  Vectors that are null, zero, of an
    unusual length or hold a null or non-finite number take no part.

    The forest is fitted on at most ``sample_rows`` rows, chosen by hash; every
    row is indexed.  ``probes`` of the forest's ``trees * leaves`` leaves are
    searched per query: the default finds over nine tenths of the true
    neighbours even of vectors without any structure; clustered ones need far
    fewer.  Equal vectors are searched once, and of more than ``count`` + 1
    equal rows only those with the smallest ids can be among the nearest.
    """
    usable = stored(_usable(rows.select("vec_id", "embedding")), "vectors")
    lengths = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    width, total = (lengths[0][0], lengths[0][1]) if lengths else (1, 0)
    usable = usable.where(F.size("embedding") == width)
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = usable.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= count + 1).drop("place")
    asked = _usable(queries.select("vec_id", "embedding")).where(F.size("embedding") == width)
    asked = stored(asked.withColumn("probe", F.min("vec_id").over(Window.partitionBy("embedding"))), "queries")
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toPandas()
    units = _unit(_matrix(sample["embedding"])) if len(sample) else np.zeros((0, width))
    forest = fit_forest(units, trees, max(1.0, len(sample) / leaves))
    cells = len(forest.cuts) * (forest.inner + 1)
    row_blocks = -(-total * trees // (cells * BLOCK_ROWS)) or 1
    query_blocks = -(-asked.count() * min(probes, cells) // (cells * block_queries)) or 1

    def index(batches):
        for batch in batches:
            vectors = batch.column("embedding")
            found = forest.leaves(_unit(_matrix(vectors))) if batch.num_rows else np.zeros((0, trees), np.int64)
            at = np.repeat(np.arange(batch.num_rows), found.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), batch.column("vec_id").take(pa.array(at)), vectors.take(pa.array(at))], names=["leaf", "vec_id", "embedding"])

    def probe(batches):
        for batch in batches:
            vectors = batch.column("embedding")
            found = list(forest.search(_unit(_matrix(vectors)), probes)) if batch.num_rows else []
            at = np.repeat(np.arange(len(found)), [len(x) for x in found]).astype(np.int64)
            leaf = np.concatenate([np.empty(0, np.int64), *found]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(leaf), batch.column("probe").take(pa.array(at)), vectors.take(pa.array(at))], names=["leaf", "probe", "embedding"])

    kind = dict(usable.dtypes)["embedding"]
    placed = indexed.select("vec_id", "embedding").mapInArrow(index, f"leaf long, vec_id long, embedding {kind}").select(
        "*", F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)).alias("rows"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("queries"),
    )
    sought = asked.where("probe = vec_id").select("probe", "embedding").mapInArrow(probe, f"leaf long, probe long, embedding {kind}").select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1).cast("long"))).alias("rows"),
        F.pmod(F.xxhash64("probe"), F.lit(query_blocks)).cast("int").alias("queries"),
    )
    key = ["leaf", "rows", "queries"]
    found = placed.groupBy(*key).cogroup(sought.groupBy(*key)).applyInPandas(_nearest_in_block(count + 1), "probe long, vec_id long, score double")
    best = Window.partitionBy("probe").orderBy(F.desc("score"), "vec_id")
    found = found.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= count + 1)
    own = Window.partitionBy("query_id").orderBy("place")
    return (
        asked.select(F.col("vec_id").alias("query_id"), "probe").join(found, "probe").where("query_id <> vec_id")
        .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
