"""Gradient-boosted trees for yes-or-no questions on a few numeric features."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.storage import stored

#: Shares of the examples at which a feature may be cut.
CUTS = np.linspace(0.02, 0.98, 33).tolist()
#: Rows that a task looks at in one go.
BLOCK = 20_000


def _cuts(examples: DataFrame) -> list[np.ndarray]:
    """Where each feature may be cut: quantiles over all examples."""
    first = examples.select("features").first()
    if first is None:
        return []
    found = examples.agg(*[F.percentile(F.get("features", F.lit(f)), CUTS) for f in range(len(first.features))]).first()
    return [np.unique(quantiles) for quantiles in found]


def _binned(examples: DataFrame, cuts: list[np.ndarray]) -> DataFrame:
    """Examples as the number of cuts below each feature, a byte each; equal ones are added up."""
    def run(batches):
        for batch in batches:
            rows = np.array(batch.column("features").to_pylist()).reshape(batch.num_rows, len(cuts))
            bins = np.column_stack([np.searchsorted(c, rows[:, f]) for f, c in enumerate(cuts)]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [pa.array([b.tobytes() for b in bins], pa.binary()), batch.column("yes"), batch.column("count")], names=["bins", "yes", "count"])

    rows = examples.select("features", F.col("yes").cast("long").alias("yes"), F.col("count").cast("long").alias("count"))
    summed = rows.mapInArrow(run, "bins binary, yes long, count long").groupBy("bins").agg(
        F.sum("yes").alias("yes"), F.sum("count").alias("count"))
    return stored(summed.sortWithinPartitions("bins"), "binned-examples")


def _blocks(rows):
    """Binned examples as arrays of bins, yes and count."""
    while block := list(islice(rows, BLOCK)):
        bins, yes, count = zip(*block)
        yield np.frombuffer(b"".join(bins), np.uint8).reshape(len(block), -1), np.array(yes, float), np.array(count, float)


@dataclass
class BoostedTrees:
    """An additive model of small trees.  A tree is a list of nodes (feature, cut, left, right, value); leaves have feature -1."""

    depth: int = 3
    rate: float = 0.3
    rounds: int = 40
    least_leaf: int = 5
    start: float = 0.0
    trees: list[list[tuple]] = field(default_factory=list)

    def fit(self, examples: DataFrame) -> BoostedTrees:
        """Fit to all ``examples`` (features array<double>, yes, count) by logistic loss.

        A row stands for ``count`` examples, of which ``yes`` are yes.  Spark
        tasks sum up what each possible cut would part, one level of a tree at a
        time; only these sums come together.
        """
        self.start, self.trees = 0.0, []
        cuts = _cuts(examples)
        if not cuts:
            return self
        binned = _binned(examples, cuts)
        yes, count = binned.agg(F.sum("yes"), F.sum("count")).first()
        share = (yes + 0.5) / (count + 1)
        self.start = float(np.log(share / (1 - share)))
        blocks = binned.rdd.mapPartitions(_blocks).persist(StorageLevel.MEMORY_AND_DISK)
        for _ in range(self.rounds):
            self.trees.append(self._grown(lambda nodes, leaves: self._sums(blocks, nodes, leaves, [len(c) for c in cuts])))
        blocks.unpersist()
        self.trees = [[(f, float(cuts[f][int(cut)]) if f >= 0 else 0.0, *rest) for f, cut, *rest in nodes] for nodes in self.trees]
        return self

    def _grown(self, sums: Callable[[list[tuple], list[int]], np.ndarray]) -> list[tuple]:
        """A tree whose cuts are bin numbers, grown level by level."""
        nodes, leaves = [(-1, 0.0, 0, 0, 0.0)], [0]
        for _ in range(self.depth):
            parted = []
            for leaf, found in zip(leaves, sums(nodes, leaves) if leaves else ()):
                whole = found[:, 0].sum(axis=1)  # every feature parts the same examples
                nodes[leaf] = (-1, 0.0, 0, 0, self._value(whole))
                low = np.cumsum(found, axis=2)[:, :, :-1]
                high = whole[:, None, None] - low
                gain = low[0] ** 2 / (low[1] + 1.0) + high[0] ** 2 / (high[1] + 1.0)
                gain[(low[2] < self.least_leaf) | (high[2] < self.least_leaf)] = -np.inf
                if gain.max() > whole[0] ** 2 / (whole[1] + 1.0) + 1e-6:
                    feature, cut = np.unravel_index(np.argmax(gain), gain.shape)
                    at = len(nodes)
                    nodes[leaf] = (int(feature), float(cut), at, at + 1, 0.0)
                    nodes += [(-1, 0.0, 0, 0, self._value(part[:, feature, cut])) for part in (low, high)]
                    parted += [at, at + 1]
            leaves = parted
        return nodes

    def _value(self, sums: np.ndarray) -> float:
        return float(self.rate * sums[0] / (sums[1] + 1.0))

    def _sums(self, blocks: RDD, nodes: list[tuple], leaves: list[int], sizes: list[int]) -> np.ndarray:
        """Residual, weight and number of the examples in each of ``leaves``, by feature and bin."""
        width, size = len(sizes), max(sizes) + 1
        shape, places = (3, len(leaves), width, size), np.full(len(nodes), -1)
        places[leaves] = np.arange(len(leaves))

        def run(found):
            total = np.zeros(shape)
            for rows, yes, count in found:
                chance, place = self.chance(rows), places[self._leaves(nodes, rows)]
                here = place >= 0
                cells = ((place[here, None] * width + np.arange(width)) * size + rows[here]).ravel()
                for i, values in enumerate((yes - count * chance, count * chance * (1 - chance), count)):
                    total[i] += np.bincount(cells, np.repeat(values[here], width), total[i].size).reshape(shape[1:])
            yield total

        return sum(blocks.mapPartitions(run).collect()).swapaxes(0, 1)

    @staticmethod
    def _leaves(nodes: list[tuple], rows: np.ndarray) -> np.ndarray:
        """The leaf that each row falls into."""
        feature, cut, left, right, _ = (np.array(x) for x in zip(*nodes))
        at = np.zeros(len(rows), np.int64)
        while (inner := feature[at] >= 0).any():
            low = rows[np.arange(len(rows)), np.maximum(feature[at], 0)] <= cut[at]
            at = np.where(inner, np.where(low, left[at], right[at]), at)
        return at

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """Probability of yes per row."""
        margin = np.full(len(rows), self.start)
        for nodes in self.trees:
            margin += np.array([node[4] for node in nodes])[self._leaves(nodes, rows)]
        return 1 / (1 + np.exp(-margin))
