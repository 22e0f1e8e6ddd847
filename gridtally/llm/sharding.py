"""A uniform shuffle of all rows into shards of exact size.

The driver draws how many rows of each file go to each shard (a multivariate
hypergeometric matrix, so every arrangement is equally likely).  Each file's
rows are dealt out in a random order to match, exchanged, and put in a new
random order within their shard.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gridtally.llm.columns import without
from gridtally.llm.storage import stored

#: Rows that are sorted together within a shard, and the most such parts a shard has.
SEGMENT_ROWS, MOST_SEGMENTS = 2_000, 4_096
_OWN = ("__file", "__row", "__segment", "__order", "shard", "slot")


def communication_matrix(file_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each file sends to each shard: file totals are ``file_rows``, shard totals differ by at most one."""
    draw, total = np.random.default_rng(seed), sum(file_rows)
    free = np.array([total // shards + (shard < total % shards) for shard in range(shards)], np.int64)
    matrix = np.zeros((len(file_rows), shards), np.int64)
    for i, rows in enumerate(file_rows):
        matrix[i] = draw.multivariate_hypergeometric(free, rows, method="marginals")
        free -= matrix[i]
    return matrix


@lru_cache(maxsize=4)
def _dealt(seed: int, file: int, counts: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Shard and new sort key of each row of a file, in the file's order."""
    draw = np.random.default_rng([seed, file])
    shards = draw.permutation(np.repeat(np.arange(len(counts), dtype=np.int32), counts))
    return shards, draw.integers(0, 1 << 62, len(shards))


def shuffle_into_shards(documents: DataFrame, shards: int = 24, seed: int = 20) -> DataFrame:
    """``documents`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by at most one row and don't depend on the rows'
    contents: equal rows, nulls and long texts are dealt like any others.
    Columns already called ``shard`` or ``slot`` are replaced.  A row's place
    follows from its place in a stored copy of the input, so a task that runs
    again gives the same answer.
    """
    table = stored(without(documents, _OWN), "shard-input")
    numbered = table.select("*", F.col("_metadata.file_name").alias("__name"), F.col("_metadata.row_index").alias("__row"))
    files = sorted((r[0], r[1]) for r in numbered.groupBy("__name").count().collect())
    number = {name: i for i, (name, _) in enumerate(files)}
    matrix = communication_matrix([rows for _, rows in files], shards, seed)
    segments = int(min(MOST_SEGMENTS, max(1, -(-sum(rows for _, rows in files) // (shards * SEGMENT_ROWS)))))
    width = -(-(1 << 62) // segments)

    def count(batches):
        for batch in batches:
            cells = np.zeros(shards * segments, np.int64)
            for file in batch.column("id").to_pylist():
                shard, order = _dealt(seed, file, tuple(matrix[file].tolist()))
                cells += np.bincount(shard * segments + order // width, minlength=len(cells))
            used = np.nonzero(cells)[0]
            yield pa.RecordBatch.from_pydict({"cell": pa.array(used), "rows": pa.array(cells[used])})

    sizes = np.zeros(shards * segments, np.int64)
    cells = table.sparkSession.range(len(files)).mapInArrow(count, "cell long, rows long")
    for cell, rows in cells.groupBy("cell").agg(F.sum("rows")).collect():
        sizes[cell] = rows
    sizes = sizes.reshape(shards, segments)
    starts = (np.cumsum(sizes, axis=1) - sizes).ravel()

    moved = T.StructType([*table.schema.fields, *T._parse_datatype_string("shard int, __segment int, __order long").fields])
    moved_arrow = [f.type for f in to_arrow_schema(moved)][-3:]

    def deal(batches):
        for batch in batches:
            names, rows = batch.column("__name").to_pylist(), np.asarray(batch.column("__row"))
            shard, order = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
            for name in set(names):
                here = np.array([n == name for n in names])
                to, key = _dealt(seed, number[name], tuple(matrix[number[name]].tolist()))
                shard[here], order[here] = to[rows[here]], key[rows[here]]
            added = [pa.array(x).cast(t) for x, t in zip((shard, order // width, order), moved_arrow)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *added], names=moved.names)

    placed = T.StructType([*table.schema.fields, *T._parse_datatype_string("shard int, slot long").fields])

    def place(batches):
        last, slot = -1, 0
        for batch in batches:
            cells = np.asarray(batch.column("shard")).astype(np.int64) * segments + np.asarray(batch.column("__segment"))
            begins = np.nonzero(np.diff(cells, prepend=last))[0]
            slots = np.arange(len(cells), dtype=np.int64) + slot
            for begin, end in zip(begins, [*begins[1:], len(cells)]):
                slots[begin:end] = starts[cells[begin]] + np.arange(end - begin)
            if len(cells):
                last, slot = cells[-1], slots[-1] + 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], batch.column("shard"), pa.array(slots)], names=placed.names)

    exchanged = numbered.mapInArrow(deal, moved).repartition("shard", "__segment")
    return exchanged.sortWithinPartitions("shard", "__segment", "__order").mapInArrow(place, placed)
