"""Add columns that Python computes batch by batch, keeping every other column of a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` less the columns that go by one of ``names``, in any case."""
    taken = {name.lower() for name in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def append_columns(
    df: DataFrame,
    inputs: Sequence[str],
    added: str,
    compute: Callable[..., Sequence[Sequence]],
) -> DataFrame:
    """``df`` with the columns of the DDL string ``added`` at its end.

    ``compute`` gets one list of Python values per column of ``inputs`` and
    returns one list per added column.  A column of ``df`` that has the name of
    an added one is replaced.  No row moves: the job stays in its stage.
    """
    new = T._parse_datatype_string(added)
    kept = [c for c in df.columns if c.lower() not in {f.name.lower() for f in new.fields}]
    sent = df.select(
        *[F.col(f"`{c}`") for c in kept],
        *[F.col(f"`{c}`").alias(f"__input_{i}") for i, c in enumerate(inputs) if c not in kept],
    )
    names = [c if c in kept else f"__input_{i}" for i, c in enumerate(inputs)]
    schema = T.StructType([*df.select([F.col(f"`{c}`") for c in kept]).schema.fields, *new.fields])
    new_types = [f.type for f in to_arrow_schema(new)]

    def run(batches):
        for batch in batches:
            columns = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            results = compute(*[batch.column(batch.schema.get_field_index(n)).to_pylist() for n in names])
            columns += [pa.array(values, kind) for values, kind in zip(results, new_types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in schema.fields])

    return sent.mapInArrow(run, schema)
