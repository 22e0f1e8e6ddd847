"""Log files as sets of lines: content digests, the file ledger and new-file selection.

A file's content is its lines in ``line_no`` order, each followed by ``\\n``,
UTF-8 encoded; its hash is the lower-case MD5 hex of that content.  MD5 is not
decomposable, so each file is hashed by one task, but the lines stream through
it in order: nothing holds a whole file in memory.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Workers may not have this package installed, so its task code travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DIGEST_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("hash", T.StringType()),
    T.StructField("n_lines", T.LongType()),
])


def _stream_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash runs of rows sorted by (host, file_name, line_no), carrying state across batches."""
    cur_key = None
    md5 = None
    n = 0
    out: list[tuple] = []
    for pdf in batches:
        if pdf.empty:
            continue
        keys = list(zip(pdf["host"].tolist(), pdf["file_name"].tolist()))
        texts = pdf["line"].tolist()
        start = 0
        size = len(keys)
        while start < size:
            key = keys[start]
            stop = start
            while stop < size and keys[stop] == key:
                stop += 1
            if key != cur_key:
                if cur_key is not None:
                    out.append((cur_key[0], cur_key[1], md5.hexdigest(), n))
                cur_key, md5, n = key, hashlib.md5(), 0
            chunk = "\n".join(texts[start:stop]) + "\n"
            md5.update(chunk.encode("utf-8"))
            n += stop - start
            start = stop
        if len(out) >= 1000:
            yield pd.DataFrame(out, columns=[f.name for f in DIGEST_SCHEMA.fields])
            out = []
    if cur_key is not None:
        out.append((cur_key[0], cur_key[1], md5.hexdigest(), n))
    if out:
        yield pd.DataFrame(out, columns=[f.name for f in DIGEST_SCHEMA.fields])


def file_digests(lines: DataFrame) -> DataFrame:
    """One row per ``(host, file_name)``: MD5 hex of its content and its line count."""
    ordered = (
        lines.select("host", "file_name", "line_no", "line")
        .repartition("host", "file_name")
        .sortWithinPartitions("host", "file_name", "line_no")
    )
    return ordered.mapInPandas(_stream_digests, DIGEST_SCHEMA)


def new_files(digests: DataFrame, ledger: DataFrame, reparse: bool = False) -> DataFrame:
    """Files whose ``(host, hash)`` is not in the ledger; all files when ``reparse``.

    The ledger's file name does not matter: a copy with equal content is
    skipped, and a grown file has a new hash and is read again.
    """
    if reparse:
        return digests
    seen = ledger.select(F.col("host_name").alias("host"), "hash").distinct()
    return digests.join(seen, ["host", "hash"], "left_anti")
