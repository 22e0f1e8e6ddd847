"""Remove passages that an earlier document already has, word for word.

A window is a run of consecutive words.  Hashes of all windows would outweigh
the texts, so documents first exchange *anchors*: of every window, the short
run of words inside it with the smallest hash.  Equal windows have equal
anchors, and few windows lie round an anchor that another document shares.
Only those are exchanged in full.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.columns import append_columns
from gridtally.llm.storage import stored

#: Words of an anchor.
ANCHOR = 5
_WORD = re.compile(rb"[^ \t-\r]+")
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * _MIX[1]
    x = (x ^ (x >> np.uint64(33))) * _MIX[2]
    return x ^ (x >> np.uint64(33))


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words."""
    count = len(words) - size + 1
    found = np.full(count, size, np.uint64)
    for i in range(size):
        found = found * _MIX[0] + words[i : i + count]
    return _mixed(found)


def window_hashes(words: Sequence[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and anchor of each window of a text; none for a text with fewer words."""
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count, short = len(words) - window + 1, _runs(hashes, min(ANCHOR, window))
    anchors = short[:count].copy()
    for i in range(1, window - min(ANCHOR, window) + 1):
        np.minimum(anchors, short[i : i + count], out=anchors)
    # The smallest of several hashes is itself small; mixing spreads anchors over all partitions again.
    return _runs(hashes, window).view(np.int64), _mixed(anchors).view(np.int64)


def _anchors(window: int):
    def run(batches):
        for batch in batches:
            found, owners = [np.empty(0, np.int64)], []
            for text in batch.column("text").to_pylist():
                found.append(np.unique(window_hashes((text or "").encode().split(), window)[1]))
                owners.append(len(found[-1]))
            ids = np.repeat(np.asarray(batch.column("doc_id")), owners)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(ids)], names=["anchor", "doc_id"])

    return run


def _windows(window: int):
    def run(batches):
        for batch in batches:
            found, owners = [np.empty(0, np.int64)], []
            for text, shared in zip(batch.column("text").to_pylist(), batch.column("anchors")):
                hashes, anchors = window_hashes((text or "").encode().split(), window)
                found.append(np.unique(hashes[np.isin(anchors, np.asarray(shared.values))]))
                owners.append(len(found[-1]))
            ids = np.repeat(np.asarray(batch.column("doc_id")), owners)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(ids)], names=["window", "doc_id"])

    return run


def repeated_windows(documents: DataFrame, window: int) -> DataFrame:
    """Per ``doc_id`` the hashes ``windows`` of its windows that also start in a document with a smaller id."""
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    anchors = texts.mapInArrow(_anchors(window), "anchor long, doc_id long")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    marked = stored(
        anchors.join(shared.select("anchor"), "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")), "shared-anchors"
    )
    windows = stored(texts.join(marked, "doc_id").mapInArrow(_windows(window), "window long, doc_id long"), "shared-windows")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    later = windows.join(first.select("window", "low"), "window").where("doc_id > low")
    return later.groupBy("doc_id").agg(F.collect_set("window").alias("windows"))


def _cut(window: int):
    def compute(texts: Sequence[str | None], repeated: Sequence[list[int] | None]):
        kept, totals, removed = [], [], []
        for text, hashes in zip(texts, repeated):
            data = (text or "").encode()
            words = data.split()
            totals.append(len(words))
            if not hashes:
                kept.append(text)
                removed.append(0)
                continue
            starts = np.isin(window_hashes(words, window)[0], np.array(hashes, np.int64))
            edges = np.zeros(len(words) + 1, np.int64)
            edges[: len(starts)] += starts
            edges[window:] -= starts
            covered = np.cumsum(edges[:-1]) > 0
            removed.append(int(covered.sum()))
            spans = [m.start() for m in _WORD.finditer(data)] + [len(data)]
            turns = np.nonzero(np.diff(covered, prepend=True, append=True))[0].tolist()  # where kept words begin and end
            kept.append(b"".join(data[spans[b] : spans[e]] for b, e in zip(turns[::2], turns[1::2])).decode())
        return kept, totals, removed

    return compute


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """``documents`` with ``kept_text``, ``n_words`` and ``n_removed``.

    A word goes if a run of ``window`` words that covers it also starts in a
    document with a smaller ``doc_id``; all runs are judged on the texts as
    given.  What is kept keeps its white space.  A repeat within one document
    stays.  A null text stays null, and a row with a null id is neither cut nor
    compared with.
    """
    repeated = repeated_windows(documents, window).withColumnsRenamed({"doc_id": "__id", "windows": "__windows"})
    joined = documents.join(repeated, F.col("doc_id") == F.col("__id"), "left").drop("__id")
    return append_columns(joined, ["text", "__windows"], "kept_text string, n_words long, n_removed long", _cut(window)).drop("__windows")
