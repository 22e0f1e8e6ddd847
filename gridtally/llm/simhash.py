"""Near-duplicate documents by SimHash fingerprints, looked up through the binary Golay code.

The code's 4,096 words of 23 bits leave no vector further than 3 bits away, so
vectors 2 bits apart always have a codeword within 4 bits of both.  A vector
has 1 or 6 such codewords, whose numbers serve as its keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.columns import append_columns
from gridtally.llm.components import connected_components
from gridtally.llm.storage import stored

#: Generator polynomial of the code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
#: First bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Fingerprints under one key that are compared directly; larger buckets go through midpoints.
BUCKET = 64


def _remainder(vectors: np.ndarray) -> np.ndarray:
    """Syndromes: remainders of 23-bit polynomials on division by the generator."""
    left = vectors.astype(np.int64)
    for bit in range(22, 10, -1):
        left ^= ((left >> bit) & 1) * (GENERATOR << (bit - 11))
    return left


def _patterns() -> np.ndarray:
    """Per syndrome: the flips of at most 4 bits that lead to a codeword; -1 where there are fewer than 6."""
    flips = np.array([sum(1 << b for b in chosen) for size in range(5) for chosen in combinations(range(23), size)])
    table, filled = np.full((2048, 6), -1, np.int64), np.zeros(2048, np.int64)
    for syndrome, flip in zip(_remainder(flips).tolist(), flips.tolist()):
        table[syndrome, filled[syndrome]] = flip
        filled[syndrome] += 1
    return table


PATTERNS = _patterns()


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of 64-bit fingerprints, and the position of the fingerprint that each belongs to.

    Of three segments, two differing bits leave one intact.  A key is an intact
    segment with the number of a codeword near the next segment, so any two
    fingerprints 2 or fewer bits apart share one.
    """
    keys, owners = [], []
    for i, (first, width) in enumerate(SEGMENTS):
        at, wide = SEGMENTS[(i + 1) % 3]
        exact = (fingerprints >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1)
        near = (fingerprints >> np.uint64(at)).astype(np.int64) & ((1 << wide) - 1)
        flips = PATTERNS[_remainder(near)]
        row, column = np.nonzero(flips >= 0)
        codeword = (near[row] ^ flips[row, column]) >> 11
        keys.append((i << 34) | (exact[row] << 12) | codeword)
        owners.append(row)
    return np.concatenate(keys), np.concatenate(owners)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64 bits, each set if over half the text's shingles have it set in their XXH64 (seed 42); 0 without words.

    A-Z are lower-cased, words end at ASCII white space, and a text with fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42)), np.uint64)
    bits = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), 1 << 16):
        part = np.unpackbits(hashes[begin : begin + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        bits += part.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view(np.uint64)[0])


def _keyed(batches):
    for batch in batches:
        prints = np.asarray(batch.column("print")).view(np.uint64)
        keys, owners = golay_keys(prints)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[owners].view(np.int64))], names=["key", "print"])


def _midpoints(batches):
    """Each fingerprint under itself and every fingerprint one bit away: two share one exactly if 2 or fewer bits apart."""
    flips = np.concatenate([[0], np.uint64(1) << np.arange(64, dtype=np.uint64)]).astype(np.uint64)
    for batch in batches:
        prints = np.asarray(batch.column("print")).view(np.uint64)
        middle = (prints[:, None] ^ flips).ravel().view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(middle), pa.array(np.repeat(prints, 65).view(np.int64))], names=["middle", "print"])


def _linked(max_bits: int):
    """Links that connect the fingerprints of a bucket just as all its pairs within ``max_bits`` would."""

    def run(batches):
        for batch in batches:
            found = set()
            for members in batch.column("prints").to_pylist():
                prints = np.array(members, np.int64).view(np.uint64)
                near = np.bitwise_count(prints[:, None] ^ prints) <= max_bits
                left = np.ones(len(prints), bool)
                while left.any():
                    reached = np.zeros(len(prints), bool)
                    edge = [int(np.argmax(left))]
                    reached[edge] = True
                    while edge:
                        at = edge.pop()
                        new = np.nonzero(near[at] & ~reached)[0]
                        reached[new] = True
                        edge += new.tolist()
                        found.update((members[at], members[i]) for i in new)
                    left &= ~reached
            pairs = list(found)
            yield pa.RecordBatch.from_pydict({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``print`` as all pairs ``max_bits`` (at most 2) apart would.

    Buckets of at most ``BUCKET`` fingerprints are compared directly.  In larger
    ones the fingerprints are grouped by midpoint instead, at most 65 to a
    group, so the work stays in proportion to their number and no pair is lost.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("fingerprints can be linked at 0, 1 or 2 differing bits")
    keyed = prints.select("print").mapInArrow(_keyed, "key long, print long")
    sizes = stored(keyed.groupBy("key").count().where("count > 1"), "fingerprint-buckets")
    shared = keyed.join(sizes, "key")
    small = shared.where(F.col("count") <= BUCKET).groupBy("key").agg(F.collect_list("print").alias("prints"))
    large = shared.where(F.col("count") > BUCKET).select("print").distinct().mapInArrow(_midpoints, "middle long, print long")
    middles = large.groupBy("middle").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    return small.select("prints").unionByName(middles.select("prints")).mapInArrow(_linked(max_bits), "a long, b long")


def _fingerprints(documents: DataFrame, shingle_words: int, carried: Sequence[str]) -> DataFrame:
    """``carried`` columns of ``documents`` and the fingerprint ``print`` of each text, as a stored table."""
    return stored(
        append_columns(
            documents.select(*carried, "text"), ["text"], "print long",
            lambda texts: [[int(np.uint64(fingerprint(t, shingle_words)).view(np.int64)) for t in texts]],
        ).select(*carried, "print"),
        "fingerprints",
    )


def _rooted(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints`` (distinct ``print``) with ``root``, the same for all fingerprints that links connect."""
    roots = connected_components(fingerprint_links(prints, max_bits))
    return prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): ``fingerprint`` (16 hex digits) and ``component_id``.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id that links lead to, the row's own
    included.  Equal texts always share it.  Texts without words have
    fingerprint zero and link like others.  A null id is never the smallest; it
    is null only where the whole component has none.
    """
    rows = _fingerprints(documents, shingle_words, ["doc_id"])
    rooted = _rooted(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), max_bits)
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(rooted.join(firsts, "root").select("print", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``documents`` (doc_id, text) for each group of texts that links connect, unchanged.

    It's the row with the smallest id; a row without one stays only where the
    whole group has none.  Ids may repeat: rows are told apart by a number that
    is stored with them, so of several rows with the smallest id one stays.
    """
    numbered = stored(documents.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    rows = _fingerprints(numbered, shingle_words, ["doc_id", "__row"])
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")
    rooted = _rooted(rows.groupBy("print").agg(F.min(place).alias("first")), max_bits)
    kept = rooted.groupBy("root").agg(F.min("first").alias("first")).select(F.col("first")["__row"].alias("__row"))
    return numbered.join(kept, "__row", "left_semi").select([F.col(f"`{c}`") for c in documents.columns])
