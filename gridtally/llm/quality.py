"""Quality rules: plain limits, then robust outliers among documents of one language and source.

Each group's usual statistics are a minimum-covariance-determinant estimate:
the centre and covariance of the tightest three quarters of its documents,
drawn towards those of its language, the more so the fewer documents it has.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.columns import append_columns
from gridtally.llm.storage import stored

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
#: Statistics per document, each on a scale where a group's ordinary documents lie about evenly round a centre:
#: log of the mean word length, and the roots of the shares of symbols, repeated lines and repeated phrases.
MEASURES = 4
#: The least standard deviation taken for each, as most documents have none of the last three.
LEAST_SPREAD = (0.05, 0.06, 0.12, 0.10)
#: Documents that each group is given beforehand, so that a few rows make no sharp estimate: ones of typical spread
#: for a language, ones like those of its language for a source.
PRIOR_ROWS = 20
SHARE = 0.75
STEPS = 3
_SYMBOLS = b"#*$%&|<>"
_PRIME = np.uint64(0x100000001B3)


def _repeated(words: list[bytes], size: int = 5) -> int:
    """Words that lie in a window of ``size`` words found more than once."""
    count = len(words) - size + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(count, np.uint64)
    for j in range(size):
        windows = windows * _PRIME + (hashes[j : j + count] ^ (hashes[j : j + count] >> np.uint64(31)))
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(count, bool)
    starts[order[1:][same]] = starts[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:count] += starts
    edges[size:] -= starts
    return int((np.cumsum(edges) > 0).sum())


def _count(texts: Sequence[str | None]):
    rows = []
    for text in texts:
        data = (text or "").encode()
        words = data.split()
        lines = [line for line in data.split(b"\n") if line.strip()]
        chars = sum(map(len, words)) if len(data) == len(text or "") else len(b"".join(words).decode())
        symbols = len(data) - len(data.translate(None, _SYMBOLS))
        doubled, again = len(lines) - len(set(lines)), _repeated(words)
        n = len(words)
        measures = [
            math.log((chars + 100) / (n + 20)), math.sqrt(symbols / (chars + 100)),
            math.sqrt(doubled / (len(lines) + 5)), math.sqrt(again / (n + 20)),
        ]
        rows.append((n, chars, symbols, doubled, again, measures))
    return list(zip(*rows)) if rows else [[]] * 6


def _distance(measures: str, centre: str, inverse: str) -> Column:
    """Squared Mahalanobis distance."""
    off = [F.col(measures)[i] - F.col(centre)[i] for i in range(MEASURES)]
    terms = [off[i] * off[j] * F.col(inverse)[i * MEASURES + j] for i in range(MEASURES) for j in range(MEASURES)]
    return sum(terms[1:], terms[0])


def _consistency(share: float) -> float:
    """What the covariance of the nearest ``share`` of normal vectors must be multiplied by to match that of all.

    Closed forms of the chi-square distribution with 4 and 6 degrees of freedom.
    """
    low, high = 0.0, 100.0
    for _ in range(60):
        x = (low + high) / 2
        low, high = (x, high) if 1 - math.exp(-x / 2) * (1 + x / 2) < share else (low, x)
    return share / (1 - math.exp(-x / 2) * (1 + x / 2 + x * x / 8))


def _tightest(levels: pd.DataFrame) -> pd.DataFrame:
    """New centre and inverse covariance of one group, from sums per level of distance."""
    levels = levels.sort_values("level")
    total = levels["n"].sum()
    before = levels["n"].cumsum() - levels["n"]
    inner = levels[before < SHARE * total]
    n = inner["n"].sum()
    centre = np.array(levels["centre"].iloc[0], float)
    first = np.sum([np.array(x, float) for x in inner["first"]], axis=0) / n
    second = np.sum([np.array(x, float) for x in inner["second"]], axis=0).reshape(MEASURES, MEASURES) / n
    least = np.diag(np.square(LEAST_SPREAD))
    centre, prior = centre + first, 4 * least
    if levels["wider_centre"].iloc[0] is not None:
        centre = (n * centre + PRIOR_ROWS * np.array(levels["wider_centre"].iloc[0], float)) / (n + PRIOR_ROWS)
        prior = np.linalg.inv(np.array(levels["wider_inverse"].iloc[0], float).reshape(MEASURES, MEASURES)) - least
    spread = (second - np.outer(first, first)) * _consistency(min(n / total, 0.999)) * n + PRIOR_ROWS * prior
    inverse = np.linalg.inv(spread / (n + PRIOR_ROWS) + least)
    return pd.DataFrame({
        "group": [levels["group"].iloc[0]], "centre": [centre.tolist()], "inverse": [inverse.ravel().tolist()],
        "wider_centre": [levels["wider_centre"].iloc[0]], "wider_inverse": [levels["wider_inverse"].iloc[0]],
    })


def usual_statistics(rows: DataFrame, wider: DataFrame | None = None) -> DataFrame:
    """Per ``group`` of ``rows`` (group, measures): ``centre`` and ``inverse`` covariance of its tightest part.

    With ``wider``, the same for wider groups, ``rows`` also name the ``wider_group``
    of each group, and estimates are drawn towards its own as by ``PRIOR_ROWS`` more documents.

    Starts from medians and quartiles.  Each step then measures all rows, sums
    them by level of distance in one aggregation, and refits on the nearest
    three quarters, which never raises the determinant beyond the width of a level.
    """
    quartiles = [F.percentile_approx(F.col("measures")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(MEASURES)]
    spread = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(LEAST_SPREAD[i])) for i in range(MEASURES)]
    if wider is None:
        groups = rows.groupBy("group").agg(*quartiles).withColumns({c: F.lit(None).cast("array<double>") for c in ("wider_centre", "wider_inverse")})
        middle = [F.col(f"q{i}")[1] for i in range(MEASURES)]
    else:
        named = wider.select(F.col("group").alias("wider_group"), F.col("centre").alias("wider_centre"), F.col("inverse").alias("wider_inverse"))
        groups = rows.groupBy("group").agg(*quartiles, F.count("*").alias("n"), F.first("wider_group").alias("wider_group")).join(named, "wider_group")
        middle = [(F.col("n") * F.col(f"q{i}")[1] + PRIOR_ROWS * F.col("wider_centre")[i]) / (F.col("n") + PRIOR_ROWS) for i in range(MEASURES)]
    found = groups.select(
        "group", "wider_centre", "wider_inverse", F.array(*middle).alias("centre"),
        F.array(*[1 / (spread[i] * spread[i]) if i == j else F.lit(0.0) for i in range(MEASURES) for j in range(MEASURES)]).alias("inverse"),
    )
    for _ in range(STEPS):
        found = stored(found, "usual-statistics")
        off = [F.col("measures")[i] - F.col("centre")[i] for i in range(MEASURES)]
        sums = (
            rows.join(found, "group")
            .withColumn("level", F.floor(8 * F.log2(_distance("measures", "centre", "inverse") + 1e-3)).cast("int"))
            .groupBy("group", "level")
            .agg(
                F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("centre", "wider_centre", "wider_inverse")],
                F.array(*[F.sum(x) for x in off]).alias("first"),
                F.array(*[F.sum(x * y) for x in off for y in off]).alias("second"),
            )
        )
        found = sums.groupBy("group").applyInPandas(
            _tightest, "group string, centre array<double>, inverse array<double>, wider_centre array<double>, wider_inverse array<double>"
        )
    return stored(found.select("group", "centre", "inverse"), "usual-statistics")


def judge_quality(documents: DataFrame, cutoff: float = 25.0) -> DataFrame:
    """Per row of ``documents`` (doc_id, text, lang, source): its counts, whether the plain rules or the outlier test reject it.

    ``base_failed``: under 10 words, or over a fifth of them in phrases of five
    words found more than once.  ``distance`` is the squared Mahalanobis
    distance to the usual statistics of documents of its language and source;
    over ``cutoff`` it's an outlier (the default leaves out one in 20,000 normal vectors).  Every source has
    statistics of its own in each language; a null language or source counts as
    one of its own.  ``kept``: neither applies.  A null text has no words.
    """
    counted = append_columns(
        documents.select("doc_id", "text", "lang", "source"), ["text"], f"{COUNTS}, measures array<double>", _count
    ).drop("text")
    lang, source = (F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in ("lang", "source"))
    rows = stored(counted.select("*", lang.alias("lang_key"), source.alias("source_key")).drop("lang", "source"), "document-counts")
    keyed = rows.withColumn("group", F.concat_ws("\n", "lang_key", "source_key"))
    languages = usual_statistics(rows.select(F.col("lang_key").alias("group"), "measures"))
    usual = usual_statistics(keyed.select("group", F.col("lang_key").alias("wider_group"), "measures"), languages)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        keyed.join(usual, "group")
        .withColumn("distance", _distance("measures", "centre", "inverse"))
        .withColumn("base_failed", failed)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & (F.col("distance") <= cutoff)).alias("kept"), "distance",
        )
    )
