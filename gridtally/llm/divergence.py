"""How far the vocabulary of each source lies from those of others in its language, and which terms set it apart."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.llm.storage import stored
from gridtally.llm.termcounts import chunks, count_terms

#: Shares are whole numbers of this fraction.
UNIT = 1_000_000_000
#: Terms looked at in one go.
ROWS = 1024


def term_counts(documents: DataFrame) -> DataFrame:
    """``(lang, source, term, count, docs)``: how often, and in how many documents, a source has each term.

    Texts are counted whole where they lie; only the counts of each batch move.
    """
    def run(batches):
        for batch in batches:
            langs, sources = (batch.column(c).to_pylist() for c in ("lang", "source"))
            texts = [t.encode() for t in batch.column("text").to_pylist()]
            for part in chunks([len(t) for t in texts]):
                numbers: dict[tuple[str, str], int] = {}
                groups = [numbers.setdefault(key, len(numbers)) for key in zip(langs[part], sources[part])]
                names = list(numbers)
                lang, source = (pa.array([n[i] for n in names], pa.string()) for i in (0, 1))
                for group, terms, count, docs in count_terms(texts[part], groups):
                    yield pa.RecordBatch.from_arrays(
                        [lang.take(pa.array(group)), source.take(pa.array(group)), terms.cast(pa.string()),
                         pa.array(count, pa.int64()), pa.array(docs, pa.int64())],
                        names=["lang", "source", "term", "count", "docs"])

    counted = documents.select("lang", "source", "text").mapInArrow(
        run, "lang string, source string, term string, count bigint, docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(UNIT * (counts + 2) / totals)``, exact for totals up to 10 ** 15: a long division by thousands."""
    share, rest = np.zeros_like(counts + totals), counts + 2
    for _ in range(3):
        whole, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + whole
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``floor((p - q) ** 2 / (p + q))`` of positive whole numbers up to ``UNIT + 1``."""
    return (p - q) ** 2 // (p + q)


class _Language:
    """Sources of one language (names ascending), and the totals that turn their counts into shares."""

    def __init__(self, sources: Sequence[tuple[str, int]], kept_terms: int) -> None:
        self.sources = [name for name, _ in sorted(sources)]
        counts = [n for _, n in sorted(sources)]
        self.place = {name: i for i, name in enumerate(self.sources)}
        self.totals = np.array([*counts, sum(counts)], np.int64) + 2 * kept_terms


def _compare(languages: dict[str, _Language], ranks: int):
    """Sums over terms for each pair of sources, and the terms that may be among each source's foremost."""
    def run(batches):
        sums = {lang: np.zeros((len(x.sources), len(x.sources)), np.int64) for lang, x in languages.items()}
        for whole in batches:
            for begin in range(0, whole.num_rows, ROWS):
                batch = whole.slice(begin, ROWS)
                rows = defaultdict(list)
                for i, lang in enumerate(batch.column("lang").to_pylist()):
                    rows[lang].append(i)
                terms, cells = batch.column("term").to_pylist(), batch.column("cells").to_pylist()
                for lang, chosen in rows.items():
                    known = languages[lang]
                    counts = np.zeros((len(chosen), len(known.sources) + 1), np.int64)
                    for row, i in enumerate(chosen):
                        for cell in cells[i]:
                            counts[row, known.place[cell["source"]]] = cell["count"]
                    counts[:, -1] = counts.sum(axis=1)
                    p = shares(counts, known.totals)
                    for a in range(len(known.sources)):
                        sums[lang][a, a + 1:] += divergence(p[:, a, None], p[:, a + 1:-1]).sum(axis=0)
                    value = divergence(p[:, :-1], p[:, -1:])
                    value[(counts[:, :-1] == 0) | (p[:, :-1] <= p[:, -1:])] = -1
                    least = np.sort(value, axis=0)[-ranks:][0]
                    row, source = np.nonzero((value >= np.maximum(least, 0)))
                    yield _batch(lang, [known.sources[s] for s in source], "term", [terms[chosen[r]] for r in row],
                                 value[row, source])
        for lang, total in sums.items():
            names = languages[lang].sources
            both = total + total.T
            for a, name in enumerate(names):
                others = [b for b in range(len(names)) if b != a]
                yield _batch(lang, [name] * len(others), "pair", [names[b] for b in others], both[a, others])
    return run


def _batch(lang: str, sources: list[str], part: str, items: list[str], values: np.ndarray) -> pa.RecordBatch:
    n = len(sources)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * n, pa.string()), pa.array(sources, pa.string()), pa.array([part] * n, pa.string()),
         pa.array(items, pa.string()), pa.array(values, pa.int64())],
        names=["lang", "source", "part", "item", "value"])


def audit_sources(documents: DataFrame, least_documents: int = 10, ranks: int = 10) -> DataFrame:
    """Compare the term shares of each source of ``documents`` (text, lang, source) with others of its language.

    Terms are runs of letters and non-ASCII characters, A-Z lower-cased, that
    ``least_documents`` documents of the language have.  Two rows per kind:
    ``pair`` sums the divergence from each other source over all terms, ``term``
    names up to ``ranks`` terms that a source uses more than its language does.
    Both are ranked, the greatest ``value`` first, then by ``item``.

    Nulls count as empty strings; repeated rows count each time.  A language
    without such terms has pairs of value 0; a table without rows gives none.
    The names of all sources reach the driver: the result holds each pair of them.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = stored(
        term_counts(texts).groupBy("lang", "term").agg(
            F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("cells"),
        ).where(F.col("docs") >= least_documents).select("lang", "term", "cells"), "kept-terms")
    totals = {(r.lang, r.source): r["n"] for r in kept.select("lang", F.inline("cells")).groupBy("lang", "source").agg(
        F.sum("count").alias("n")).collect()}
    terms = {r.lang: r["n"] for r in kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    sources = defaultdict(list)
    names = stored(texts.select("lang", "source").distinct(), "source-names")
    for r in names.collect():
        sources[r.lang].append((r.source, totals.get((r.lang, r.source), 0)))
    languages = {lang: _Language(found, terms.get(lang, 0)) for lang, found in sources.items()}

    others = names.select("lang", F.col("source").alias("item"))
    pairs = names.join(others, "lang").where("source <> item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("bigint").alias("value"))
    compared = kept.mapInArrow(_compare(languages, ranks), pairs.schema).unionByName(pairs)
    summed = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), F.col("item"))
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= ranks))
