"""Personal data and credentials: strict patterns, and candidate spans that boosted trees choose from."""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.boosting import BoostedTrees
from gridtally.llm.columns import append_columns
from gridtally.llm.storage import stored
from gridtally.operators.numbering import number_within

#: Kinds found by pattern, in the order in which spans are listed, then those that the trees add.
BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("secret", "number")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: Generators of candidates: long unbroken runs that may be keys, and groups of digits with separators.
_RUN = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{12,}+={0,2}")
_DIGITS = re.compile(r"(?<![0-9])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}+")
_NAMED = re.compile(r"(?i)(?:token|secret|password|passwd|api.?key|access.?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?\Z")

#: Words before a candidate that tell what it is, then national formats and dates.
_KEY_BEFORE = re.compile(r"(?i)\b(?:key|bearer|credentials?|schl.ssel|cl[eé]|clave)\b\W{0,4}\Z")
_DIGEST_BEFORE = re.compile(r"(?i)(?:\b(?:commit|revision|sha-?[0-9]*|md5|checksum|digest|hash|etag|uuid)\b\W{0,4}|://\S*)\Z")
_PERSON_BEFORE = re.compile(
    r"(?i)\b(?:(?:tele)?phone|tel|mobile|cell|fax|call|ssn|social security|passport|iban|account|telefon|handy|konto|ausweis"
    r"|t[eé]l[eé]phone|portable|compte|tel[eé]fono|m[oó]vil|cuenta|dni)\b[^0-9\n]{0,12}\Z"
)
_THING_BEFORE = re.compile(r"(?i)\b(?:order|invoice|isbn|issn|version|build|port|total|bytes|page|article|item|part|serial)\b[^0-9\n]{0,12}\Z")
_NATIONAL = re.compile(
    r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-][0-9]{4}|(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}|0[1-9](?:[ .-][0-9]{2}){4}"
)
_DATE = re.compile(r"(?:19|20)[0-9]{2}([.-])[01]?[0-9]\1[0-3]?[0-9](?![0-9])|[0-3]?[0-9]([.-])[01]?[0-9]\2(?:19|20)[0-9]{2}(?![0-9])")
#: Ordinary words, perhaps joined by signs.
_WORDS = re.compile(r"[-_+/]*+(?:(?:[A-Z]?[a-z]{1,30}|[A-Z]{1,30})(?:[-_+/]++|=*\Z))*=*")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str):
    """Leftmost matches, found from the ``@`` so that a long run of letters is read once."""
    end = 0
    for found in _DOMAIN.finditer(text) if "@" in text else ():
        begin = found.start()
        while begin > end and text[begin - 1] in _LOCAL:
            begin -= 1
        if begin < found.start():
            end = found.end()
            yield begin, end


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the strict patterns, by kind and then start."""
    spans = [("email", *s) for s in _emails(text)]
    if not _DIGIT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if len(m[0]) >= 16 and 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def candidates(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) that might be credentials or numbers of persons; they may overlap."""
    found = [("secret", *m.span()) for m in _RUN.finditer(text)]
    return found + [("number", *m.span()) for m in _DIGITS.finditer(text)] if _DIGIT.search(text) else found


def evidence(text: str, kind: str, start: int, end: int) -> bool | None:
    """Whether words nearby, checksums or known formats say that a candidate is personal data; None if nothing tells."""
    span, before = text[start:end], text[max(0, start - 40) : start]
    if kind == "secret":
        if _NAMED.search(before):
            return True
        if _WORDS.fullmatch(span):
            return False
        if _KEY_BEFORE.search(before):
            return True
        if _DIGEST_BEFORE.search(before):
            return False
    elif text[start - 1 : start].isalnum() or text[end : end + 1].isalnum():
        return False  # digits within a longer run
    digits = re.sub("[ -]", "", span)
    if digits.isdecimal() and 16 <= len(digits) <= 19:
        return _luhn(digits)
    if kind == "number":
        if _PERSON_BEFORE.search(before) or _NATIONAL.fullmatch(span) or (len(digits) == 15 and digits[:2] in ("34", "37") and digits.isdecimal() and _luhn(digits)):
            return True
        if _THING_BEFORE.search(before) or _DATE.match(span):
            return False
    return None


def _checksum(text: str) -> float:
    """1 or -1 for 15 to 19 digits that pass or fail the card checksum, else 0."""
    digits = re.sub("[ -]", "", text)
    return 2.0 * _luhn(digits) - 1 if 15 <= len(digits) <= 19 and digits.isdecimal() else 0.0


#: How many of a span's features, the first ones, describe the words before it.
CONTEXT = 5


def span_features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Context of a span, zero where no word tells anything, then its format."""
    span, before = text[start:end], text[max(0, start - 40) : start]
    length, digits = end - start, sum(c.isdigit() for c in span)
    letters, groups = sum(c.isalpha() for c in span), re.findall("[0-9]+", span)
    return [
        *[float(bool(words.search(before))) for words in (_NAMED, _KEY_BEFORE, _DIGEST_BEFORE, _PERSON_BEFORE, _THING_BEFORE)],
        float(kind == "secret"), length, digits, letters / length, len(set(span)) / min(length, 64),
        len(groups), max(map(len, groups), default=0),
        sum(c in "0123456789abcdef" for c in span) / length, sum(c.isupper() for c in span) / length,
        float("+" in before[-2:] or span[0] == "+"), float("(" in span), span.count("."), span.count("-"), span.count(" "),
        len(re.findall("[a-z][A-Z]", span)) / length, float(bool(_WORDS.fullmatch(span))), _checksum(span),
        float(bool(_NATIONAL.fullmatch(span))), float(bool(_DATE.match(span))),
        float(before[-1:].isalnum() or text[end : end + 1].isalnum()),
    ]


class Cover:
    """Disjoint spans in order, so that a span finds out by bisection whether it meets one of them."""

    def __init__(self, spans: Sequence[tuple[str, int, int]] = ()):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for _, start, end in sorted(spans, key=lambda s: s[1]):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, start: int, end: int) -> bool:
        """Whether the span overlaps one of the cover's."""
        at = bisect_left(self.starts, end)
        return at > 0 and self.ends[at - 1] > start

    def add(self, start: int, end: int) -> None:
        """Add a span that meets none."""
        at = bisect_left(self.starts, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)


def open_candidates(text: str, base: Sequence[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Candidates of ``text`` that overlap none of its ``base`` spans."""
    cover = Cover(base)
    return [c for c in candidates(text) if not cover.meets(c[1], c[2])]


@dataclass(frozen=True)
class SpanModel:
    """Trees, and the least probability at which a span of each added kind is taken."""

    trees: BoostedTrees
    thresholds: dict[str, float]


#: How many examples make a vector so frequent that their share of personal data is known well.
OFTEN = 10
#: Steps of probability in which thresholds are looked for.
STEPS = 10_000


def _thresholds(vectors: DataFrame, judges: Sequence[BoostedTrees], precision: float) -> dict[str, float]:
    """For each kind the least probability from 0.5 on at which ``vectors`` are taken with that precision.

    They have kind, features, yes, count and half, the number of the trees that judge them.
    """
    def run(batches):
        total = np.zeros((len(ADDED_KINDS), 2, STEPS + 1))
        for batch in batches:
            rows, half = np.array(batch.column("features").to_pylist()), batch.column("half").to_numpy()
            step = (np.choose(half, [trees.chance(rows) for trees in judges]) * STEPS).astype(np.int64)
            kind = np.array([ADDED_KINDS.index(k) for k in batch.column("kind").to_pylist()])
            for i, name in enumerate(("yes", "count")):
                np.add.at(total, (kind, i, step), batch.column(name).to_numpy())
        yield pa.RecordBatch.from_pydict({"sums": [zlib.compress(total.tobytes(), 1)]})

    total, found = np.zeros((len(ADDED_KINDS), 2, STEPS + 1)), {}
    for part in vectors.mapInArrow(run, "sums binary").toLocalIterator():
        total += np.frombuffer(zlib.decompress(part["sums"])).reshape(total.shape)
    for kind, (yes, count) in zip(ADDED_KINDS, total):
        right, taken = np.cumsum(yes[::-1])[::-1], np.cumsum(count[::-1])[::-1]
        used = np.flatnonzero(count)
        good = used[(right[used] >= precision * taken[used]) & (used >= STEPS // 2)]
        # Halfway to the next lower probability that occurs, which is too low.
        below = max(STEPS // 2, used[used < good[0]].max(initial=-1) + 1) if len(good) else 0
        found[kind] = float(below if below == STEPS // 2 else (good[0] + below) / 2) / STEPS if len(good) else 2.0
    return found


def train_span_model(documents: DataFrame, precision: float = 0.99) -> SpanModel:
    """Learn which candidates of ``documents`` (text) are personal data.

    The examples are candidates that no strict pattern covers, as only those can
    be added, and for which there is evidence besides their format; see
    ``evidence``.  Candidates without any are neither kind of example.  Examples
    are counted by their features, so however often a format occurs, it's one
    vector with a weight.  Each example counts once more without its context, so
    that the trees can also judge a candidate by its format alone.

    The trees are fitted to all vectors.  Each kind's threshold is the lowest
    from 0.5 on at which all of its vectors are taken with at least the given
    ``precision``, each judged by trees that were fitted without it: every other
    vector of each kind, with and without personal data, is in one half, and
    trees fitted to the other half judge it.  Only vectors that occur ``OFTEN``
    are in both halves, as new texts will have them too.  A kind without such a
    threshold adds no spans.
    """

    def describe(batches):
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                for kind, start, end in open_candidates(text or "", base_spans(text or "")):
                    if (sure := evidence(text, kind, start, end)) is not None:
                        features = span_features(text, kind, start, end)
                        rows += [(kind, features, int(sure)), (kind, [0.0] * CONTEXT + features[CONTEXT:], int(sure))]
            columns = list(zip(*rows)) if rows else [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.list_(pa.float64())), pa.array(columns[2], pa.int32())],
                names=["kind", "features", "sure"],
            )

    described = documents.select("text").mapInArrow(describe, "kind string, features array<double>, sure int")
    counted = described.groupBy("kind", "features").agg(F.sum("sure").alias("yes"), F.count("*").alias("count"))
    known = stored(counted.withColumns({"often": F.col("count") >= OFTEN, "some": F.col("yes") > 0}), "span-vectors")
    half = (F.col("row_no") % 2).cast("int")
    vectors = stored(number_within(known, ["kind", "some"], ["features"]).withColumn("half", half), "span-halves")
    with ThreadPoolExecutor(3) as pool:
        trees, *judges = pool.map(lambda part: BoostedTrees().fit(part), [vectors, *[vectors.where(f"often or half != {i}") for i in (0, 1)]])
    if not all(judge.trees for judge in judges):  # too few vectors for two halves
        return SpanModel(trees, dict.fromkeys(ADDED_KINDS, 2.0))
    return SpanModel(trees, _thresholds(vectors, judges, precision))


def choose_spans(texts: Sequence[str | None], model: SpanModel) -> list[list[tuple[str, int, int]]]:
    """All spans of each text: those of the strict patterns, then candidates that overlap no other span.

    The trees judge every candidate; of overlapping ones the likelier stays.
    """
    based = [base_spans(text or "") for text in texts]
    wanted = [(i, c) for i, text in enumerate(texts) for c in open_candidates(text or "", based[i]) if model.thresholds[c[0]] <= 1]
    if not wanted:
        return based
    chances = model.trees.chance(np.array([span_features(texts[i], *c) for i, c in wanted])).tolist()
    chosen = [(i, -chance, c) for (i, c), chance in zip(wanted, chances) if chance >= model.thresholds[c[0]]]
    covers: dict[int, Cover] = {}
    added: dict[int, list[tuple[str, int, int]]] = {}
    for i, _, c in sorted(chosen, key=lambda s: (s[0], s[1], s[2][1], -s[2][2])):
        cover = covers.setdefault(i, Cover())
        if not cover.meets(c[1], c[2]):
            cover.add(c[1], c[2])
            added.setdefault(i, []).append(c)
    return [spans + sorted(added.get(i, []), key=lambda s: (ADDED_KINDS.index(s[0]), s[1])) for i, spans in enumerate(based)]


def find_spans(text: str | None, model: SpanModel) -> list[tuple[str, int, int]]:
    """The spans of one text; see ``choose_spans``."""
    return choose_spans([text], model)[0]


def redact(text: str | None, spans: Sequence[tuple[str, int, int]]) -> str | None:
    """``text`` with each span, or run of overlapping spans, replaced by its first kind in brackets."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """``documents`` with ``spans`` (kind, start, end in code points, end exclusive) and ``redacted``, the text without them.

    A null text has no spans and stays null.
    """

    def compute(texts: Sequence[str | None]):
        found = choose_spans(texts, model)
        return [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], [redact(t, s) for t, s in zip(texts, found)]

    return append_columns(documents, ["text"], "spans array<struct<kind: string, start: int, end: int>>, redacted string", compute)
