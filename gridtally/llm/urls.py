"""URL filters: rules on host and path, then a classifier on character n-grams for URLs that no rule covers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.columns import append_columns
from gridtally.llm.linear import fit_logistic, slots_of

SIZES = (3, 4, 5)
BITS = 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Small training table, made up: kinds of site that crawlers usually leave out, and ordinary pages.
LABELLED_URLS = """
block https://www.casino-royal.example.com/en/12
block http://casino-online.example.net/play
block https://best-casino.example.org/de/4
block http://win-big.example.com/en/slots
block https://m.free-bets-now.example.org/fr/88
block http://sport-bets.example.net/en/9?ref=a
block https://free-poker.example.com/es/71
block http://bets-today.example.com/en/3
block https://cheap-pills.example.net/en/55
block http://www.pills-shop.example.org/de/2
block https://buy-cheap-meds.example.com/fr/31.html
block http://diet-pills.example.org/en/17
block https://ads-network.example.net/en/6
block http://track-ads.example.com/click
block https://click-track.example.com/en/20#top
block http://ads-banner.example.net/de/61
block https://spam-links.example.org/en/8
block http://link-farm.example.com/es/5
block https://seo-spam.example.org/fr/14
block http://www.content-farm.example.net/en/40
block https://adult-video.example.com/en/19
block http://x-adult.example.com/de/7
block https://free-adult-chat.example.net/en/2
block http://xxx-cams.example.org/en/90
block https://live-casino.example.org/en/204
block http://vegas-slots.example.net/es/77
block https://poker-bonus.example.com/en/5?ref=b
block http://www.betting-tips.example.org/de/310
block https://sportsbook.example.net/en/6021/
block http://lotto-jackpot.example.com/fr/18
block https://online-pharmacy.example.org/en/73.html
block http://cheap-viagra.example.com/en/9
block https://m.diet-pills-online.example.net/es/440
block http://no-prescription-meds.example.org/en/12
block https://ads-server.example.com/banner/3
block http://pixel-tracker.example.net/en/881
block https://track.clicks.example.org/de/2?utm_source=ad
block http://popup-ads.example.net/fr/56
block https://buy-backlinks.example.com/en/1400
block http://seo-links-farm.example.net/en/65#top
block https://www.spam-mailer.example.org/es/3
block http://adult-dating.example.com/en/237
block https://adult-films.example.org/fr/5012
block http://www.hot-webcams.example.net/de/8
block https://xxx-videos.example.com/en/91/
block http://free-porn.example.org/en/33
block https://warez-cracks.example.net/en/720
block http://free-keygen.example.com/de/16
block https://payday-loans.example.org/en/4.html
block http://get-rich-quick.example.net/fr/29
allow https://www.library.example.com/en/12
allow http://river.example.org/de/4
allow https://theatre.example.net/en/88
allow http://blog.mountain.example.com/fr/31
allow https://m.weather.example.com/en/9?ref=a
allow http://history.example.net/es/71
allow https://gardening.example.org/en/55.html
allow http://www.nations.example.com/de/2
allow https://another.example.org/fr/14
allow http://thinking.example.net/en/17
allow https://station.example.com/en/6
allow http://northern.example.com/en/20#top
allow https://blog.therein.example.net/de/61
allow http://tionly.example.org/en/8
allow https://hand-made.example.com/en/3
allow http://the-other.example.org/es/5
allow https://www.thereat.example.net/en/40
allow http://earth.example.com/en/19
allow https://stories.example.com/de/7
allow http://m.teaching.example.net/en/2
allow https://inner.example.org/fr/90
allow http://thousand.example.com/en/685
allow https://that-one.example.org/en/770
allow http://ration.example.net/es/925
allow https://www.museum.example.org/en/41
allow http://health-centre.example.com/en/guide/7
allow https://blog.kitchen.example.net/fr/recettes/12
allow http://school-north.example.org/de/19.html
allow https://orchestra.example.com/en/2210?page=2
allow http://www.bookshop.example.net/es/318/
allow https://m.football-results.example.com/en/64
allow http://translation.example.org/fr/5520
allow https://astronomy.example.net/en/stars/3
allow http://cathedral-tours.example.com/es/902#top
allow https://www.university.example.org/de/6031
allow http://the-daily-post.example.com/en/4417.html
allow https://forestry.example.net/en/703/
allow http://m.railway-station.example.org/de/85?ref=x
allow https://northern-lights.example.com/en/1296
allow http://blog.thirty-songs.example.net/en/77
allow https://education.example.org/es/3350?utm_source=feed
allow http://www.weatherman.example.com/fr/29
allow https://pottery.example.net/en/8114/
allow http://town-council.example.org/en/minutes/2019
allow https://www.anthropology.example.com/en/540
allow http://m.cycling-club.example.net/fr/66.html
allow https://inventors.example.org/en/1873
allow http://fresh-bread.example.com/de/95
allow https://mathematics.example.net/en/lemma/12
allow http://www.harbour.example.org/es/4908
allow https://stadttheater.example.com/de/730?page=3
"""


def host_of(url: str) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty without ``://``."""
    found = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, _UPPER, _LOWER)


def path_of(url: str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _features(host: str, path: str) -> tuple[np.ndarray, float]:
    """Distinct n-grams of host and path; each bears a mark, so that the same letters differ between the two."""
    found = [s.astype(np.int64) for part in (f"<{host}>", f"[{path}]") for s in slots_of(part.encode(), SIZES, BITS)]
    slots = np.unique(np.concatenate([np.empty(0, np.int64), *found]))
    return slots, 3.0 / max(1, len(slots)) ** 0.5


def train_url_classifier(labelled: Sequence[tuple[str, str, bool]], penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights per hash slot and the intercept, from a small table of (host, path, blocked).

    The rarer verdict is repeated until both weigh about the same.
    """
    blocked = [row for row in labelled if row[2]]
    allowed = [row for row in labelled if not row[2]]
    few, many = sorted((blocked, allowed), key=len)
    labelled = many + few * max(1, len(many) // max(1, len(few)))
    found = [_features(host, path) for host, path, _ in labelled]
    sizes = np.array([len(s) for s, _ in found])
    return fit_logistic(
        np.repeat(np.arange(len(found)), sizes), np.concatenate([s for s, _ in found]),
        np.repeat([v for _, v in found], sizes), np.array([float(y) for *_, y in labelled]), 1 << BITS, penalty,
    )


def labelled_urls(spark) -> list[tuple[str, str, bool]]:
    """``LABELLED_URLS`` as (host, path, blocked)."""
    rows = [tuple(line.split(" ", 1)) for line in LABELLED_URLS.strip().splitlines()]
    table = spark.createDataFrame(rows, "verdict string, url string")
    return [tuple(r) for r in table.select(host_of("url"), path_of("url"), F.col("verdict") == "block").collect()]


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: Sequence[tuple[str, str, bool]], threshold: float = 0.5
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``score`` from the column ``url``.

    A rule is (verdict, ``host/path``).  It fits its host and all subdomains
    where the URL's path starts with its own; the longest that fits decides.
    Without one, the classifier blocks from a score of ``threshold`` on.  A null URL, or
    one without ``://``, has an empty host and path, a score of 0 and is allowed.
    """
    weights, intercept = train_url_classifier(labelled)
    matched, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        matched = F.when(fits, F.lit(rule)).otherwise(matched)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    parts = pages.withColumns({"host": host_of("url"), "path": path_of("url")})

    def compute(hosts, paths):
        scores = []
        for host, path in zip(hosts, paths):
            slots, value = _features(host, path)
            scores.append(float(1 / (1 + np.exp(-(intercept + value * weights[slots].sum())))) if len(slots) else 0.0)
        return [scores]

    scored = append_columns(parts, ["host", "path"], "score double", compute)
    return scored.withColumns({
        "rule": matched, "verdict": F.coalesce(verdict, F.when(F.col("score") >= threshold, "block").otherwise("allow")),
    })
