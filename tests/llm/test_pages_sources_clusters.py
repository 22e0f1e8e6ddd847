"""Main text of pages, divergence of sources and k-means, on rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtally.llm.centroids import cluster_vectors, reassign
from gridtally.llm.divergence import audit_sources, shares
from gridtally.llm.linear import minimise
from gridtally.llm.pages import extract_main_text, main_text, surges_and_dives
from gridtally.llm.termcounts import chunks, count_terms

LONG = "Some words of a made-up article. " * 8


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<nav><a href=/>Home</a></nav>", ""), ("plain text", "plain text"),
    ("<nav>Menu</nav><div class='ad'>Buy</div><article><header><h1>A</h1></header><p>b<br>c&amp;nbsp; &eacute;<p>d"
     "<aside>more</aside><p><a href='/x>y'>e</a></article><footer>&copy;</footer>", "A\nb c&nbsp; é\nd\ne"),
    (f"<ul><li><a>Home</a><li><a>News</a></ul><div><h1>T</h1><p>{LONG}</p><p>short</p></div><ul>" + "<li><a>x</a>" * 4
     + f"</ul><div class='comments'><p>{LONG}</p></div>", f"T\n{LONG.strip()}\nshort"),
    ("<article>kept<script>var a = '</p>'</script><style>p{}</style><!-- no --> <b>to</b>gether<p>cut <a href=\"", "kept together\ncut"),
    ("<div></section>a</div></div>b", "a\nb"),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_text_between_surge_and_dive():
    assert surges_and_dives([5, 0, 0, 0, 50, 0, 60, 5, 0, 0, 0, 7], window=3, surge=80) == [(4, 8)]
    assert surges_and_dives([3, 0, 1]) == [(0, 3)]
    assert surges_and_dives([]) == surges_and_dives([0, 0]) == []


def test_pages_keep_their_other_columns(table):
    rows = table([(1, "<p>a &lt; b", "old"), (None, None, "old"), (1, "<p>a &lt; b", "old")], "page_id long, html string, TEXT string")
    got = sorted(map(tuple, extract_main_text(rows).select("page_id", "text", "n_chars").collect()), key=str)
    assert got == [(1, "a < b", 5), (1, "a < b", 5), (None, "", 0)]


def test_term_counts_of_all_lengths():
    letters = random.Random(1)
    words = ["".join(letters.choices("abXé日", k=k)) for k in (1, 1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 64, 200) for _ in range(3)]
    texts = [" ".join(letters.choices(words, k=60)).encode() for _ in range(20)] + [b"", b"- 1 -"]
    groups = [i % 3 for i in range(len(texts))]
    expected = defaultdict(lambda: [0, 0])
    for text, group in zip(texts, groups):
        for word, n in Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.decode().replace("X", "x"))).items():
            expected[group, word][0] += n
            expected[group, word][1] += 1
    got = {(g, t): [n, docs] for part in count_terms(texts, groups) for g, t, n, docs in zip(*(x.tolist() if isinstance(x, np.ndarray) else x.to_pylist() for x in part))}
    assert got == expected
    assert not list(count_terms([b"", b"1"], [0, 0])) and list(chunks([5, 5, 50, 1], 12)) == [slice(0, 2), slice(2, 3), slice(3, 4)]


def test_shares_are_exact():
    total = 10**15 - 1
    counts = np.array([0, 7, 10**14 + 3, total - 2])
    assert shares(counts, np.array([total])).tolist() == [1 + 10**9 * (int(c) + 2) // total for c in counts]


def test_sources_compared(table):
    docs = [("b a a", "en", "x")] * 10 + [("A b1b", "en", "y")] * 2 + [(None, "en", None), ("rare", "de", "x"), ("", "de", "y")]
    documents = table(docs, "text string, lang string, source string").withColumn("count", F.lit("clash"))
    got = {(r.lang, r.source, r.part, r.item): (r.value, r["rank"]) for r in audit_sources(documents).collect()}
    counts = {"x": (20, 10), "y": (2, 4), "": (0, 0), None: (22, 14)}
    p = {s: [1 + 10**9 * (n + 2) // (sum(c) + 4) for n in c] for s, c in counts.items()}

    def apart(a, b, terms=(0, 1)):
        return sum((p[a][t] - p[b][t]) ** 2 // (p[a][t] + p[b][t]) for t in terms)

    pairs = {(a, b): apart(a, b) for a in ("x", "y", "") for b in ("x", "y", "") if a != b}
    assert {(s, i): v for (lang, s, part, i), (v, _) in got.items() if lang == "en" and part == "pair"} == pairs
    assert {k[1:]: v for k, v in got.items() if k[2] == "term"} == {
        ("x", "term", "a"): (apart("x", None, [0]), 1), ("y", "term", "b"): (apart("y", None, [1]), 1)}
    assert {k[1:]: v for k, v in got.items() if k[0] == "de"} == {("x", "pair", "y"): (0, 1), ("y", "pair", "x"): (0, 1)}
    assert audit_sources(documents.limit(0)).count() == 0


def _k_means(rows, clusters, rounds):
    """Plain k-means over whole numbers: cluster and squared distance by id."""
    def near(v, centroids):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    vectors = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    centroids = [v for _, v in sorted(vectors, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:clusters]]
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in vectors:
            members[near(v, centroids)[1]].append(v)
        centroids = [[sum(x) // len(members[j]) for x in zip(*members[j])] if members[j] else c for j, c in enumerate(centroids)]
    return {i: near(v, centroids)[::-1] for i, v in vectors}


def test_clusters_equal_plain_k_means(table):
    draw = random.Random(5)
    rows = [(i, [float(np.float32(draw.gauss(i % 4, 0.7))) for _ in range(3)]) for i in range(300)]
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 1.0]), (903, [1.0, float("nan"), 1.0]), (904, [1e30, 0.0, 0.0])]
    embeddings = table(rows + odd, "vec_id long, embedding array<float>").repartition(3)
    found = cluster_vectors(embeddings, clusters=7, rounds=4, dimensions=3).collect()
    expected = _k_means(rows, 7, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected
    assert {r.inertia for r in found} == {sum(d for _, d in expected.values())}
    own = Counter()
    for cluster, distance in expected.values():
        own[cluster] += distance
    assert all(r.cluster_inertia == own[r.cluster] for r in found)


def test_few_equal_or_no_vectors(table):
    schema = "vec_id long, embedding array<float>, cluster string"
    same = table([(1, [0.5], "x"), (1, [0.5], "x"), (None, [0.5], "x")], schema)
    assert [(r.cluster, r.distance) for r in cluster_vectors(same, dimensions=1).collect()] == [(0, 0)] * 3
    assert cluster_vectors(same.limit(0), dimensions=1).count() == 0


def test_bounds_spare_distances():
    """Centroids that come back to where they were leave no vector to measure again."""
    vectors = np.array([[0], [10], [1000], [1010]])
    first = np.array([[5], [1005]])
    state = [np.zeros(4, np.int32), np.zeros(4), np.zeros(4), np.full(4, -1, np.int32)]
    assert reassign(vectors, [first], *state) == 4
    assert reassign(vectors, [first, first + 400, first], *state) == 0
    assert reassign(vectors, [first, first + 600], *state) == 4 and state[0].tolist() == [0, 0, 0, 0]


def test_minimise_finds_the_lowest_point():
    """A stretched bowl, whose lowest point is known."""
    scale, lowest = np.array([1.0, 100.0, 0.01]), np.array([3.0, -2.0, 1.0])
    found = minimise(lambda x: (float(scale @ (x - lowest) ** 2 / 2), scale * (x - lowest)), 3, enough=1e-9)
    assert np.allclose(found, lowest, atol=1e-4)
