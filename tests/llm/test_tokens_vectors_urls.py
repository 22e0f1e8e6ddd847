"""Tokenizing, packing, vector search and URL filters on small made-up tables."""

import os
import random
from collections import defaultdict

import numpy as np

from gridtally.llm.neighbours import nearest_neighbours
from gridtally.llm.packing import Limits, pack_documents
from gridtally.llm.pieces import UnigramTokenizer, encode_documents, read_vocabulary
from gridtally.llm.urls import judge_urls, labelled_urls

TEXTS = [None, "", " ", "One, two.  Three\n\nfour… ", "naïve ▁ \0 日本 🎉", "word " * 5000, "word " * 5000, "x" * 3000, "It's 'S HE'LL .,. a.b, <|ENDOFTEXT|>"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_spell_the_best_path_and_decode_exactly(table):
    vocabulary = read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    found = encode_documents(table(list(enumerate(TEXTS)), "doc_id long, text string"), vocabulary).collect()
    assert len(found) == len(TEXTS) and all(r["restored"] for r in found)
    tokenizer = UnigramTokenizer(vocabulary)
    scores = {p: vocabulary.scores[i] for i, p in vocabulary.pieces.items()}
    for word in ("tokenization", "unbelievable", "strengths"):
        text, best = "▁" + word, [0.0]
        for end in range(1, len(word) + 2):
            best.append(max(best[i] + scores.get(text[i:end], -1e9) for i in range(end)))
        assert abs(sum(vocabulary.scores[i] for i in tokenizer.encode(word)) - best[-1]) < 1e-9


def pieces_of(rows):
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    return documents, sequences


def test_packing_keeps_every_id_once(table):
    from tokenizers import Tokenizer

    file = tokenizer_file("word_bpe_49k.json")
    texts = TEXTS + [f"short text {i}" for i in range(300)]
    found = pack_documents(table(list(enumerate(texts)), "doc_id long, text string"), file, Limits(256, 20, 256)).collect()
    documents, sequences = pieces_of(found)
    plain = Tokenizer.from_file(file)
    for i, text in enumerate(texts):
        parts = sorted(documents[i], key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in parts), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p["start"] for p in parts] == np.cumsum([0, *[len(p["ids"]) // 4 for p in parts]])[:-1].tolist()
        assert {p["doc_tokens"] for p in parts} == {len(ids)}
    for parts in sequences.values():
        parts.sort(key=lambda r: r["offset"])
        assert [p["offset"] for p in parts] == np.cumsum([0, *[len(p["ids"]) // 4 for p in parts]])[:-1].tolist()
        assert sum(len(p["ids"]) // 4 for p in parts) <= 256 and len(parts) <= 20


def test_packing_limits_loss_bearing_tokens(table):
    draw = random.Random(4)
    rows = [(i, "question " * draw.randrange(30), "answer " * draw.randrange(1, 30)) for i in range(200)]
    found = pack_documents(table(rows, "doc_id long, asked string, text string"), tokenizer_file("word_bpe_49k.json"), Limits(64, 8, 24), prompt="asked").collect()
    documents, sequences = pieces_of(found)
    prompts = {i: asked.count("question") for i, asked, _ in rows}
    for parts in sequences.values():
        ends = [(p["doc_id"], p["start"], p["start"] + len(p["ids"]) // 4) for p in parts]
        assert sum(max(0, end - max(start, prompts[i])) for i, start, end in ends) <= 24
        assert len(parts) <= 8 and sum(end - start for _, start, end in ends) <= 64
    assert all(sum(len(p["ids"]) // 4 for p in parts) == parts[0]["doc_tokens"] for parts in documents.values())


def test_neighbours_of_small_tables_are_exact(table):
    draw = np.random.default_rng(6)
    vectors = [draw.normal(size=8).tolist() for _ in range(60)] + [[1.0] * 8] * 30
    rows = list(enumerate(vectors)) + [(0, vectors[0]), (500, None), (501, [0.0] * 8), (502, [1.0] * 3), (503, [None] + [1.0] * 7), (504, [float("nan")] * 8), (None, [1.0] * 8)]
    data = table(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(data, data.where("vec_id % 10 = 0"), probes=1000).collect()
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query in range(0, 90, 10):
        scores = (units * units[query]).sum(axis=1).round(12)
        expected = [i for i in np.lexsort((np.arange(90), -scores)).tolist() if i != query][:5]
        mine = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["vec_id"] for r in mine] == expected
        assert np.allclose([r["score"] for r in mine], scores[expected])
    assert len(found) == 45 and nearest_neighbours(data.limit(0), data.limit(0)).count() == 0


def test_forest_finds_nine_tenths_of_the_neighbours(table):
    draw = np.random.default_rng(9)
    vectors = draw.normal(size=(3000, 48))
    data = table([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(data, data.where("vec_id % 50 = 0")).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        scores = units @ units[query]
        scores[query] = -2
        hits += len(set(np.argsort(-scores)[:5].tolist()) & {r["vec_id"] for r in found if r["query_id"] == query})
    assert hits >= 0.9 * 5 * 60


def test_url_rules_and_classifier(spark, table):
    rules = [("allow", "com/"), ("block", "shop.com/en/"), ("block", "net/x")]
    urls = [
        "http://A.Shop.com/en/1?q", "http://shop.com/de/#/en/", "http://myshop.com/en/", "https://a.net/xyz", "https://a.net",
        "http://online-casino.example.org/en/4", "http://quiet-river.example.org/en/4", None, "no scheme", "",
    ]
    found = {r["page_id"]: r for r in judge_urls(table(list(enumerate(urls)), "page_id long, url string"), rules, labelled_urls(spark)).collect()}
    assert [found[i]["rule"] for i in range(10)] == ["shop.com/en/", "com/", "com/", "net/x"] + [None] * 6
    assert (found[0]["host"], found[0]["path"]) == ("a.shop.com", "/en/1") and (found[8]["host"], found[8]["path"]) == ("", "")
    assert [found[i]["verdict"] for i in (0, 1, 2, 3, 5, 6)] == ["block", "allow", "allow", "block", "block", "allow"]
