"""Operators on documents, against plain versions of themselves on small tables.  All texts are made up."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from corpus_pipeline import drop_near_duplicates
from gridtally.llm.boosting import BoostedTrees
from gridtally.llm.personal import Cover, base_spans, find_personal_data, find_spans, redact, train_span_model
from gridtally.llm.quality import judge_quality
from gridtally.llm.sharding import communication_matrix, shuffle_into_shards
from gridtally.llm.simhash import BUCKET, fingerprint, fingerprint_links, golay_keys, near_duplicate_groups
from gridtally.llm.substrings import remove_repeated_passages
from gridtally.llm.toxicity import score_toxicity, train_toxicity

DOCUMENT = "doc_id long, text string, lang string, source string"


def sentences(seed, count, words=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(words)}" for _ in range(count))


ODD = [None, "", "  \n\t ", "one", "a b c " * 3000, "a b c " * 3000, "\x85 \xa0 é\n\né"]


def plain_groups(prints, ids):
    group = dict(enumerate(ids))
    changed = True
    while changed:
        changed = False
        for i in range(len(prints)):
            for j in range(len(prints)):
                if (prints[i] ^ prints[j]).bit_count() <= 2 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return [group[i] for i in range(len(ids))]


def test_golay_keys_meet_for_all_pairs_two_bits_apart():
    draw = np.random.default_rng(3)
    one = draw.integers(0, 1 << 62, 40).astype(np.uint64) * np.uint64(3)
    for print_ in one:
        near = np.array([int(print_) ^ (1 << i) ^ ((1 << j) if j != i else 0) for i in range(0, 64, 3) for j in range(64)], np.uint64)
        own = set(golay_keys(np.array([print_]))[0].tolist())
        keys, owners = golay_keys(near)
        assert {o for k, o in zip(keys.tolist(), owners.tolist()) if k in own} == set(range(len(near)))


def test_fingerprint_is_a_majority_of_shingle_hashes():
    text = "The cat SAT on the mat the cat sat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_near_duplicates_match_comparison_of_all_pairs(table):
    texts = [sentences(i // 6, 300) + f" tail{i % 6}" for i in range(60)] + ODD
    rows = [(len(texts) - i, t, "en", "s") for i, t in enumerate(texts)] + [(None, "one", None, None)]
    found = near_duplicate_groups(table(rows, DOCUMENT)).collect()
    assert len(found) == len(rows)
    named = [r for r in found if r["doc_id"] is not None]
    expected = plain_groups([int(r["fingerprint"], 16) for r in named], [r["doc_id"] for r in named])
    assert [r["component_id"] for r in named] == expected
    same = next(r for r in named if texts[len(texts) - r["doc_id"]] == "one")
    assert next(r for r in found if r["doc_id"] is None)["component_id"] == same["component_id"]


def test_one_row_stays_of_each_near_duplicate_group(table):
    texts = [sentences(i, 60) for i in range(6)]
    rows = [(i, texts[i], "en", "s") for i in range(4)] * 2  # every row twice
    rows += [(None, texts[0], "en", "s"), (None, texts[4], "en", "s"), (None, texts[4], "en", "s"), (2, texts[5], "en", "s"), (9, texts[1], "en", "s")]
    expected = [*rows[:4], (None, texts[4], "en", "s"), (2, texts[5], "en", "s")]
    assert Counter(map(tuple, drop_near_duplicates(None, table(rows, DOCUMENT).repartition(3), "").collect())) == Counter(expected)


def test_large_buckets_lose_no_link(table):
    draw = random.Random(5)
    prints = {0}
    while len(prints) < 4 * BUCKET:  # one cluster that spreads by steps of up to two bits within 12
        prints.add(draw.choice(sorted(prints)) ^ (1 << draw.randrange(12)) ^ (1 << draw.randrange(12)))
    prints = sorted(prints | {0b111 << 50})
    links = [tuple(r) for r in fingerprint_links(table([(p,) for p in prints], "print long")).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    reached, edge = {0}, [0]
    while edge:
        at = edge.pop()
        new = {b for pair in links for b in pair if at in pair} - reached
        reached |= new
        edge += new
    assert reached == set(prints) - {0b111 << 50}


def test_repeated_passages_match_a_plain_search(table):
    passage = sentences(1, 40)
    texts = [f"{sentences(10 + i, 30)} {passage if i % 2 else ''}\n{sentences(50 + i, 5)}" for i in range(12)] + [passage, passage] + ODD
    rows = [(i // 2 if i < 4 else i, t, "en", "s") for i, t in enumerate(texts)] + [(None, passage, None, None)]  # ids 0 and 1 twice
    first = {}
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        for at in range(len(words) - 12 if i is not None else 0):
            key = tuple(words[at : at + 13])
            first[key] = min(i, first.get(key, i))
    expected = []
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        covered = {at + k for at in range(len(words) - 12) if i is not None and first[tuple(words[at : at + 13])] < i for k in range(13)}
        expected.append((i, len(words), len(covered), b" ".join(w for k, w in enumerate(words) if k not in covered)))
    found = [(r["doc_id"], r["n_words"], r["n_removed"], b" ".join((r["kept_text"] or "").encode().split())) for r in remove_repeated_passages(table(rows, DOCUMENT)).collect()]
    assert Counter(found) == Counter(expected)


def test_shards_are_exact_and_keep_every_row(table):
    rows = [(i % 90, t, "en", "s", 7) for i, t in enumerate([sentences(i, 3) for i in range(100)] + ODD)]
    found = shuffle_into_shards(table(rows, DOCUMENT + ", Slot int").repartition(5), shards=4).collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(r[:2] for r in rows)
    sizes = Counter(r["shard"] for r in found)
    assert sorted(sizes.values()) == [26, 27, 27, 27]
    assert all(sorted(r["slot"] for r in found if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    assert shuffle_into_shards(table([], DOCUMENT)).count() == 0


def test_communication_matrix_has_exact_margins_and_varies():
    matrices = [communication_matrix([5, 0, 17, 9], 3, seed) for seed in range(200)]
    assert all(m.sum(axis=1).tolist() == [5, 0, 17, 9] and sorted(m.sum(axis=0)) == [10, 10, 11] for m in matrices)
    assert abs(np.mean([m[2, 1] for m in matrices]) - 17 / 3) < 0.4


def test_quality_counts_and_outliers(table):
    usual = [(i, sentences(i, 80 + i % 60, 5000) + ".\n" + sentences(900 + i, 20, 5000), "en", "s") for i in range(300)]
    junk = " ".join(f"{w}%%%" for w in sentences(7, 90, 5000).split())
    odd = [(1000 + i, t, None, None) for i, t in enumerate(ODD)]
    found = {r["doc_id"]: r for r in judge_quality(table([*usual, (500, junk, "en", "s"), *odd], DOCUMENT)).collect()}
    assert len(found) == 308 and all(found[i]["kept"] for i in range(300))
    assert not found[500]["base_failed"] and not found[500]["kept"] and found[500]["n_symbols"] == 270
    assert found[1004]["base_failed"] and found[1004]["n_repeat_words"] == found[1004]["n_words"] == 9000
    assert (found[1006]["n_words"], found[1006]["word_chars"], found[1006]["n_dup_lines"]) == (4, 4, 0)
    assert judge_quality(table([], DOCUMENT)).count() == 0


def test_small_sources_are_judged_by_their_own_documents(table):
    plain = [(i, sentences(i, 80, 5000), "en", "prose") for i in range(190)]
    marked = [(1000 + i, " ".join(f"{w}%%%" for w in sentences(i, 80, 5000).split()), "en", "tables") for i in range(60)]
    stray = (2000, marked[0][1], "en", "alone")
    found = {r["doc_id"]: r["kept"] for r in judge_quality(table([*plain, *marked, stray], DOCUMENT)).collect()}
    assert len(found) == 251 and not found.pop(2000) and all(found.values())


def test_repeat_counts_match_a_plain_search(table):
    draw = random.Random(2)
    texts = ["".join(draw.choice(["a ", "b ", "c\n", "# "]) for _ in range(draw.randrange(60))) for _ in range(80)]
    found = {r["doc_id"]: r for r in judge_quality(table([(i, t, "en", "s") for i, t in enumerate(texts)], DOCUMENT)).collect()}
    for i, text in enumerate(texts):
        words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
        windows = Counter(tuple(words[j : j + 5]) for j in range(len(words) - 4))
        again = {j + k for j in range(len(words) - 4) if windows[tuple(words[j : j + 5])] > 1 for k in range(5)}
        assert (found[i]["n_repeat_words"], found[i]["n_dup_lines"]) == (len(again), len(lines) - len(set(lines)))


def test_toxicity_on_held_out_texts(table):
    texts = [(i, sentences(i, 60) + (" dreadful nonsense" if i % 4 == 0 else " pleasant remark") + " " + sentences(999 + i, 10)) for i in range(400)]
    documents = table(texts + [(1000 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    labels = table([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in score_toxicity(documents, train_toxicity(documents, labels)).collect()}
    assert len(found) == 407 and all(0 <= r["score"] <= 1 for r in found.values())
    assert all(found[i]["predicted"] == int(i % 4 == 0) for i in range(200, 400))
    unlabelled = score_toxicity(documents, train_toxicity(documents, labels.limit(0)))
    assert {r["score"] for r in unlabelled.collect()} == {0.5}


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
}


def test_base_spans_match_the_plain_patterns():
    draw = random.Random(8)
    for _ in range(3000):
        text = "".join(draw.choice(["a", "7", "12", ".", "@", "b-", "_", " ", "256", "é"]) for _ in range(draw.randrange(25)))
        expected = [("email", *m.span()) for m in re.finditer(PATTERNS["email"], text)]
        expected += [("ip", *m.span()) for m in re.finditer(PATTERNS["ip"], text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in base_spans(text) if s[0] in PATTERNS] == expected, text


def test_personal_data_is_found_and_redacted(table):
    # Credentials, cards and numbers here are made up for the test.
    secret = "0123456789abcdef0123456789abcdef01234567"
    text = f"é call +1 (017) 555-7713 or a.b@c.example.org, card 4111 1111 1111 1111 not 4111111111111112, token = \"{secret}\""
    rows = [(i, f"{sentences(i, 5)} token = \"{random.Random(i).randbytes(20).hex()}\" {sentences(i, 5)} 2024 {i}000111") for i in range(60)]
    documents = table([*rows, (100, text), *[(200 + i, t) for i, t in enumerate(ODD)]], "doc_id long, text string")
    found = {r["doc_id"]: r for r in find_personal_data(documents, train_span_model(documents)).collect()}
    assert [s["kind"] for s in found[100]["spans"]] == ["email", "card", "phone", "secret"]
    assert found[100]["redacted"] == "é call [phone] or [email], card [card] not 4111111111111112, token = \"[secret]\""
    assert all(found[200 + i]["redacted"] == t and not found[200 + i]["spans"] for i, t in enumerate(ODD))
    assert redact("abcdef", [("x", 1, 3), ("y", 2, 5)]) == "a[x]f"
    assert base_spans("9" * 200_000) == [] and base_spans("a" * 200_000) == []


def test_cover_finds_overlaps():
    draw = random.Random(2)
    for _ in range(500):
        spans = [("x", start := draw.randrange(30), start + draw.randrange(1, 6)) for _ in range(draw.randrange(6))]
        cover, start = Cover(spans), draw.randrange(36)
        end = start + draw.randrange(1, 5)
        assert cover.meets(start, end) == any(s < end and start < e for _, s, e in spans)
        if not cover.meets(start, end):
            cover.add(start, end)
            at = draw.randrange(36)
            assert cover.meets(at, at + 1) == any(s <= at < e for _, s, e in [*spans, ("x", start, end)])


def test_copies_of_one_format_leave_room_for_others(table):
    # Credentials and numbers here are made up for the test.
    secrets = [random.Random(i).randbytes(20).hex() for i in range(80)]
    numbers = [n for i in range(90) if not base_spans(n := str(random.Random(i).randrange(10**15, 10**16)))]
    rows = [(i, f'say token = "{s}" here') for i, s in enumerate(secrets)] + [(1000 + i, f"{n}; " * 500) for i, n in enumerate(numbers)]
    model = train_span_model(table(rows, "doc_id long, text string"))
    assert model.thresholds["secret"] <= 1
    found = [find_spans(f'say token = "{random.Random(900 + i).randbytes(20).hex()}" here', model) for i in range(20)]
    assert all([s[0] for s in spans] == ["secret"] for spans in found)
    assert find_spans("4111111111111112", model) == []


def test_every_example_of_personal_data_is_learned(table):
    # Credentials are made up for the test.
    keys = ["".join(random.Random(i).choices("bcdfghjkBCDFGHJK", k=30)) for i in range(16)]
    rows = [(i, f'say {"token" if i < 7 else "commit"} {"= " if i < 7 else ""}{key} here') for i, key in enumerate(keys)]
    model = train_span_model(table(rows, "doc_id long, text string"))
    yes, no = 2 * 7, 2 * 9  # each with and without its context
    assert model.trees.start == pytest.approx(np.log((yes + 0.5) / (no + 0.5)))


def test_trees_learn_from_every_row(table):
    rows = [([float(x), float(y)], 2 if (x < 20) != (y < 20) else 0, 2) for x in range(40) for y in range(40) if (x, y) != (0, 0)]
    trees = BoostedTrees().fit(table([*rows, ([0.0, 0.0], 0, 5000)], "features array<double>, yes long, count long"))
    yes, count = sum(r[1] for r in rows), sum(r[2] for r in rows) + 5000
    assert trees.start == pytest.approx(np.log((yes + 0.5) / (count - yes + 0.5)))
    assert ((trees.chance(np.array([r[0] for r in rows])) > 0.5) == [r[1] > 0 for r in rows]).all()


def test_numbers_and_keys_without_a_name_are_added(table):
    # Credentials and numbers here are made up for the test.
    draw = random.Random(4)
    letters = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ"
    rows = [f"phone: 0{draw.randrange(100, 999)} {draw.randrange(10**6, 10**7)} or order {draw.randrange(10**9, 10**10)}." for _ in range(200)]
    rows += [f'{sentences(i, 5)} token = "{draw.randbytes(20).hex()}" extraordinarily, password={"".join(draw.choices(letters, k=24))}' for i in range(100)]
    rows += [f"{draw.randbytes(20).hex()} and 0{draw.randrange(100, 999)} {draw.randrange(10**6, 10**7)}, {draw.randrange(10**9, 10**10)}" for _ in range(300)]
    model = train_span_model(table(list(enumerate(rows)), "doc_id long, text string"))
    secret, key, number = draw.randbytes(20).hex(), "".join(draw.choices(letters, k=24)), "0171 5550123"
    text = f"see {secret} then {number} then 5550123999 extraordinarily password={key} end"
    assert redact(text, find_spans(text, model)) == "see [secret] then [number] then 5550123999 extraordinarily password=[secret] end"


@pytest.mark.parametrize("operator", [near_duplicate_groups, remove_repeated_passages])
def test_empty_tables(table, operator):
    assert operator(table([], DOCUMENT)).count() == 0


def test_checksums_are_plain_crc32(table):
    from pyspark.sql import functions as F

    assert table([("é",)], "x string").select(F.crc32("x")).first()[0] == zlib.crc32("é".encode())
