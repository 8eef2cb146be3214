"""The filter audit, the removal of repeated strings and the search by words against brute force, on small made-up rows."""

import hashlib
import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest

from berth.llm import filter_audit, jobs, lexical_search, suffix_dedup

TEXTS = "doc_id long, text string, source string, mask int, rank int, spans int"
WORDS = ["the", "sea", "berth", "idle", "wave", "port", "café", "sail", "ship", "deck", "Rope", "TIDE"]


@pytest.fixture(scope="module")
def random():
    return np.random.default_rng(23)


def prose(random, n, kinds=400):
    return " ".join(f"{random.choice(WORDS)}{random.integers(kinds)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows(random):
    """Null, empty and very long texts, repeats within and across texts, null ids, repeated rows, clashing column names."""
    shared = prose(random, 60)
    texts = [None, "", " \n", "one word", "x" * 900, "ab" * 400, shared, shared, prose(random, 30) + shared + prose(random, 30), shared[:199], shared[3:203], "A & B " * 40, prose(random, 9000), "É漢字 " * 90]
    texts += [prose(random, 80)[:-5] + shared[i * 40 : i * 40 + 230] for i in range(5)]
    listed = [(i, text, None if i % 4 == 0 else "ab"[i % 2], 1, 1, 1) for i, text in enumerate(texts)]
    return [*listed, listed[6], (None, shared, "a", 1, 1, 1), (None, None, "", None, None, None)]


def test_filters_in_every_order(spark, rows):
    labels = [(i, i % 2, i % 3 == 0) for i in range(0, 18, 2)]
    marks = {i: (good, int(toxic)) for i, good, toxic in labels}
    got = filter_audit.audit(spark.createDataFrame(rows, TEXTS), spark.createDataFrame([(i, g, int(t)) for i, g, t in labels], "doc_id long, quality int, toxic int"))
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    parts = {}
    for doc_id, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": text in first and (doc_id is None or doc_id > first[text]),
        }
        parts.setdefault(source or "", []).append(({letter for letter in failed if failed[letter]}, *marks.get(doc_id, (0, 0))))
    want, removed_by = {}, Counter()
    for part, docs in parts.items():
        for order in map("".join, itertools.permutations("ABCDE")):
            left = docs
            for step, letter in enumerate(order, 1):
                gone, left = [doc for doc in left if letter in doc[0]], [doc for doc in left if letter not in doc[0]]
                failing = sum(letter in doc[0] for doc in docs)
                want[part, order, step] = (len(left), len(gone), failing - len(gone), sum(doc[0] == {letter} for doc in docs), sum(doc[1] for doc in gone), sum(doc[2] for doc in gone))
                removed_by[part, letter] += len(gone)
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in [*filter_audit.COUNTS, "shapley"]) for r in got.collect()}
    assert found == {key: (*counts, removed_by[key[0], key[1][key[2] - 1]]) for key, counts in want.items()}


@pytest.mark.parametrize("max_pieces", [suffix_dedup.MAX_PIECES, 2])
def test_repeated_strings_go(spark, rows, max_pieces):
    texts = [(text or "").encode() for _, text, *_ in rows]
    strings = Counter(text[i : i + 200] for text in texts for i in range(len(text) - 199))
    want = Counter()
    for text in set(texts):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            gone[i : i + 200] |= strings[text[i : i + 200]] > 1
        edges = np.flatnonzero(np.diff(np.r_[False, gone, False])).tolist()
        want[len(text), tuple(zip(edges[::2], edges[1::2])), np.frombuffer(text, np.uint8)[~gone].tobytes()] += 1
    got = suffix_dedup.without_repeats(spark.createDataFrame(rows, TEXTS), max_pieces=max_pieces).collect()
    assert Counter((r["n_bytes"], tuple(map(tuple, r["spans"])), bytes(r["kept"])) for r in got) == want


def test_every_document_is_cut_once(spark, rows):
    got = jobs.cut_documents(spark.createDataFrame(rows, TEXTS)).collect()
    assert sorted(str(r["doc_id"]) for r in got) == sorted(str(row[0]) for row in rows)
    untouched = {r["doc_id"]: r["kept_sha256"] for r in got if not r["n_removed"]}
    assert untouched[3] == hashlib.sha256(b"one word").hexdigest()


def test_suffixes_in_a_block(random):
    """Texts of few letters, in which long strings repeat at every distance."""
    for letters in (1, 2, 3):
        base = bytes(random.integers(97, 97 + letters, 900).astype(np.uint8))
        pieces = list(dict.fromkeys(base[a : a + 250] + bytes([97 + a % 3]) for a in random.integers(0, 600, 12).tolist()))
        strings = Counter(piece[i : i + 200] for piece in pieces for i in range(len(piece) - 199))
        want = [[strings[piece[i : i + 200]] > 1 for i in range(len(piece) - 199)] for piece in pieces]
        assert [flags.tolist() for flags in suffix_dedup.repeated_in(pieces)] == want


def test_cover_holds_every_distance():
    members = suffix_dedup.COVER.tolist()
    assert {(a - b) % suffix_dedup.PERIOD for a in members for b in members} == set(range(suffix_dedup.PERIOD))


def best_by_hand(rows, items, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = [(row[0], Counter(term.findall((row[1] or "").translate(lower)))) for row in rows]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(word for _, c in counts for word in c)
    want = []
    for item, text in items:
        wanted, scores = Counter(term.findall((text or "").translate(lower))), []
        for doc_id, c in counts:
            norm = 8 * (25 + 75 * c.total() * n_docs // n_terms)
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + norm)) for w, n in wanted.items() if c[w])
            if score:
                scores.append((-score, doc_id is None, doc_id))
        want += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return want


@pytest.mark.parametrize("block_terms", [lexical_search.BLOCK_TERMS, 5])
def test_best_documents_by_words(spark, rows, random, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    items = [("a", rows[6][1]), ("b", "one WORD word x"), ("c", None), ("d", "zzz"), ("e", prose(random, 40)), ("f", "sea1 " * 3000 + "café7 漢字")]
    found = lexical_search.search(spark.createDataFrame(rows, TEXTS), spark.createDataFrame([*items, items[1]], "item_id string, text string"), k=4)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, best_by_hand(rows, items, 4)))


def test_weights_beyond_double_precision_stay_exact():
    weights = np.array([[3, lexical_search.MAX_WEIGHTS * 5 + 1], [lexical_search.MAX_WEIGHTS - 1, 7], [2, 0]])
    impact = np.array([[999_999, 999_983, 1], [0, 5, 999_999]])
    (columns, parts), = lexical_search.weight_tiles(weights)
    scores = sum((impact[:, terms].astype(w.dtype) @ w).astype(np.int64) for terms, w in parts)
    assert scores.tolist() == (impact.astype(object) @ weights.astype(object)).tolist()


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], TEXTS)
    assert filter_audit.audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
    assert jobs.cut_documents(docs).count() == 0
    items = spark.createDataFrame([("a", "one word")], "item_id string, text string")
    assert lexical_search.search(docs, items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
