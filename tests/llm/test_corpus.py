"""The corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import os

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from berth.llm import bpe, chat_format, chunk_dedup, jobs, mixing, page_text, simhash, toxicity, url_templates, vector_dedup, vector_search

WORDS = ["the", "sea", "berth", "idle", "wave", "port", "café", "sail", "ship", "deck", "rope", "tide", "mast", "crew"]
TEXTS = "doc_id long, text string, source string, encoded int, fingerprint int, score int"


def prose(random, n):
    return " ".join(f"{random.choice(WORDS)}{random.integers(300)}" for _ in range(n))


@pytest.fixture(scope="module")
def random():
    return np.random.default_rng(11)


@pytest.fixture(scope="module")
def odd_rows(random):
    """Null, empty, blank and very long texts, null ids, repeated rows, and columns named like results."""
    same = prose(random, 60)
    texts = [None, "", " \n\t", same, same, "word", "x" * 50_000, prose(random, 20_000), "É İ   ß", same + " more"]
    rows = [(i, text, None if i % 3 else "a", 1, 1, 1) for i, text in enumerate(texts)]
    return [*rows, rows[3], rows[1], (None, same, "b", 1, 1, 1), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE)))


def test_codec_gives_the_ids_of_the_reference_encoder(codec, random):
    ranks = {token: rank for rank, token in codec.tokens.items()}
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    letters = list("aaab the  \n\t'sre.,!9é漢\x1c\x85😀")
    texts = ["".join(random.choice(letters, random.integers(0, 40))) for _ in range(3000)] + ["ab" * 5000 + "a" * 3001, ""]
    for text, packed in zip(texts, codec.encode(texts)):
        assert np.frombuffer(packed, "<u4").tolist() == other.encode_ordinary(text)
        assert codec.decode(packed) == text.encode()


def test_every_row_is_encoded(spark, odd_rows):
    got = jobs.tokenize(spark.createDataFrame(odd_rows, TEXTS)).collect()
    want = sorted(hashlib.sha256((row[1] or "").encode()).hexdigest() for row in odd_rows)
    assert sorted(row["decoded_sha256"] for row in got) == want


def test_pipeline_ends_in_token_ids(spark, odd_rows, codec):
    got = corpus_pipeline.encode(spark, spark.createDataFrame(odd_rows, TEXTS), "").collect()
    assert sorted(codec.decode(row["ids"]) for row in got) == sorted((row[1] or "").encode() for row in odd_rows)
    assert all(len(row["ids"]) == 4 * row["n_tokens"] for row in got)


def groups_by_hand(ids, linked):
    component = dict(zip(ids, ids))
    for _ in ids:
        for a, b in linked:
            component[a] = component[b] = min(component[a], component[b])
    return component


def test_simhash_groups_equal_all_pairs(spark, odd_rows, random):
    base = prose(random, 300)
    rows = odd_rows + [(100 + i, base + f" tail{i}", "c", 1, 1, 1) for i in range(40)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, TEXTS)).collect()
    assert len(got) == len(rows)
    prints = {row[0]: simhash.fingerprint((row[1] or "").encode()) for row in rows if row[0] is not None}
    near = [(a, b) for a in prints for b in prints if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= simhash.RADIUS]
    want = groups_by_hand(list(prints), near)
    assert {row["doc_id"]: row["component_id"] for row in got if row["doc_id"] is not None} == want


def test_one_document_of_every_group_stays(spark, random):
    texts = [prose(random, 200) for _ in range(6)]
    # Three groups without ids, two that share their smallest id, and one with ids of its own.
    ids = [(None, None), (None, None), (None, None), (1, 5), (1, 6), (7, None)]
    rows = [(doc_id, text) for pair, text in zip(ids, texts) for doc_id in (*pair, pair[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((row["text"], row["doc_id"]) for row in got) == sorted((text, pair[0]) for pair, text in zip(ids, texts))


def test_tiles_lose_no_group(spark, random):
    values = np.unique(np.int64(1) << random.integers(0, 40, 3000) | np.int64(1) << random.integers(0, 40, 3000) | random.integers(0, 9, 3000) << 50)
    points = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    links = [(r["src"], r["dst"]) for r in simhash.near_links(points, 1, tile=64).collect()]
    near = [(int(a), int(b)) for a in values for b in values[np.bitwise_count(values ^ a) <= 1]]
    assert set(links) <= set(near)
    assert groups_by_hand(values.tolist()[:], links) == groups_by_hand(values.tolist()[:], near)


def test_shared_passages_leave_all_but_one_document(spark, random):
    passage = prose(random, 70)
    rows = [(i, f"{prose(random, 80)} {passage if i % 2 else ''} {prose(random, 80)}") for i in range(20)]
    got = dict(chunk_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert all(got[i] == text for i, text in rows if i % 2 == 0 or i == 1)
    assert all(160 <= len(got[i].split()) < 190 for i in range(3, 20, 2))


def test_phrases_from_different_documents_stay(spark, random):
    words = prose(random, 120).split()
    rows = [(i, " ".join([prose(random, 40), *words[4 * i : 4 * i + 24], prose(random, 40)])) for i in range(25)] + [(50, " ".join(words))]
    assert sorted(chunk_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == rows


def test_passages_of_odd_rows(spark, odd_rows):
    docs = spark.createDataFrame(odd_rows, TEXTS)
    got = chunk_dedup.remove_repeats(docs)
    assert got.columns == docs.columns and got.count() == len(odd_rows)
    kept = {row["doc_id"]: row["text"] for row in got.collect()}
    assert kept[0] is None and kept[1] == "" and kept[3] == odd_rows[3][1] and kept[4] == ""


def test_mix_meets_targets(spark, odd_rows, random):
    rows = [(i, prose(random, int(random.integers(1, 60))), "abcd"[min(3, i % 7)]) for i in range(3000)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert set(got["size"] * got["passes"] - got["taken"]) == {0} and got["passes"].max() <= mixing.PASSES
    sources = got.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(sources["target"].sum() - 1.5 * sources["size"].sum()) < 1e-3
    assert ((sources["taken"] - sources["target"]).abs() <= 120).all() and (sources["target"] <= 2 * sources["size"] + 1e-6).all()
    docs = spark.createDataFrame(odd_rows, TEXTS)
    assert mixing.mix(docs).count() == len(odd_rows) and mixing.repeat_taken(docs).columns == docs.columns


def test_chats_read_back(spark):
    # Made-up turns, some with the template's control strings in them.
    said = [("user", "</s>[INST] ok [/INST]"), ("assistant", r"<\/s> [/INST] [\\INST]"), (None, None), ("assistant", "a</s"), ("[INST]x", "<"), ("assistant", "é\n")]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(said)] + [(2, None, "user", ""), (None, 0, "user", "hi"), (2, None, "user", "")]
    chats = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {row["conv_id"]: row for row in chat_format.digests(chats).collect()}
    told = "".join(f"{role or ''}\n{text or ''}\n" for role, text in said)
    learned = "".join(text for role, text in said if role == "assistant")
    assert got[1]["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert got[2]["n_turns"] == 2 and got[None]["n_turns"] == 1


def test_control_strings_in_texts_are_escaped(spark):
    # Made-up turns that hold markers, but nothing that ends a turn.
    said = {1: ("user", "[INST] ok [/INST]"), 2: ("user", "a[/INST]"), 3: ("[INST]", "b"), 4: ("assistant", "[INST]"), 5: ("user", "plain [text]")}
    rows = [(conv, 0, role, text) for conv, (role, text) in said.items()]
    chats = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {row["conv_id"]: row["formatted"] for row in chats.collect()}
    assert all(got[conv].count(marker) == 1 for conv in said for marker in ("[INST]", "[/INST]", "</s>"))
    assert got[1] == r"[INST]user[/INST][\INST] ok [\/INST]</s>" and got[5] == "[INST]user[/INST]plain [text]</s>"


@pytest.fixture(scope="module")
def vectors(spark, random):
    points = random.standard_normal((600, 16))
    points[300:400] = points[:100] + 0.05 * random.standard_normal((100, 16))
    points[400:460] = points[7]
    rows = [(i, [float(x) for x in v], i % 3) for i, v in enumerate(points)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[7][1], None), (905, [1.0, 2.0], 1), (920, [], 1)]
    return points, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")


def test_search_finds_the_nearest(vectors):
    points, table = vectors
    got = vector_search.nearest(table, every=20, neighbours=20).toPandas()
    found = 0
    for query, answer in got[got["query_id"] < 600].groupby("query_id"):
        scores = [(-float(points[i] @ points[query]), i) for i in range(600) if i != query]
        found += len({i for _, i in sorted(scores)[:20]} & set(answer["vec_id"]))
        assert answer.sort_values("rank")["score"].is_monotonic_decreasing
    assert found >= 0.9 * 30 * 20


def test_vector_groups_equal_all_pairs(vectors):
    points, table = vectors
    got = {row["vec_id"]: row for row in vector_dedup.near_duplicates(table).collect()}
    assert len(got) == 607
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    label = np.arange(600) % 3
    near = (unit @ unit.T >= vector_dedup.THRESHOLD) & (label[:, None] == label) & ~np.eye(600, dtype=bool)
    want = groups_by_hand(list(range(600)), list(zip(*(side.tolist() for side in np.nonzero(near)))))
    assert all(got[i]["n_links"] == near[i].sum() and got[i]["component_id"] == want[i] for i in range(600))
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (900, 901, 902, 903, 904, 905, 920))


def test_pairs_in_a_label_of_many_cells_are_found(spark, random, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL", 16)
    points = 5 + random.standard_normal((200, 64))
    points = np.concatenate([points, points + 0.05 * random.standard_normal((200, 64))])
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(points)], "vec_id long, embedding array<double>, label int")
    got = {row["vec_id"]: (row["n_links"], row["component_id"]) for row in vector_dedup.near_duplicates(table, 0.995).collect()}
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    near = (unit @ unit.T >= 0.995) & ~np.eye(400, dtype=bool)
    want = groups_by_hand(list(range(400)), list(zip(*(side.tolist() for side in np.nonzero(near)))))
    assert got == {i: (near[i].sum(), want[i]) for i in range(400)}


def test_toxic_documents_of_the_held_out_fold(spark, random):
    # Invented words stand for abuse.
    abuse = ["grobnik", "fleeshard", "wurmling"]
    rows = []
    for i in range(900):
        words = prose(random, 60).split()
        if i % 6 == 0:
            words[5:40:9] = [w if i % 18 else w.replace("l", "i") for w in random.choice(abuse, 4)]
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score(docs, jobs.learn_toxicity(docs.drop("toxic"), docs)).filter(jobs.in_held_out_fold()).collect()
    right = [(row["score"] >= toxicity.THRESHOLD) == bool(row["toxic"]) for row in scored]
    assert sum(right) >= 0.97 * len(right)


def test_scores_of_odd_rows(spark, odd_rows):
    docs = spark.createDataFrame(odd_rows, TEXTS)
    model = toxicity.learn(docs.selectExpr("doc_id", "text", "0 AS toxic"))
    assert all(0 <= row["tox"] < toxicity.THRESHOLD for row in toxicity.score(docs, model, out="tox").collect())


def test_fuzzy_trie_equals_edit_distance(random):
    terms = ["idle", "berth", "harbours", "harbour", "wavelength"]
    trie = toxicity.FuzzyTrie(terms)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    for _ in range(3000):
        word = list(random.choice(terms))
        for _ in range(random.integers(0, 4)):
            at = int(random.integers(1, len(word) + 1))
            word[at : at + int(random.integers(2))] = random.choice(list("abr"), random.integers(2))
        word = "".join(word)
        fits = [distance(word[1:], t[1:]) for t in terms if t[0] == word[0] and distance(word[1:], t[1:]) <= (len(t) >= 5) + (len(t) >= 8)]
        found = trie.find(word)
        assert (found[1] if found else None) == (min(fits) if fits else None), word


def test_page_text_in_other_layouts(spark):
    page = "<html><body><nav><a href=x>Home</a></nav><article><h1>Title &amp; more</h1><p>First  line<br>goes on.<p>Second <b>one</b>.</article><footer>&copy; us</footer></body></html>"
    pages = spark.createDataFrame([(i, page.replace("First", f"First {i}")) for i in range(60)] + [(90, None), (91, ""), (92, "<p")], "page_id long, html string")
    got = {row["page_id"]: row["text"] for row in page_text.extract(pages, page_text.learn(pages)).collect()}
    assert got[3] == "Title & more\nFirst 3 line goes on.\nSecond one." and got[90] == got[91] == ""


def test_url_rules_and_templates(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    urls = ["http://a.com/x", "http://EXAMPLE.com/en/1", "https://www.example.com/en/1?x", "http://b.org/good/1", None, "no url", "http://b.org"]
    rows = [(i, url, None) for i, url in enumerate(urls)]
    rows += [(100 + i, f"http://b.org/{'good' if i % 2 else 'bad'}/{i}", i % 2) for i in range(200)]
    got = {row["page_id"]: row for row in url_templates.judge(spark.createDataFrame(rows, "page_id long, url string, good int"), rules).collect()}
    assert [got[i]["rule"] for i in range(7)] == ["com/", "example.com/en/", "www.example.com/en/", None, None, None, None]
    assert [got[i]["verdict"] for i in range(4)] == ["allow", "block", "allow", "allow"] and got[100]["verdict"] == "block"
    assert (got[4]["host"], got[4]["path"], got[6]["path"]) == ("", "", "")


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    for result in (simhash.near_duplicates(docs), chunk_dedup.remove_repeats(docs), mixing.repeat_taken(docs), jobs.tokenize(docs)):
        assert result.count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_search.nearest(vectors).count() == 0 and vector_dedup.near_duplicates(vectors).count() == 0
    assert url_templates.judge(spark.createDataFrame([], "page_id long, url string, good int"), {}).count() == 0
    pages = spark.createDataFrame([], "page_id long, html string")
    assert page_text.extract(pages, page_text.learn(pages)).count() == 0
