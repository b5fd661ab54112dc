"""Corpus operators against brute-force versions on small made-up texts, among them
missing, empty, very long and repeated ones, and tables with clashing columns."""

import hashlib
import os
import random

import pytest
import sentencepiece

from reelstack.llm import (
    decontamination,
    fertility,
    licenses,
    main_text,
    near_duplicates,
    personal_data,
    pieces,
    queries,
    repeats,
    toxicity,
)
from reelstack.llm.components import connected
from reelstack.llm.queries import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, row_hash long, found string, score string"


def words(rng, n, kinds=300):
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    shared = words(rng, 60)
    base = words(rng, 200)
    texts = [None, "", "  \n ", "one", "x" * 300_000, "é ñ\n\n日本 ▁ \x00"]
    texts += [" ".join(words(rng, 80) + shared + words(rng, 30)) for _ in range(12)]
    for _ in range(15):
        copy = list(base)
        for _ in range(rng.randrange(12)):
            copy[rng.randrange(200)] = "changed"
        texts.append("\t".join(copy))
    texts += [texts[-1], texts[6]]
    rows = [(i, t, "en", 7, "clash", None) for i, t in enumerate(texts)]
    rows += [rows[8], (None, texts[9], None, None, None, None), (3, texts[10], "", 0, "", "")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def order(doc_id):
    return -1 if doc_id is None else doc_id


def test_repeated_bytes(docs, rows):
    found = repeats.remove_repeated_bytes(docs).collect()
    first = {}
    data = [(order(i), t.encode()) for i, t in rows]
    for i, t in data:
        for k in range(len(t) - 49):
            first[t[k : k + 50]] = min(i, first.get(t[k : k + 50], i))
    want = []
    for i, t in data:
        gone = bytearray(len(t))
        for k in range(len(t) - 49):
            if first[t[k : k + 50]] < i:
                gone[k : k + 50] = b"1" * 50
        want.append((i, bytes(a for a, g in zip(t, gone, strict=True) if not g)))
    assert sorted((order(r.doc_id), bytes(r.kept)) for r in found) == sorted(want)


def test_unlike_surroundings_of_one_seed_stay(spark):
    # Made-up texts: one seed, different letters around it, and hashes with equal upper halves.
    texts = [
        "ejgaxangozmiczapzcdoyhesndosnaqgbljagvyvtwttubhvho",
        "naeybfteubdquzdpzcdoyhesndosnaqgbljxdrurdqenkunzya",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeats.remove_repeated_bytes(docs.repartition(2, "doc_id")).collect()
    assert sorted(bytes(r.kept).decode() for r in found) == texts


def test_repeated_passages(docs, rows):
    found = repeats.remove_repeated_passages(docs).collect()
    split = [(order(i), t.encode().split()) for i, t in rows]
    times = {}
    for _, w in split:
        for k in range(len(w) - 34):
            times[tuple(w[k : k + 35])] = times.get(tuple(w[k : k + 35]), 0) + 1
    want = []
    for i, w in split:
        gone = [False] * len(w)
        for k in range(len(w) - 34):
            if times[tuple(w[k : k + 35])] > 1:
                gone[k : k + 35] = [True] * 35
        want.append((i, len(w), b" ".join(a for a, g in zip(w, gone, strict=True) if not g)))
    assert sorted((order(r.doc_id), r.n_words, bytes(r.kept)) for r in found) == sorted(want)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, rows, monkeypatch, size):
    sets = []
    for i, t in rows:
        w = t.lower().encode().split()
        runs = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)}
        sets.append((i, runs or {tuple(w)} - {()}))
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    ids = {}
    for g, (i, _) in zip(group, sets, strict=True):
        ids.setdefault(g, []).append(i)
    least = {g: min([i for i in v if i is not None], default=None) for g, v in ids.items()}
    want = sorted(
        (order(i), len(s), order(least[g])) for g, (i, s) in zip(group, sets, strict=True)
    )

    def found():
        result = near_duplicates.group_near_duplicates(docs, shingle_words=size).collect()
        return sorted((order(r.doc_id), r.n_shingles, order(r.component_id)) for r in result)

    assert found() == want
    # With tiny blocks the same families are compared in several tasks.
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 600)
    monkeypatch.setattr(near_duplicates, "SHARED_SETS", 1)
    assert found() == want


def test_revised_documents_stay(spark):
    import corpus_pipeline

    # Made-up texts: the second has 4 of 100 words changed, the others are copies of a few words.
    text = [f"w{i}" for i in range(100)]
    revised = ["new" if i % 25 == 12 else w for i, w in enumerate(text)]
    rows = [(1, " ".join(text)), (2, " ".join(revised)), (3, "a b c"), (4, "A  b c"), (5, "a b d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 2, 3, 5]


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    links += [(i, i + 1) for i in range(1000, 1040)]
    parent = list(range(1100))
    for a, b in links:
        low, high = sorted((parent[a], parent[b]))
        parent = [low if p == high else p for p in parent]
    table = spark.createDataFrame(links, "a long, b long").repartition(7)
    got = {r.node: r.root for r in connected(table).collect()}
    assert got == {i: p for i, p in enumerate(parent) if p != i}


def test_contaminated(spark, docs, rows):
    items = [(1, " ".join(rows[-4][1].split()[5:40])), (2, "nowhere to be found at all"), (3, None)]
    items += [(4, "One!"), (5, ""), (1, " ".join(rows[-4][1].split()[5:40]))]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_contaminated(docs, table).collect()}

    def shingles(text, n):
        w = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)}

    want = set()
    for item, text in items:
        n = min(5, len((text or "").split()))
        wanted = shingles(text, n) if n else set()
        want |= {
            (i, item)
            for i, t in rows
            if wanted and len(wanted & shingles(t, n)) >= 0.8 * len(wanted)
        }
    assert found == want and (3, 4) in found


def test_encoding_round_trip(docs):
    encoded = pieces.encode_texts(docs, tokenizer_path())
    assert encoded.where("not intact").count() == 0
    back = sorted(r.text for r in pieces.decode_ids(encoded, tokenizer_path()).collect())
    assert back == sorted(r.text or "" for r in docs.select("text").collect())


def test_streaming_search_is_optimal():
    codec = pieces.codec(tokenizer_path())
    known = {}

    def walk(tree, head):
        for sign, (following, score, ids) in tree.items():
            if ids:
                known[head + sign] = (score, ids[0])
            walk(following, head + sign)

    walk(codec.tree, "")
    scores = {i: s for s, i in known.values()}
    rng = random.Random(2)
    for _ in range(60):
        text = "".join(rng.choice(["the", "an", "tion", "x", "é", "er"]) for _ in range(60))
        best = [0.0]
        for end in range(1, len(text) + 1):
            starts = range(max(0, end - codec.longest), end)
            best.append(max(best[s] + known[text[s:end]][0] for s in starts if text[s:end] in known))
        assert sum(scores[i] for i in codec.viterbi(text)) == pytest.approx(best[-1])


def test_common_words_have_the_ids_of_the_library(spark, sf0001):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path())
    codec = pieces.codec(tokenizer_path())
    text = "The governments of the world have often said that this is a good idea."
    assert codec.encode(text).tolist() == library.encode(text)
    texts = [r["text"] or "" for r in spark.read.parquet(sf0001 + "/documents.parquet").collect()]
    assert sum(len(codec.encode(t)) for t in texts) <= sum(len(library.encode(t)) for t in texts)


def test_runs_of_spaces_take_the_best_pieces():
    codec = pieces.codec(tokenizer_path())
    one = len(codec.encode("if x:\n word"))
    for n in (2, 3, 8, 16):
        text = "if x:\n" + " " * n + " word"
        ids = codec.encode(text).tolist()
        assert len(ids) == one + 1 and codec.decode(ids) == text
    text = "a" + " " * 300_000 + "b  \n   "
    ids = codec.encode(text).tolist()
    assert len(ids) < 300_000 / 16 + 10 and codec.decode(ids) == text


def test_license_rows(docs):
    rows = licenses.scan_licenses(docs).collect()
    assert len(rows) == docs.count() and all(r.labels == "" and r.n_base == 0 for r in rows)


def test_toxicity_learns_held_out(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(900):
        toxic = i % 3 == 0
        text = words(rng, 60) + (["insult" + "ab"[i % 2]] if toxic else [])
        rng.shuffle(text)
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (None, None), (1000, "")], "doc_id long, text string")
    scored = toxicity.score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    held = [r for r in scored.collect() if r.held_out and r.doc_id < 900]
    right = sum(r.predicted == (r.doc_id % 3 == 0) for r in held)
    assert right >= 0.95 * len(held) > 0
    assert scored.where("score is null or not score between 0 and 1").count() == 0
    unlabelled = toxicity.score_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert unlabelled.where("score = 0 and predicted = 0").count() == docs.count()


def test_quality_counts(spark):
    text = "a b c # a b c\n\nx y\nx y\n" + "long " * 3
    docs = spark.createDataFrame([(1, text, "en"), (2, None, None)], "doc_id long, text string, lang string")
    one, two = fertility.score_quality(docs, tokenizer_path()).orderBy("doc_id").collect()
    assert (one.n_words, one.word_chars, one.n_symbols) == (14, 23, 1)
    assert (one.n_dup_lines, one.n_repeat_words, one.base_failed) == (1, 6, True)
    assert (two.n_words, two.kept) == (0, False)


def test_personal_data(spark):
    # All addresses, numbers and keys here are made up for the test.
    texts = ["mail a.b@c.example.org or 10.0.0.300, 10.0.0.1; card 4111 1111 1111 1111", None, ""]
    texts += [f"pass key: {i:040x} end" for i in range(9)] + ["pass key: zz12345678 end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.found for r in personal_data.find_personal_data(docs).collect()}
    assert [personal_data.KINDS[s["kind"]] for s in found[0]] == ["email", "ip", "card"]
    assert found[1] == found[2] == []
    assert texts[12][found[12][0]["start"] : found[12][0]["end"]] == "zz12345678"
    clean = {r.doc_id: r.text for r in personal_data.redact_personal_data(docs).collect()}
    assert clean[0] == "mail <email> or 10.0.0.300, <ip>; card <card>" and clean[1] is None


def test_identifiers_are_found_whole(spark):
    # All keys and numbers here are made up for the test.
    ids = ["0b0e7a52-13c4-4d7e-9a55-6f1d2c3b4a59", "123-45-6789", "sk-proj-abc12345", "AB1234567"]
    texts = [f'token = "{i:040x}" end' for i in range(20)] + [f'token = "{x}" end' for x in ids]
    texts += [f"my passport no {i:040x} end" for i in range(20)] + [f"my passport no {x} end" for x in ids]
    texts += [f"It opened on 2020-01-{i} again" for i in range(10, 30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact_personal_data(docs).collect()}
    assert {clean[i] for i in range(24)} == {'token = "<id>" end'}
    assert {clean[i] for i in range(24, 48)} == {"my passport no <id> end"}
    assert all(clean[i] == texts[i] for i in range(48, 68))


def test_personal_data_digest(spark, tmp_path):
    # The address and the numbers are made up for the test.
    text = "é +1 (555) 555-0199 x@example.org 10.0.0.1 y@example.org"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    one, two = queries.personal_data_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert one.spans == "phone:2:19,email:20:33,ip:34:42,email:43:56"
    assert (one.n_email, one.n_ip, one.n_card, one.n_phone) == (2, 1, 0, 1)
    assert one.base_sha256 == hashlib.sha256(one.spans.encode()).hexdigest()
    assert (two.n_email, two.spans, two.base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())


def test_main_text():
    page = """<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class=ad>Buy.</div>
    <article><h1>Head</h1><p>One <b>bo</b>ld &amp; long sentence, here.<p>Two<br>lines, with text.
    <script>no()</script><div class="comments"><p>Reader says, hello there, dear all.</div></article>
    <footer>(c)</footer>"""
    assert main_text.extract(page) == "Head One bold & long sentence, here. Two lines, with text."
    assert main_text.extract("") == "" and main_text.extract("<p") == ""


def test_main_text_is_whole():
    long = "A long sentence, with more to say. " * 9
    page = f"<body><article><p>Intro.</p><section><p>{long}</p></section></article>"
    assert main_text.extract(page) == f"Intro. {long.strip()}"
    items = f"<ul><li>{long}</li><li>{long}</li></ul>"
    page = f"<body><div><p>Before the list, a paragraph.</p>{items}<p>After it.</p></div>"
    text = main_text.extract(page)
    assert text.startswith("Before the list, a paragraph. A long") and text.endswith("After it.")
    links = "<table><tr><td>Home<td>More</table><dl><dt>Shop<dd>Cart</dl><ul><li>Up<li>Down</ul>"
    page = f"<body>{links}<div><p>{long * 5}</p></div><section><p>{long}</p></section>"
    assert main_text.extract(page) == (long * 6).strip()


def test_main_text_in_marked_wrappers():
    text = "A long sentence, with more to say. And one more, to end."
    inner = f"<div class=menu>Home</div><div class=text><p>{text}</p></div><div class=ad>Buy.</div>"
    for page in (
        f'<html class="login"><body class="no-sidebar">{inner}',
        f"<body><form action=x>{inner}</form>",
        f'<body><div class="with-sidebar">{inner}</div>',
        f'<main class="header-large"><article class="social">{inner}</article></main>',
    ):
        assert main_text.extract(page) == text
    # Remarks are no part of the article, even where they are longer.
    remarks = f'<div class="comments"><p>{text * 3}</p></div>'
    assert main_text.extract(f"<body><div><p>{text}</p></div>{remarks}") == text


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (
        repeats.remove_repeated_bytes(docs),
        repeats.remove_repeated_passages(docs),
        near_duplicates.group_near_duplicates(docs),
        decontamination.find_contaminated(docs, items),
        pieces.encode_texts(docs, tokenizer_path()),
        licenses.scan_licenses(docs),
        toxicity.score_toxicity(docs, labels),
        fertility.score_quality(docs, tokenizer_path()),
        personal_data.find_personal_data(docs),
        main_text.extract_main_text(pages),
    ):
        assert result.count() == 0


def test_pipeline_stages(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # Names that the stages use themselves.
    docs = docs.selectExpr("*", "1 as found_id", "2 as own_id", "3 as row", "4 as predicted", "5 as kept_id")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns and 0.7 * before < docs.count() <= before
