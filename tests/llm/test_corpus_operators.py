"""Corpus operators on small rows that are made up here, odd ones included."""

import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from encore.llm import (
    decontamination,
    fingerprints,
    language_model,
    near_duplicates,
    packing,
    pages,
    personal_data,
    preferences,
    quality,
    toxicity,
)
from encore.llm.components import connected_components
from encore.llm.texts import Words, filtered

BASE = " ".join(f"word{k}" for k in range(120))
# Nulls, empty texts, repeated rows, near copies and a clashing extra column.
ROWS = [
    (1, BASE, "x"), (2, BASE, "x"), (3, BASE + " more", "x"), (4, BASE.replace("word60 ", ""), None),
    (5, "few words", "x"), (6, "few words", "x"), (7, "", "x"), (8, None, "x"), (9, " \t\n ", "x"),
    (10, "é ß " * 3000, "x"), (10, "é ß " * 3000, "x"), (None, "no id at all here", "x"),
]
SCHEMA = "doc_id long, text string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_words_match_a_plain_split():
    texts = ["A b  c", None, "", "a B", " x", "é ß\nq é"]
    found = Words(pa.array(texts))
    assert found.counts.tolist() == [len(words(t)) for t in texts]
    names = {}
    for word, code in zip([w for t in texts for w in words(t)], found.hash.tolist()):
        assert names.setdefault(word, code) == code
    assert len(set(names.values())) == len(names)


def test_components_reach_the_smallest_node(spark):
    chain = [(k, k + 1) for k in range(1, 30)] + [(40, 41), (42, 41), (50, 50)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 31)}, 40: 40, 41: 40, 42: 40}


def test_near_duplicates_match_brute_force(docs, none):
    sets = {}
    for k, text, _ in ROWS:
        w = words(text)
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    smallest = {k: k for k in sets}
    for a, b in combinations(sorted(k for k in sets if k), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((smallest[a], smallest[b]))
            smallest = {k: low if v == high else v for k, v in smallest.items()}
    found = near_duplicates.link_documents(docs).collect()
    assert len(found) == len(ROWS)
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in found} == {k: (smallest[k], len(sets[k])) for k in sets}
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 5, 7, 8, 9, 10]
    assert near_duplicates.link_documents(none).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_links_inside_a_cluster_match_brute_force(percent):
    rng = np.random.default_rng(percent)
    for _ in range(20):
        sets = [np.unique(rng.integers(0, 14, rng.integers(1, 14))) for _ in range(40)]
        first = list(range(len(sets)))
        for a, b in combinations(range(len(sets)), 2):
            both = len(np.intersect1d(sets[a], sets[b]))
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((first[a], first[b]))
                first = [low if x == high else x for x in first]
        assert near_duplicates._linked_to(sets, percent).tolist() == first


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(1)
    for n in (1, 2, 60, 300):
        tokens = rng.integers(0, 3, n).astype(np.uint64)
        assert decontamination.suffix_array(tokens).tolist() == sorted(range(n), key=lambda i: tokens[i:].tolist())


@pytest.mark.parametrize("block", [16 << 20, 40])
def test_benchmark_passages(spark, none, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    run = " ".join(f"w{k}" for k in range(14))
    docs = spark.createDataFrame([
        (1, f"before, {run.upper()}! after", 0), (2, "w0 w1 w2", 0), (3, "tiny Item", 0), (4, None, 0), (5, "", 0)],
        "doc_id long, text string, items int")
    items = spark.createDataFrame(
        [("a", f"{run} tail"), ("b", "tiny item"), ("b", "tiny item"), ("c", None), (None, run)], "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.longest_match, r["items"]) for r in decontamination.find_passages(docs, items).collect()}
    assert found == {1: (16, 14, 14, ["a"]), 2: (3, 0, 0, []), 3: (2, 2, 2, ["b"]), 4: (0, 0, 0, []), 5: (0, 0, 0, [])}
    assert [r.doc_id for r in decontamination.without_benchmark(docs, items).orderBy("doc_id").collect()] == [2, 4, 5]
    assert decontamination.find_passages(docs.limit(0), items).count() == 0
    assert decontamination.find_passages(docs, items.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("block", [16 << 20, 300])
def test_benchmark_passages_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["a", "b", "c"], n, p=[0.8, 0.1, 0.1])) for n in rng.integers(0, 60, 50)]
    items = [" ".join(rng.choice(["a", "b", "c"], n, p=[0.8, 0.1, 0.1])) for n in rng.integers(0, 40, 25)]
    found = decontamination.find_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(str(k), t) for k, t in enumerate(items)], "item_id string, text string"))
    for row in found.collect():
        text, hit, longest, named = texts[row.doc_id].split(), set(), 0, set()
        for k, item in enumerate(x.split() for x in items):
            width = min(len(item), 10)
            for i in range(len(item) - width + 1 if item else 0):
                for at in range(len(text) - width + 1):
                    if text[at : at + width] == item[i : i + width]:
                        size = width
                        while text[at + size : at + size + 1] == item[i + size : i + size + 1] != []:
                            size += 1
                        hit |= set(range(at, at + width))
                        longest, named = max(longest, size), named | {str(k)}
        assert (row.n_words, row.n_hit, row.longest_match, row["items"]) == (len(text), len(hit), longest, sorted(named))


def test_benchmark_of_one_repeated_word_takes_little_memory():
    import tracemalloc

    tokens, test = np.full(20_001, 7, np.uint64), np.full(801, 7, np.uint64)
    tokens[-1], test[-1] = 0, 1
    tracemalloc.start()
    hit, longest, pairs = decontamination.matches(tokens, np.array([0, 20_001]), test, np.array([0, 801]), 10)
    assert tracemalloc.get_traced_memory()[1] < 50 << 20
    tracemalloc.stop()
    assert (hit.sum(), longest.max(), pairs) == (20_000, 800, [([0], {0})])


def test_benchmark_items_without_an_id_are_searched(spark):
    run = " ".join(f"w{k}" for k in range(12))
    docs = spark.createDataFrame([(1, f"so {run}"), (2, "w0 w1")], "doc_id long, text string")
    items = spark.createDataFrame([(None, run), ("a", "other words")], "item_id string, text string")
    found = {r.doc_id: (r.n_hit, r.longest_match, r["items"]) for r in decontamination.find_passages(docs, items).collect()}
    assert found == {1: (12, 12, []), 2: (0, 0, [])}
    assert [r.doc_id for r in decontamination.without_benchmark(docs, items).collect()] == [2]


def test_pipeline_packs_token_ids(spark):
    from tokenizers import Tokenizer
    import os

    decode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).decode
    docs = spark.createDataFrame([(1, BASE), (2, "few words")], "doc_id long, text string")
    found = {r.doc_id: r.ids for r in corpus_pipeline.pack(spark, docs, "").collect()}
    assert {k: decode(ids[:-1]) for k, ids in found.items()} == {1: BASE, 2: "few words"}


def test_pipeline_links_from_four_fifths(spark):
    # Two changed words leave 106 of 126 runs of five words shared.
    near = BASE.replace("word40 ", "other ").replace("word80 ", "others ")
    docs = spark.createDataFrame([(1, BASE), (2, near)], "doc_id long, text string")
    assert near_duplicates.without_near_duplicates(docs).count() == 2
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]


def test_packing_round_trip(docs, none):
    from tokenizers import Tokenizer
    import os

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    found = packing.pack_documents(docs, with_ids=True).toPandas()
    for k, text, _ in ROWS:
        if k and k != 10:
            parts = found[found.doc_id == k].sort_values("piece")
            assert [i for ids in parts.ids for i in ids] == [*encode(text or "", add_special_tokens=False).ids, 2]
    crc = [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in found.ids]
    assert crc == found.ids_crc32.tolist()
    for _, held in found.sort_values("offset").groupby("sequence_id"):
        assert held.offset.tolist() == [0, *np.cumsum(held.length)[:-1]] and held.length.sum() <= 1024
    assert packing.pack_documents(none).count() == 0


def test_packing_encodes_many_stretches_at_once(monkeypatch):
    """Texts made up for the test: ids equal those of whole texts, from few calls of the tokenizer."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encode = packing.Encoder(f.read())
    special = encode.special[0] if encode.special else "<s>"
    texts = [" ".join(f"w{k}x{k * k}" for k in range(3000)), "two  spaces \n line\t é ü\u3000 漢字  ", "", f"a {special} b{special}", " x"]
    whole = [b"".join([*encode._ids([t]), encode.end]) for t in texts]
    given, ids = [], encode._ids
    monkeypatch.setattr(encode, "_ids", lambda some: given.extend(some) or ids(some))
    assert encode(pa.array(texts)) == whole
    assert len(given) < 100


def test_packing_plan_uses_every_piece_and_little_space():
    rng = np.random.default_rng(5)
    lengths = {int(k): int(n) for k, n in zip(*np.unique(rng.integers(1, 1025, 5000), return_counts=True))}
    used = dict.fromkeys(lengths, 0)
    bins = 0
    for n, held in packing.plan(lengths):
        assert sum(k * copies for k, copies in held) <= 1024
        assert sum(copies for k, copies in held if 3 * k > 1024) <= 2
        bins += n
        for k, copies in held:
            used[k] += n * copies
    assert used == lengths
    assert bins <= 1.02 * sum(k * n for k, n in lengths.items()) / 1024 + 1


def test_fingerprints_and_search_match_brute_force(docs):
    found = fingerprints.with_fingerprint(docs, keep=["doc_id"]).cache()
    value = {r.doc_id: (r.fingerprint.high % 2**64 << 64) | r.fingerprint.low % 2**64 for r in found.collect()}
    assert value[1] == value[2] and value[7] == value[8] == value[9] == 0
    assert (value[1] ^ value[3]).bit_count() < (value[1] ^ value[5]).bit_count()
    for radius in (4, 12):
        near = fingerprints.find_within(found, found, radius).count()
        distinct = set(value.values())
        assert near == sum((a ^ b).bit_count() <= radius for a in distinct for b in distinct)


def test_personal_data(spark, none):
    # Addresses and numbers are made up for the test.
    texts = [
        "mail a.b@example.com or 10.0.0.1, not 10.0.0.999", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
        "call +1 (017) 555-7713, again 1 (017) 555-7713", None, "", "1" * 50_000, "no data"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = personal_data.fit_skip_chain(docs)
    found = {r.doc_id: [(x.kind, x.start, x.end, x.exact) for x in r.personal_data]
             for r in personal_data.find_personal_data(docs, model).collect()}
    assert found[0] == [("email", 5, 20, True), ("ip", 24, 32, True)]
    assert [x[:3] for x in found[1] if x[3]] == [("card", 5, 24)]
    assert found[2][0] == ("phone", 5, 22, True)
    assert found[3] == found[4] == found[6] == []
    clean = [r.text for r in personal_data.without_personal_data(docs).orderBy("doc_id").collect()]
    assert clean[0] == "mail [email] or [ip], not 10.0.0.999" and clean[3] is None
    assert personal_data.without_personal_data(none).count() == 0


def test_repeated_numbers_share_a_label():
    shapes = {"0.11": np.array([0, 0, 0, 5.0, 5.0])}
    model = personal_data.SkipChain(shapes, linked=np.diag([50.0] * 5))
    found = personal_data.mentions("call +1 (017) 555-7713 or 1 (017) 555-7713, not 1 (017) 555-0000")
    odds = model.label(found)
    assert odds[1, 3] > 0.9 > odds[2, 3]


def test_label_reaches_every_repeat():
    # The numbers are made up for the test.
    shapes = {"0.11": np.array([0, 0, 0, 5.0, 5.0])}
    model = personal_data.SkipChain(shapes, linked=np.diag([5000.0] * 5))
    for text in ("+1 (017) 555-7713" + ", or 1 (017) 555-7713" * 3000, "1 (017) 555-7713, or " * 3000 + "+1 (017) 555-7713"):
        assert model.label(personal_data.mentions(text))[:, 3].min() > 0.9


def test_page_text():
    page = ("<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class='cookie notice'>We use cookies, many.</div>"
            "<article><h1>Head &amp; line</h1><p>First  part,\n with <b>bold</b> words.<p>A<br>b &lt; c</article>"
            "<div id=comments><p>A reader's comment, as long as the article is, or longer still.</p></div><footer>End</footer><script>var a='<p>';")
    assert pages.main_text(page) == "Head & line\nFirst part, with bold words.\nA b < c"
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<nav>x</nav>") == ""
    assert pages.main_text("<p>plain text, cut of<") == "plain text, cut of<"


def test_page_text_keeps_headline_lead_and_short_sections():
    body = "<div class=content><p>" + "The body goes on, and on. " * 9 + "</p></div>"
    said = ("The body goes on, and on. " * 9).strip()
    top = "<h1>Headline</h1><p class=by>By A. Writer</p><p class=lead>A short lead.</p>"
    want = f"Headline\nBy A. Writer\nA short lead.\n{said}"
    links = "<div class=top>Site name</div><div class=list><h3>Latest</h3><a href=1>One thing.</a> <a href=2>Another thing.</a></div>"
    assert pages.main_text(f"<body>{links}<article>{top}{body}</article>{links}") == want
    assert pages.main_text(f"<body>{links}<main>{top}<article>{body}</article><article class=next><p>Another story.</p></article></main>") == want
    assert pages.main_text(f"<body>{links}<div>{top}{body}</div>{links}<p>© A. Writer.</p>") == want
    sections = "".join(f"<section id=s{n}><h2>Part {n}</h2><p>{'Some words, as ever. ' * n}</p></section>" for n in (1, 30, 4))
    for tag in ("article", "main", "div"):
        found = pages.main_text(f"<body>{links}<{tag}>{sections}</{tag}>{links}").split("\n")
        assert found == [x for n in (1, 30, 4) for x in (f"Part {n}", ("Some words, as ever. " * n).strip())]


def test_page_text_keeps_what_only_sounds_like_furniture():
    parts = [
        "<section id=related-work><p>Others did <a class=related-link href=3>this</a> before.</p></section>", "<h2 id=social-history>Social history</h2>",
        "<div class=share-price>Up 3 %, to 120.</div>", "<div class='elementor-widget-container'><p>Most of it, by far, is here.</p></div>",
        "<figure><img src=x><figcaption>A caption.</figcaption></figure>", "<h2 id=comments>Comments</h2>"]
    furniture = ("<div class=share-buttons>Share: <a href=1>by mail</a> <a href=2>by post</a></div>"
                 "<div class='box cookie-notice'>We use cookies, many.</div><ul class=related><li>More, and more.</ul>")
    want = [re.sub("<[^>]*>", "", part) for part in parts]
    for tag in ("article", "div"):
        assert pages.main_text(f"<body><{tag}>{furniture.join(parts)}</{tag}>").split("\n") == want
    assert pages.main_text(f"<body>{parts[3]}") == want[3]


def test_page_text_drops_lists_of_links_inside_the_article():
    body = "A sentence with words, and more of them. " * 5
    page = (f"<main><h1>Title</h1><p>{body}</p><div class=onward><a href=1>Home</a> | <a href=2>News</a></div>"
            "<p>See <a href=3>this report</a></p><p><a href=4>A link alone</a></p>"
            "<ul class=sources><li><a href=5>Report of the year.</a><li><a href=6>Second report.</a></ul></main>")
    assert pages.main_text(page).split("\n") == [
        "Title", body.strip(), "See this report", "A link alone", "Report of the year.", "Second report."]


def test_deeply_nested_pages_take_linear_time():
    from time import process_time

    def seconds(n):
        start = process_time()
        assert pages.main_text("<main>" + "<b>word. " * n) == " ".join(["word."] * n)
        return process_time() - start

    seconds(500)
    assert seconds(16_000) < 10 * max(seconds(4_000), 0.05)


def test_preference_examples(spark):
    # The turns are made up for the test.
    start = [(0, "user", "hi"), (1, "assistant", "hello"), (2, "user", "more")]
    rows = [(1, s, *t) for s in ("chosen", "rejected") for t in start]
    rows += [(1, "chosen", 3, "assistant", "good"), (1, "chosen", 3, "assistant", "good"), (1, "rejected", 3, "assistant", None),
             (2, "chosen", 0, "user", "alone"), (None, "chosen", 0, "user", "x"), (3, "other", 0, "user", "x")]
    found = {r.pair_id: r for r in preferences.preference_examples(
        spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")).collect()}
    assert set(found) == {1, 2}
    assert found[1].shared_turns == 3
    assert found[1].prompt == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\nmore<|end|>\n"
    assert [tuple(x) for x in found[1].chosen] == [("<|assistant|>\n", False), ("good<|end|>\n", True)]
    assert [tuple(x) for x in found[1].rejected] == [("<|assistant|>\n", False), ("<|end|>\n", True)]
    assert found[2].prompt == "" and found[2].rejected == []


def test_classifiers_learn_and_score_odd_texts(spark):
    # Labelled texts are made up for the test.
    rng = np.random.default_rng(2)
    plain = [" ".join(rng.choice(["the", "house", "stands", "near", "water", "and", "trees"], 30)) for _ in range(300)]
    marked = np.arange(300) % 3 == 0
    texts = pa.array([t.replace("house", "blockhead") if m else t for t, m in zip(plain, marked)])
    model = toxicity.train(texts, marked.astype(int))
    scores = model.score(pa.array(["the blockheads near water", "the trees near water", "", None]))
    assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3]
    junk = pa.array([t.replace(" ", "%% ") if m else t for t, m in zip(plain, marked)])
    grade = quality.train(junk, (~marked).astype(int))
    scores = grade.score(pa.array(["never%% seen%% before%%", "the house stands", None]))
    assert scores[0] < 0.5 < scores[1] and 0 <= scores[2] <= 1
    one = toxicity.train(pa.array(["a"]), np.array([0]))
    assert 0 < one.score(pa.array([None]))[0] < 0.5


def test_elias_fano_finds_every_value():
    rng = np.random.default_rng(0)
    for n, most in ((1, 1), (5, 9), (1000, 10**6), (1000, 1200), (3000, 2**62)):
        values = np.unique(rng.integers(0, most, n))
        coded = language_model.EliasFano(language_model.EliasFano.build(values))
        place = {v: k for k, v in enumerate(values.tolist())}
        asked = np.append(values, rng.integers(0, most + 5, 300))
        assert coded.find(asked).tolist() == [place.get(v, -1) for v in asked.tolist()]


def test_language_model_prefers_what_it_saw(spark, none):
    texts = ["a b c a b d a b c b a"] * 3 + ["c c a b", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language_model.fit_language_model(docs)
    nexts = ["a", "b", "c", "d", "never"]
    asked = spark.createDataFrame([(k, f"a b {w}") for k, w in enumerate(nexts)] + [(9, "a b")], "doc_id long, text string")
    levels = {r.doc_id: r for r in language_model.score_texts(asked, model).collect()}
    assert levels[9].n_tokens == 3 and levels[4].n_known == 3
    # "a b c" comes twice as often as "a b d", and no text ends after either.
    assert levels[2].score > levels[3].score > levels[4].score
    assert language_model.fit_language_model(none).tokens == 0
    assert language_model.score_texts(docs, language_model.fit_language_model(none)).where(F.col("score") == 0).count() == 5


def test_document_scores_use_phrases_that_occur_once(spark, tmp_path):
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.permutation([f"w{k}" for k in range(300)])[:8]) for _ in range(40)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = language_model.document_scores(spark, str(tmp_path)).where("not held_out").collect()
    # Most pairs of words come once, and the model still knows much more from them than from the words alone.
    assert found and all(r.score > r.base_score + 5 for r in found)


def plain_scores(training, asked, order=3, discount=0.75):
    """Interpolated absolute discounts with dictionaries; shares are rounded as the model keeps them."""
    def coded(share):
        return float(language_model._SHARES[language_model._code(np.array(share))])

    grams = Counter()
    for text in training:
        tokens = [*words(text), None]
        grams.update(tuple(tokens[k : k + n]) for n in range(1, order + 1) for k in range(len(tokens) - n + 1))
    total = sum(n for g, n in grams.items() if len(g) == 1)
    distinct = sum(len(g) == 1 for g in grams)
    kept = Counter()
    for gram, n in grams.items():
        if len(gram) > 1:
            kept[gram[:-1]] += coded((n - discount) / grams[gram[:-1]])
    out = []
    for text in asked:
        tokens, score = [*words(text), None], 0.0
        for k in range(len(tokens)):
            chance = (grams[tokens[k],] + 0.5) / (total + 0.5 * (distinct + 1))
            for n in range(2, min(order, k + 1) + 1):
                gram = tuple(tokens[k - n + 1 : k + 1])
                if grams[gram[:-1]]:
                    share = coded((grams[gram] - discount) / grams[gram[:-1]]) if grams[gram] else 0
                    chance = share + coded(1 - kept[gram[:-1]]) * chance
            score += np.log10(chance)
        out.append(score)
    return out


def test_language_model_equals_plain_counts_also_where_contexts_are_split(spark, monkeypatch):
    """"the" has more successors than a file has n-grams, so its names go on over several files."""
    rng = np.random.default_rng(5)
    texts = [" ".join(f"the w{k}" if k % 3 else f"v{k} the" for k in rng.integers(0, 80, 20)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = [*texts[:10], "the w1 the never the v3", "never seen", "the", ""]
    rows = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    scores = []
    for rows_in_a_file in (1_000_000, 25):
        monkeypatch.setattr(language_model, "RANGE_ROWS", rows_in_a_file)
        model = language_model.fit_language_model(docs, least=1)
        scores.append([r.score for r in language_model.score_texts(rows, model).orderBy("doc_id").collect()])
    assert len(model.levels[1].names) > 5 and len(model.levels[1].split[0])
    assert np.allclose(*scores, atol=1e-9)
    assert np.allclose(scores[0], plain_scores(texts, asked), atol=1e-9)


def test_stages_keep_columns_with_the_names_they_use(spark):
    """Each column holds a mark that has to come out again; the texts are made up for this test."""
    names = ["n_words", "n_hit", "longest_match", "items", "covered", "toxicity", "Items "]
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, passage), (2, "nothing of the kind"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", *(F.lit(n).alias(n) for n in names))
    benchmark = spark.createDataFrame([("b", passage)], "item_id string, text string")
    labels = [(1, 1), (2, 0)]
    kept = decontamination.without_benchmark(docs, benchmark)
    assert sorted(map(tuple, kept.collect())) == [(2, rows[1][1], *names), (3, None, *names)]
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = filtered(docs, lambda d: toxicity.score_toxicity(d, model), "toxicity <= 1", ["toxicity"])
    assert found.columns == docs.columns and all(r.toxicity == "toxicity" for r in found.collect())


def test_addresses_with_very_many_zeros():
    (found,) = [m for m in personal_data.mentions("at 1.2.3." + "0" * 5000 + " now") if m[2] == 1]
    assert found[:2] == (3, 5009)
    assert not [m for m in personal_data.mentions("at 1.2.3." + "9" * 5000) if m[2] == 1]


def test_pipeline_on_odd_rows(spark, docs, tmp_path):
    """All stages on nulls, repeated rows and a clashing column: clean documents stay whole."""
    texts = docs.withColumnRenamed("score", "toxicity")
    texts.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("b", "few words")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, 0), (5, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # One of the four near copies stays, and the benchmark's text goes.
    assert len({r.doc_id for r in packed} & {1, 2, 3, 4}) == 1 and not {5, 6} & {r.doc_id for r in packed}
    assert {7, 8, 9, 10, None} <= {r.doc_id for r in packed}
    assert all(len(r.ids) == r.length for r in packed)
