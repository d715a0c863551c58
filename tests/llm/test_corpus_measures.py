"""Token counts, filter audits and resampling against brute force, on rows made up here."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest

from encore.llm import filter_audit, resampling, token_counts

# Nulls, empty texts, repeated rows and ids, copies and clashing extra columns.
LONG = " ".join(f"Word{k % 150}" for k in range(260))
ROWS = [
    (1, LONG, "web", "x"), (2, LONG, "web", "x"), (3, "few words | here", "web", None), (4, "ABC DEF", None, "x"),
    (5, LONG.lower(), "", "x"), (6, "same " * 300, "books", "x"), (7, "", "books", "x"), (8, None, "web", "x"),
    (9, " \t\n ", "web", "x"), (9, " \t\n ", "web", "x"), (10, "é ß " * 3000 + "$", "books", "x"),
    (11, LONG.lower() + " benchmark words", "web", "x"), (None, "no id at all here", "web", "x"), (12, LONG.lower(), "web", "x"),
    (13, "w" * 500 + " " + LONG, "web", "x"),
]
SCHEMA = "doc_id long, text string, source string, score string"
LABELS = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (5, 1, 0), (5, 0, 0), (6, None, 1), (12, 1, 1), (99, 1, 1), (None, 1, 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


# ------------------------------------------------------------ token counts

@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_spliced_chunks_count_as_the_whole_text(vocabulary):
    """Random texts of parts that are hard to cut: marks that merge, runs of white space, added tokens."""
    whole, small = token_counts.Counter(vocabulary), token_counts.Counter(vocabulary, chunk=60, overlap=4)
    parts = ["a", "b", "'s", "'", "re", " ", "  ", "\n", "\t", "　", "\x1c", "!", "。", "中文", "é", "1", "23",
             "<|endoftext|>", "<|endo", "x" * 50, "\U0001f600", "ا"]
    draw = random.Random(1)
    for _ in range(1000):
        few = draw.sample(parts, draw.randint(1, 8))
        text = "".join(draw.choices(few, k=draw.randint(1, 200)))
        want = len(whole.tokenizer.encode(text, add_special_tokens=False))
        assert [want] == whole([text]) == small([text]), repr(text)
        assert small.huge(text) == want, repr(text)


def test_overlaps_widen_until_the_chunks_agree(vocabulary):
    small = token_counts.Counter(vocabulary, chunk=100, overlap=4)
    text = "start " + "x" * 5000 + " middle " + "中" * 3000 + " end"
    assert small.huge(text) == len(small.tokenizer.encode(text, add_special_tokens=False))


def test_token_counts_of_odd_rows(docs, none, vocabulary):
    found = token_counts.with_token_counts(docs.withColumnRenamed("score", "N_tokens"), limit=5)
    assert found.columns == ["doc_id", "text", "source", "n_bytes", "n_tokens", "over_limit"]
    plain = token_counts.Counter(vocabulary).tokenizer
    rows = found.collect()
    assert len(rows) == len(ROWS)
    for r in rows:
        text = r.text or ""
        n = len(plain.encode(text, add_special_tokens=False))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 5)
    assert token_counts.with_token_counts(none).count() == 0


# ------------------------------------------------------------ filter audit

def brute_audit(rows, labels):
    def words(text):
        return re.findall(r"[^\x20\x09-\x0D]+", text)

    texts = [(i, t or "", s or "") for i, t, s, _ in rows]
    fails = {
        "A": [len(words(t)) < 200 for _, t, _ in texts],
        "B": [100 * len(set(words(t))) < 50 * len(words(t)) for _, t, _ in texts],
        "C": [100 * len(re.findall("[A-Z]", t)) > 2 * len(t) for _, t, _ in texts],
        "D": [bool(re.search("[#$%&*|]", t)) for _, t, _ in texts],
        "E": [any(o == t and j is not None and (i is None or j < i) for j, o, _ in texts) for i, t, _ in texts],
    }
    good, toxic = ({i for i, *v in labels if v[k] == 1 and i is not None} for k in (0, 1))
    out, removals = {}, Counter()
    for part in {s for *_, s in texts}:
        here = [k for k, row in enumerate(texts) if row[2] == part]
        for order in permutations("ABCDE"):
            left = set(here)
            for step, f in enumerate(order, 1):
                failing = {k for k in here if fails[f][k]}
                lost = failing & left
                left -= lost
                removals[part, f] += len(lost)
                alone = [k for k in failing if not any(fails[g][k] for g in fails if g != f)]
                out[part, "".join(order), step] = [
                    len(left), len(lost), len(failing - lost), len(alone), sum(texts[k][0] in good for k in lost),
                    sum(texts[k][0] in toxic for k in lost)]
    return {(p, o, s): (*v, removals[p, o[s - 1]]) for (p, o, s), v in out.items()}


def test_filter_audit_equals_brute_force(spark, docs, none):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = filter_audit.audit(*filter_audit.failing_ids(docs), labels)
    got = {(r[0], r[1], r[2]): tuple(r)[3:] for r in found.collect()}
    assert got == brute_audit(ROWS, LABELS)
    assert found.count() == len(got)
    assert filter_audit.audit(*filter_audit.failing_ids(none), labels).count() == 0


# ------------------------------------------------------------ resampling

def test_crc32_of_ranges_of_all_lengths():
    draw = random.Random(2)
    parts = [draw.randbytes(n) for n in (*range(1, 300), 1000, 64, 128)]
    import numpy as np
    ends = np.cumsum([len(p) for p in parts])
    got = resampling.crc32(np.frombuffer(b"".join(parts), np.uint8), ends - [len(p) for p in parts], ends)
    assert got.tolist() == [zlib.crc32(p) for p in parts]


def word_runs(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
    return words, [zlib.crc32(r.encode()) % 10_000 for r in runs]


@pytest.mark.parametrize("longest", [1, 3])
def test_features_equal_brute_force(longest):
    texts = [r[1] for r in ROWS]
    buckets, counts, words = resampling.features(pa.array(texts), longest)
    want = [word_runs(t, longest) for t in texts]
    assert words.tolist() == [len(w) for w, _ in want] and counts.tolist() == [len(f) for _, f in want]
    at = 0
    for n, (_, found) in zip(counts, want):
        assert sorted(buckets[at : at + n]) == sorted(found)
        at += n


def test_drawn_rows_equal_brute_force(spark, docs, none):
    target = spark.createDataFrame([("benchmark words here",), (None,)], "text string")
    more = docs.unionByName(spark.createDataFrame(
        [(k, f"text number {k} " * 8, "web", "x") for k in range(100, 160)], SCHEMA)).withColumnRenamed("source", "rank")
    rows = [(r.doc_id, r.text) for r in more.collect()]
    have, want = Counter(), Counter(b for t in ("benchmark words here", None) for b in word_runs(t, 1)[1])
    for _, text in rows:
        have.update(word_runs(text, 1)[1])
    s, t = have.total(), want.total()

    def gain(b):
        return math.floor(1000 * math.log((want[b] + 1) * (s + 10_000) / ((have[b] + 1) * (t + 10_000))))

    expected = []
    for i, text in rows:
        words, found = word_runs(text, 1)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        expected.append((i, len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k for k, r in enumerate(order[: 20 * len(order) // 100], 1)}
    scored = resampling.with_importance(more, target)
    found = resampling.with_rank(scored, percent=20).select("doc_id", "n_features", "weight", "score", "rank").collect()
    key = repr
    assert sorted(map(tuple, found), key=key) == sorted(((*r, ranks.get(r[0])) for r in expected), key=key)
    drawn = resampling.resample(more, target, percent=20)
    assert {r.doc_id: r["rank"] for r in drawn.collect()} == ranks and "text" in drawn.columns
    assert resampling.resample(none, target).count() == 0
    assert resampling.with_rank(resampling.with_importance(docs, none.select("text")), 0).where("rank is not null").count() == 0
