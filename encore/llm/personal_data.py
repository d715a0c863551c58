"""Personal data in texts: exact patterns, made consistent by a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Looser
patterns find other mentions that look alike, such as a number without its
prefix.  All mentions of a document are the nodes of a conditional random field:
neighbours are linked, and so is each mention to the last one with the same
address or final digits, however far back, and to one that an exact pattern found.
Labels from the exact patterns are fixed, and loopy message passing spreads them to the mentions they agree with.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from encore.llm.texts import per_text, pieces, text_bytes, with_columns

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
ROUNDS = 10

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+((?:\.[A-Za-z0-9-]+)+)?")
# A run of digits is taken whole, so that a long one is read once.
_ADDRESS = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6,}")
_SIGNS = np.zeros(256, bool)
_SIGNS[[*range(0x30, 0x3A), 0x40]] = True


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    twice = sum(int(c) for d in digits[-2::-2] for c in str(2 * int(d)))
    return (sum(map(int, digits[-1::-2])) + twice) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def mentions(text: str) -> list[tuple[int, int, int, str, str]]:
    """Start, end, kind (``OTHER`` if no exact pattern holds), shape and key, in order."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[last:at]
        name = len(before) - len(before.rstrip(_LOCAL))
        host = _DOMAIN.match(text, at)
        last = at + 1
        if name and host:
            kind = 0 if host[1] else OTHER
            last = host.end() if host[1] else last
            found.append((at - name, host.end(), kind))
        at = text.find("@", last)
    for m in _ADDRESS.finditer(text):
        if m[1] and all(len(p) < 4 and int(p or 0) < 256 for p in (x.lstrip("0") for x in m[0].split("."))):
            found.append((m.start(), m.end(), 1))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            found.append((m.start(), m.end(), 2))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), m.end(), 3))
    found.sort()
    loose, k, reach = [], 0, 0
    for m in _NUMBER.finditer(text):
        while k < len(found) and found[k][0] < m.end():
            reach = max(reach, found[k][1])
            k += 1
        if reach <= m.start():
            loose.append((m.start(), m.end(), OTHER))
    out = []
    for start, end, kind in sorted(found + loose):
        said = text[start:end]
        digits = _digits(said)
        if "@" in said:
            out.append((start, end, kind, "@", said.partition("@")[0].lower()))
        else:
            out.append((start, end, kind, f"{said.count('.')}.{min(len(digits), 20)}", digits[-7:]))
    return out


def _links(found) -> list[tuple[int, int]]:
    """Each mention with the last earlier one that has its key, and inexact ones with an exact one too.

    So a label reaches all repeats at once, however many there are.
    """
    seen: dict[str, int] = {}
    exact: dict[str, int] = {}
    for k, m in enumerate(found):
        if m[2] < OTHER:
            exact.setdefault(m[4], k)
    links = []
    for k, m in enumerate(found):
        if m[4] in seen:
            links.append((seen[m[4]], k))
        seen[m[4]] = k
    known = set(links)
    return links + [(exact[m[4]], k) for k, m in enumerate(found) if m[2] == OTHER and m[4] in exact
                    and not {(exact[m[4]], k), (k, exact[m[4]])} & known]


@dataclass
class SkipChain:
    """Counts that the potentials of the field come from."""

    shapes: dict[str, np.ndarray] = field(default_factory=dict)
    beside: np.ndarray = field(default_factory=lambda: np.zeros((5, 5)))
    linked: np.ndarray = field(default_factory=lambda: np.zeros((5, 5)))

    def __post_init__(self):
        total = sum(self.shapes.values(), np.ones(5))
        self.usual = total / total.sum()
        near = self.beside + self.beside.T + 5 * np.outer(self.usual, self.usual)
        share = near.sum(1) / near.sum()
        self.chain = np.clip(near / near.sum() / np.outer(share, share), 0.2, 5)
        known = self.linked[:OTHER, :OTHER]
        same = np.trace(known)
        self.skip = np.where(np.eye(5) > 0, (same + 1) / (known.sum() - same + 1), 1.0)

    def label(self, found) -> np.ndarray:
        """Probability of each kind and of none for the mentions of one text."""
        own = np.array([self.shapes.get(m[3], np.zeros(5)) + self.usual for m in found])
        fixed = np.array([m[2] for m in found])
        own = np.where((fixed < OTHER)[:, None], np.eye(5)[fixed], own / own.sum(1, keepdims=True))
        links = _links(found)
        ends = np.array([*((k, k + 1) for k in range(len(found) - 1)), *links], int).reshape(-1, 2)
        weight = np.array([self.chain] * (len(found) - 1) + [self.skip] * len(links)).reshape(-1, 5, 5)
        source, target = np.concatenate([ends, ends[:, ::-1]]).T
        weight = np.concatenate([weight, weight.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(ends))
        sent = np.full((len(source), 5), 0.2)
        belief = np.log(own + 1e-30)
        for _ in range(ROUNDS):
            heard = np.log(own + 1e-30)
            np.add.at(heard, target, np.log(sent))
            heard[fixed < OTHER] = np.log(own[fixed < OTHER] + 1e-30)  # however many say otherwise
            belief = heard
            out = heard[source] - np.log(sent[back])
            out = np.exp(out - out.max(1, keepdims=True))
            sent = np.einsum("es,est->et", out, weight) + 1e-30
            sent /= sent.sum(1, keepdims=True)
        odds = np.exp(belief - belief.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def _marked(texts: pa.Array):
    """Position and text of those with a digit or an @."""
    data, at = text_bytes(texts)
    for k in np.flatnonzero(per_text(_SIGNS[data].astype(np.int64), np.diff(at))):
        yield int(k), texts[int(k)].as_py()


def fit_skip_chain(docs: DataFrame) -> SkipChain:
    """Count labels by shape, neighbour and link over all texts, in one pass."""
    def count(batches):
        for batch in batches:
            seen: Counter = Counter()
            for part in pieces(batch, "text"):
                for _, text in _marked(part.column("text")):
                    found = mentions(text)
                    kinds = [m[2] for m in found]
                    seen.update(("shape", m[3], m[2]) for m in found)
                    seen.update(("beside", str(a), b) for a, b in zip(kinds, kinds[1:]))
                    seen.update(("linked", str(kinds[a]), kinds[b]) for a, b in _links(found))
            names = ["what", "a", "b", "n"]
            rows = [(*k, n) for k, n in seen.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, (pa.string(), pa.string(), pa.int32(), pa.int64()))], names)

    counts = docs.select("text").mapInArrow(count, "what string, a string, b int, n long")
    model: dict = {"shapes": {}, "beside": np.zeros((5, 5)), "linked": np.zeros((5, 5))}
    for what, a, b, n in counts.groupBy("what", "a", "b").agg(F.sum("n").alias("n")).collect():
        if what == "shape":
            model["shapes"].setdefault(a, np.zeros(5))[b] += n
        else:
            model[what][int(a), b] += n
    return SkipChain(**model)


def _spans(text: str, model: SkipChain, least: float) -> list[tuple[int, int, int, bool]]:
    """Start, end, kind and whether an exact pattern found it."""
    found = mentions(text)
    if all(m[2] < OTHER for m in found):
        return [(m[0], m[1], m[2], True) for m in found]
    odds = model.label(found)
    best = odds[:, :OTHER].argmax(1).tolist()
    return [(m[0], m[1], m[2] if m[2] < OTHER else b, m[2] < OTHER)
            for m, b, p in zip(found, best, odds) if m[2] < OTHER or p[b] >= least]


def find_personal_data(docs: DataFrame, model: SkipChain, least: float = 0.9) -> DataFrame:
    """Add ``personal_data``: ``kind``, ``start``, ``end`` and ``exact`` of each span, by position.

    Positions count code points and ``end`` is exclusive.  Spans of different
    kinds may overlap.  Those that no exact pattern found need a probability of
    ``least``.  Null and empty texts have none.
    """
    span = StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                       StructField("end", IntegerType()), StructField("exact", BooleanType())])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())]))
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a few counts for each shape

    def compute(texts):
        out: list[list] = [[] for _ in range(len(texts))]
        for k, text in _marked(texts):
            rows = sorted((s, c, e, x) for s, e, c, x in _spans(text, sent.value, least))
            out[k] = [{"kind": KINDS[c], "start": s, "end": e, "exact": x} for s, c, e, x in rows]
        return [pa.array(out, kind)]

    return with_columns(docs, [StructField("personal_data", ArrayType(span))], lambda: compute)


def without_personal_data(docs: DataFrame, least: float = 0.9) -> DataFrame:
    """All rows of ``docs``, with each span in ``text`` replaced by its kind in brackets.

    Overlapping spans give way together, to the kind of the first.  ``n_chars``
    is updated if there is one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(fit_skip_chain(docs))

    def compute(texts):
        out = texts.to_pylist()
        for k, text in _marked(texts):
            parts, last = [], 0
            for start, end, kind, _ in sorted(_spans(text, sent.value, least)):
                if start >= last:
                    parts += [text[last:start], f"[{KINDS[kind]}]"]
                last = max(last, end)
            out[k] = "".join([*parts, text[last:]])
        return [pa.array(out, pa.string())]

    clean = with_columns(docs, [StructField("text", StringType())], lambda: compute)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def _is(kind: str):
    return lambda span: span["kind"] == kind


def personal_data(spark, data_dir: str) -> DataFrame:
    """Counts and digests of the personal data in every document of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, fit_skip_chain(docs))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    exact = F.filter("personal_data", lambda s: s["exact"])
    counts = (F.size(F.filter(exact, _is(k))).cast("long").alias(f"n_{k}") for k in KINDS)
    return found.select(
        "doc_id", *counts,
        F.sha2(joined(exact), 256).alias("base_sha256"), joined(F.col("personal_data")).alias("spans"))
