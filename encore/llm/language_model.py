"""N-gram language model in an Elias-Fano trie, trained and queried over all texts.

Level 1 holds the words, level n the n-grams, each named by the place of its
context on the level above and by its last word.  Those names are a monotone
sequence, coded with Elias-Fano: low bits as they are, high bits in unary.  A
context's successors are one interval of it, and a successor is searched there.
Probabilities are interpolated with absolute discounts and held in 8 bits.

Levels are cut into ranges of names that separate tasks build, and a common context
may go on over many of them.  The ranges are
files on the shared storage, which tasks map into memory, so neither the driver nor
a task ever holds the model.  Where the storage is no mounted file system, Spark
first copies the files to each executor's disk.
"""

from __future__ import annotations

import json
import mmap
import os
from dataclasses import dataclass, field
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from encore.llm.labelled import fold
from encore.llm.storage import stored
from encore.llm.texts import Words, per_text, pieces, with_columns

ORDER = 3
# N-grams of two words and more that occur less often are left out.
LEAST = 2
DISCOUNT = 0.75
RANGE_ROWS = 2_000_000
COUNTED_AT_ONCE = 2_000_000
# The share of texts that show where to cut a level into ranges, and their least number.
SHOWN, SHOWN_TEXTS = 1 / 64, 1000
_END = np.uint64(0x5851F42D4C957F2D)


def _code(x: np.ndarray) -> np.ndarray:
    """Shares as 8 bits on a logarithmic scale, rounded down; 0 stays 0."""
    return np.where(x > 0, np.clip(255 + np.floor(12 * np.log2(np.maximum(x, 1e-30))), 1, 255), 0).astype(np.uint8)


_SHARES = np.append(0, 2.0 ** ((np.arange(1, 256) - 255) / 12))


class EliasFano:
    """A rising sequence of whole numbers; ``find`` gives the place of a value."""

    @staticmethod
    def build(values: np.ndarray) -> dict[str, np.ndarray]:
        least = int(values[0])
        rest = (values - least).astype(np.uint64)
        low = max(0, (int(rest[-1]) // len(rest)).bit_length() - 1)
        high = (rest >> np.uint64(low)).astype(np.int64)
        bits = np.zeros(-(-(len(rest) + high[-1] + 2) // 64) * 64, np.uint8)
        bits[high + np.arange(len(rest))] = 1
        unary = np.packbits(bits, bitorder="little").view(np.uint64)
        zeros = np.append(0, np.cumsum(64 - np.bitwise_count(unary).astype(np.int64)))
        kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if low <= 8 * np.dtype(t).itemsize)
        return {"about": np.array([least, low, high[-1], len(rest)]), "unary": unary, "zeros": zeros,
                "low": (rest & np.uint64((1 << low) - 1)).astype(kind)}

    def __init__(self, parts: dict[str, np.ndarray], of: str = ""):
        self.least, self.bits, self.highest, self.size = map(int, parts[of + "about"])
        self.unary, self.zeros, self.low = (parts[of + k] for k in ("unary", "zeros", "low"))

    def _zero(self, high: np.ndarray) -> np.ndarray:
        """Where the values with high bits of at most ``high`` end in the unary code."""
        word = np.searchsorted(self.zeros, high, side="right") - 1
        left = high - self.zeros[word]
        open_, place = ~self.unary[word], word * 64
        for width in (32, 16, 8, 4, 2, 1):
            inside = np.bitwise_count(open_ & np.uint64((1 << width) - 1)).astype(np.int64)
            over = left >= inside
            left -= inside * over
            place += width * over
            open_ = np.where(over, open_ >> np.uint64(width), open_)
        return place

    def _interval(self, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First place, and the one after the last, of the values with these high bits."""
        end = self._zero(high)
        # The zero before is mostly in the same word: the highest bit that is open below this one.
        word = end >> 6
        below = ~self.unary[word] & ((np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1))
        for width in (1, 2, 4, 8, 16, 32):
            below |= below >> np.uint64(width)
        start = word * 64 + np.bitwise_count(below)
        far = np.flatnonzero((below == 0) & (high > 0))
        start[far] = self._zero(high[far] - 1) + 1
        return np.where(high > 0, start - high, 0), end - high

    def find(self, values: np.ndarray) -> np.ndarray:
        """Places of the values, -1 for those that are not in the sequence."""
        rest = values - self.least
        high = rest >> self.bits
        fits = (rest >= 0) & (high <= self.highest)
        rest, high = np.where(fits, rest, 0), np.where(fits, high, 0)
        first, after = self._interval(high)
        want, end = (rest & ((1 << self.bits) - 1)).astype(self.low.dtype), after.copy()
        todo = np.flatnonzero(first < after)
        while len(todo):
            middle = (first[todo] + after[todo]) // 2
            below = self.low[middle] < want[todo]
            first[todo] = np.where(below, middle + 1, first[todo])
            after[todo] = np.where(below, after[todo], middle)
            todo = todo[first[todo] < after[todo]]
        same = fits & (first < end)
        same &= self.low[np.minimum(first, self.size - 1)] == want
        return np.where(same, first, -1)


@dataclass
class Level:
    """The files of one level: name, first n-gram and first place of each.

    ``split`` has the contexts whose n-grams go on over several files, in rising
    order, and what each leaves to shorter ones.
    """

    names: list[str]
    keys: np.ndarray
    places: np.ndarray
    size: int
    split: tuple[np.ndarray, np.ndarray]
    # Files that this task has mapped.  They go with the task's copy of the level.
    mapped: dict[int, dict] = field(default_factory=dict)

    def file(self, k: int) -> dict:
        """Arrays of a range, with its coded ``names`` and ``contexts``."""
        if k not in self.mapped:
            parts = _mapped(self.names[k])
            self.mapped[k] = parts | {"names": EliasFano(parts)}
            if "context_low" in parts:
                self.mapped[k]["contexts"] = EliasFano(parts, "context_")
        return self.mapped[k]


# Stands before the arrays in a range's file, which holds them uncompressed.
_MARK = b"\x93encore n-gram range\x93"


def _packed(arrays: dict[str, np.ndarray]) -> bytes:
    about = json.dumps([(k, x.dtype.str, len(x)) for k, x in arrays.items()]).encode()
    return b"".join([_MARK, len(about).to_bytes(8, "little"), about, *(x.tobytes() for x in arrays.values())])


def _mapped(name: str) -> dict[str, np.ndarray]:
    """Arrays of a range, mapped from its file.  Only those that are searched are copied."""
    path = unquote(urlparse(name).path) if name.startswith("file:") else SparkFiles.get(os.path.basename(name))
    with open(path, "rb") as file:
        data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    at = data.find(_MARK) + len(_MARK) + 8
    size = int.from_bytes(data[at - 8 : at], "little")
    out, place = {}, at + size
    for k, kind, n in json.loads(data[at : at + size]):
        x = np.frombuffer(data, kind, n, place)
        out[k] = x.copy() if k.endswith("zeros") else x
        place += x.nbytes
    return out


def _look_up(level: Level, words: int, contexts: np.ndarray, values: np.ndarray, shares: bool = True):
    """Place, count of a word, share of the context, and what the context leaves to shorter ones.

    Equal values have equal contexts.  Each is looked up once, in rising order.  Without
    ``shares``, longer n-grams only get their places.
    """
    values, first, back = np.unique(values, return_index=True, return_inverse=True)
    contexts = contexts[first]
    place, count = np.full(len(values), -1), np.zeros(len(values), np.int64)
    share, rest = np.zeros(len(values)), np.ones(len(values))
    which = np.searchsorted(level.keys, values, side="right") - 1
    for k in np.unique(which[which >= 0]):
        parts = level.file(k)
        here = np.flatnonzero(which == k)
        found = parts["names"].find(values[here])
        here, found = here[found >= 0], found[found >= 0]
        place[here] = found + level.places[k]
        if "share" not in parts:
            count[here] = parts["count"][found]
        elif shares:
            share[here] = _SHARES[parts["share"][found]]
    if shares and "share" in level.file(0):
        # Neighbours mostly have the same context.
        new = np.diff(contexts, prepend=contexts[:1] - 1) != 0
        contexts, rest = contexts[new], np.ones(np.count_nonzero(new))
        # The last file that may have n-grams of a context knows what it leaves, unless it is split.
        which = np.searchsorted(level.keys, contexts * words + words - 1, side="right") - 1
        for k in np.unique(which[which >= 0]):
            parts = level.file(k)
            here = np.flatnonzero(which == k)
            found = parts["contexts"].find(contexts[here])
            rest[here[found >= 0]] = _SHARES[parts["rest"][found[found >= 0]]]
        if len(level.split[0]):
            at = np.minimum(np.searchsorted(level.split[0], contexts), len(level.split[0]) - 1)
            rest = np.where(level.split[0][at] == contexts, level.split[1][at], rest)
        rest = rest[np.cumsum(new) - 1]
    return place[back], count[back], share[back], rest[back]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """52-bit word codes of each text with an end mark, and their numbers."""
    words = Words(texts)
    codes = np.insert(words.hash, np.cumsum(words.counts), _END)
    return (codes >> np.uint64(12)).astype(np.int64), words.counts + 1


def _walk(levels: list[Level], codes: np.ndarray, counts: np.ndarray, shares: bool = True):
    """For each level, what ``_look_up`` gives for the n-gram that ends at each token, and its key."""
    start = np.repeat(np.cumsum(counts) - counts, counts)
    place, n, _, _ = _look_up(levels[0], 1, codes, codes)
    word = place
    yield word, n, None, None
    for order, level in enumerate(levels[1:], 2):
        context = np.append(-1, place[:-1])
        context[np.arange(len(codes)) - start < order - 1] = -1
        place = np.full(len(codes), -1)
        share, rest = np.zeros(len(codes)), np.ones(len(codes))
        known = np.flatnonzero(context >= 0)
        # An unknown word still needs what its context leaves, under a key that no n-gram has.
        keys = np.where(word[known] >= 0, context[known] * levels[0].size + word[known], -1 - context[known])
        found = _look_up(level, levels[0].size, context[known], keys, shares)
        place[known], _, share[known], rest[known] = found
        yield place, None, share, rest


def _packed_counts(keys: np.ndarray, n: np.ndarray) -> list[bytes]:
    """Rising keys as steps, and counts, byte by byte of equal weight, which compresses well."""
    steps = np.diff(keys, prepend=0)
    return [np.ascontiguousarray(x.view(np.uint8).reshape(len(x), 8).T).tobytes() for x in (steps, n.astype(np.int64))]


def _unpacked_counts(keys: bytes, n: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, n = (np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(8, -1).T).view(np.int64).ravel() for x in (keys, n))
    return np.cumsum(steps), n


def _counts(docs: DataFrame, levels: list[Level], least: int, bounds: np.ndarray) -> DataFrame:
    """The next level's n-grams, counted where the texts are: ``range, keys, n``.

    Each row packs those of some texts that fall between two of the ``bounds``.
    """
    def run(batches):
        held, size = [], 0

        def counted():
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            edges = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
            rows = [(k, *_packed_counts(keys[a:b], n[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
            kinds = (pa.int32(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays(
                [pa.array([r[c] for r in rows], kind) for c, kind in enumerate(kinds)], ["range", "keys", "n"])

        for batch in batches:
            for part in pieces(batch, "text"):
                codes, counts = _tokens(part.column("text"))
                if levels:
                    order = len(levels) + 1
                    found = list(_walk(levels, codes, counts, shares=False))
                    word, last = found[0][0], found[-1][0]
                    inside = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts) >= order - 1
                    # An n-gram is as rare as its rarer part, so parts that were left out end it here.
                    often = found[0][1] >= least if order == 2 else last >= 0
                    pair = np.flatnonzero(inside[1:] & often[1:] & often[:-1]) + 1
                    codes = last[pair - 1] * levels[0].size + word[pair]
                held.append(codes)
                size += len(codes)
                if size > COUNTED_AT_ONCE:
                    yield counted()
                    held, size = [], 0
        if size:
            yield counted()

    return docs.select("text").mapInArrow(run, "range int, keys binary, n binary")


def _bounds(docs: DataFrame, levels: list[Level], least: int) -> np.ndarray:
    """Where to cut the next level into ranges of about ``RANGE_ROWS`` n-grams.

    A few texts show where the n-grams lie.  All texts are counted, whatever the bounds.
    """
    def keys(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(_unpacked_counts(row["keys"], row["n"])[0])], ["key"])

    share = min(1.0, max(SHOWN, SHOWN_TEXTS / max(docs.count(), 1)))
    some = _counts(docs.sample(share, seed=1) if share < 1 else docs, levels, least, np.zeros(0, np.int64))
    some = stored(some.mapInArrow(keys, "key long").distinct(), "some-ngrams")
    parts = int(some.count() / share) // RANGE_ROWS
    if parts < 2:
        return np.zeros(0, np.int64)
    cuts = some.agg(F.percentile_approx("key", [k / parts for k in range(1, parts)], 100 * parts)).first()[0]
    return np.unique(np.array(cuts, np.int64))


def _level(docs: DataFrame, levels: list[Level], least: int) -> tuple[Level, int]:
    """Code the next level's n-grams as files, each with a range of them in rising order.

    Also returns how many n-grams the texts have, repeats included.  Only a few numbers
    of each file reach the driver.  Among them is what the first and
    last context of the range keep there, to be added up where a context goes on.
    """
    words = levels[0].size if levels else 1
    if levels and levels[-1].size * words >= 2**63:
        raise OverflowError("too many contexts and words to name their pairs in 64 bits: leave out rare n-grams")
    bounds = _bounds(docs, levels, least)

    def code(batches):
        ranges: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                ranges.setdefault(row["range"], []).append(_unpacked_counts(row["keys"], row["n"]))
        while ranges:
            found = ranges.pop(next(iter(ranges)))
            keys, n = (np.concatenate(x) for x in zip(*found))
            del found
            order = np.argsort(keys, kind="stable")
            keys, n = keys[order], n[order]
            first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
            keys, n = keys[first], np.add.reduceat(n, first)
            total = int(n.sum())
            if levels:
                keys, n = keys[n >= least], n[n >= least]
            if len(keys):
                yield coded_range(keys, n, total)

    def coded_range(keys, n, total):
        arrays = EliasFano.build(keys) | {"count": n.astype(next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if n.max() <= np.iinfo(t).max))}
        ends = [(0, 0.0), (0, 0.0)]
        if levels:
            own, first, which = np.unique(keys // words, return_index=True, return_inverse=True)
            share = _code((n - DISCOUNT) / _context_counts(levels[-1], own)[which])
            kept = np.add.reduceat(_SHARES[share], first)
            arrays |= {"share": share, "rest": _left(kept)} | {f"context_{k}": x for k, x in EliasFano.build(own).items()}
            ends = [(int(own[k]), float(kept[k])) for k in (0, -1)]
        row = [keys[0], len(keys), total, *ends[0], *ends[1], _packed(arrays)]
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], [
            "key", "size", "total", "first", "first_kept", "last", "last_kept", "data"])

    coded = stored(_counts(docs, levels, least, bounds).repartitionById(len(bounds) + 1, F.col("range")).mapInArrow(
        code, "key long, size long, total long, first long, first_kept double, last long, last_kept double, data binary"),
        "level", compression="uncompressed")
    about = coded.drop("data").withColumn("file", F.input_file_name()).orderBy("key").collect()
    for row in about:
        if not row.file.startswith("file:"):
            coded.sparkSession.sparkContext.addFile(row.file)
    kept: dict[int, list[float]] = {}
    for row in about if levels else ():
        kept.setdefault(row.first, []).append(row.first_kept)
        if row.last != row.first:
            kept.setdefault(row.last, []).append(row.last_kept)
    split = sorted(k for k, x in kept.items() if len(x) > 1)
    left = _SHARES[_left(np.array([sum(kept[k]) for k in split]))]
    sizes = [r["size"] for r in about]
    return Level([r.file for r in about], np.array([r.key for r in about], np.int64), np.cumsum([0, *sizes])[:-1], sum(sizes),
                 (np.array(split, np.int64), left)), sum(r.total for r in about)


def _left(kept: np.ndarray) -> np.ndarray:
    """Code what contexts leave to shorter ones, from the sum of their shares."""
    return _code(np.maximum(1 - kept, 1e-9))


def _context_counts(level: Level, places: np.ndarray) -> np.ndarray:
    """How often the n-grams at these places occur."""
    out = np.ones(len(places))
    which = np.searchsorted(level.places, places, side="right") - 1
    for k in np.unique(which):
        here = which == k
        out[here] = level.file(k)["count"][places[here] - level.places[k]]
    return out


@dataclass
class LanguageModel:
    """Levels of the trie and the number of training tokens."""

    levels: list[Level]
    tokens: int

    def score(self, texts: pa.Array):
        """Tokens, known tokens, and the log10 probability by words alone and by the model."""
        codes, counts = _tokens(texts)
        if self.tokens:
            found = _walk(self.levels, codes, counts)
            n = next(found)[1]
        else:
            found, n = iter(()), np.zeros(len(codes), np.int64)
        words = self.levels[0].size if self.levels else 0
        chance = (n + 0.5) / (self.tokens + 0.5 * (words + 1))
        base = np.log10(chance)
        for _, _, share, rest in found:
            chance = share + rest * chance
        return [counts, per_text(n > 0, counts), per_text(base, counts), per_text(np.log10(chance), counts)]


def fit_language_model(docs: DataFrame, order: int = ORDER, least: int = LEAST) -> LanguageModel:
    """Count the n-grams of all texts, level by level.

    A word is a run of visible characters without regard to the case of A-Z, and
    each text ends with an end mark.  Null texts count as empty.  All words are
    kept, and longer n-grams that occur ``least`` times.
    """
    levels: list[Level] = []
    tokens = 0
    for n in range(1, order + 1):
        level, total = _level(docs, levels, least)
        if n == 1:
            tokens = total
        if not level.size:
            break
        levels.append(level)
    return LanguageModel(levels, tokens)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every whole text."""
    fields = [StructField("n_tokens", LongType()), StructField("n_known", LongType()),
              StructField("base_score", DoubleType()), StructField("score", DoubleType())]
    return with_columns(docs, fields, lambda: model.score)


def document_scores(spark, data_dir: str) -> DataFrame:
    """Score every document with a model of all n-grams of those outside one held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 1
    model = fit_language_model(docs.where(~held_out), least=1)
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
