"""Pack tokenised documents into sequences of fixed capacity.

Lengths are at most the capacity, so a histogram of them is small however many
documents there are.  The packing is planned on that histogram: lengths above a
third of the capacity are matched greedily, at most two to a sequence, and
shorter ones go best-fit into the gaps.  The plan says which ranks of each length
go where, and each piece looks its place up.  Texts are never
shuffled, and ids only if they are asked for.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from encore.llm.storage import stored
from encore.llm.texts import hashes, kept, text_bytes, with_columns

CAPACITY = 1024
END = 2
# Bytes of encoded stretches, and of what holds them, that a worker process remembers from
# one packing task to the next; it starts anew beyond that.
REMEMBERED = 128 << 20
_HELD = 160
# Stretches that go through the tokenizer as one text.
JOINED = 200

# Bytes that may begin white space: ASCII, and the first bytes of U+0085, U+00A0 and U+1680 to U+3000.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[0x20, *range(0x09, 0x0E), 0xC2, 0xE1, 0xE2, 0xE3]] = True


class Encoder:
    """Token ids of many texts, each followed by ``end``.

    A single space before a visible character always begins a new token in a
    byte-level vocabulary, so texts are cut there and each distinct stretch is
    encoded once.  For the same reason, many stretches can be encoded as one text.
    Texts that spell out a special token are encoded whole.
    """

    def __init__(self, tokenizer_json: str, end: int = END):
        self.tokenizer = _tokenizer(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.end = np.uint32(end).tobytes()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.width = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)  # bytes of each token
        self.width[list(vocabulary.values())] = list(map(len, vocabulary))  # one character stands for one byte
        self.known: dict[int, bytes] = {}
        self.size = 0

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _ids_of_stretches(self, stretches: list[bytes]) -> list[bytes]:
        """Ids of each stretch.  The bytes of the tokens tell where those of a joined one end."""
        out: list = [None] * len(stretches)
        cut = [k for k, s in enumerate(stretches) if len(s) > 1 and s[0] == 0x20 and not _MAYBE_SPACE[s[1]]]
        groups = [cut[a : a + JOINED] for a in range(0, len(cut), JOINED)]
        for group, ids in zip(groups, self._ids([b"".join([stretches[k] for k in g]).decode() for g in groups])):
            after = np.cumsum(self.width[np.frombuffer(ids, "<u4")])
            ends = np.cumsum([len(stretches[k]) for k in group])
            last = np.searchsorted(after, ends)
            if len(after) and after[-1] == ends[-1] and (after[last] == ends).all():
                at = [0, *(4 * last + 4).tolist()]
                for k, a, b in zip(group, at, at[1:]):
                    out[k] = ids[a:b]
        alone = [k for k, ids in enumerate(out) if ids is None]
        for k, ids in zip(alone, self._ids([stretches[k].decode() for k in alone])):
            out[k] = ids
        return out

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        data, at = text_bytes(texts)
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            cut[:-2] = (data[:-1] == 0x20) & ~_MAYBE_SPACE[data[1:]]
        cut[at] = True
        start = np.flatnonzero(cut[:-1])
        end = np.append(start[1:], len(data))[: len(start)]
        names, first, which = np.unique(hashes(data, start, end), return_index=True, return_inverse=True)
        names = names.tolist()
        new = [k for k, h in enumerate(names) if h not in self.known]
        if self.size > REMEMBERED:
            self.known, self.size, new = {}, 0, list(range(len(names)))
        raw = data.tobytes()
        made = self._ids_of_stretches([raw[a:b] for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())])
        self.known.update(zip([names[k] for k in new], made))
        self.size += sum(map(len, made)) + _HELD * len(made)
        parts = [self.known[h] for h in names]
        stretches = list(map(parts.__getitem__, which.tolist()))
        ends = np.searchsorted(start, at).tolist()
        out = [b"".join(stretches[a:b]) + self.end for a, b in zip(ends[:-1], ends[1:])]
        for word in self.special:
            for k in np.flatnonzero(pc.fill_null(pc.match_substring(texts, word), False).to_numpy(zero_copy_only=False)):
                out[k] = self._ids([texts[int(k)].as_py()])[0] + self.end
        return out


def _tokenizer(tokenizer_json: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json)


def plan(lengths: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[tuple[int, int]]]]:
    """Sequences for so many pieces of each length: (how many alike, [(length, copies), ...])."""
    left = {k: n for k, n in lengths.items() if n}
    gaps: dict[int, list] = defaultdict(list)
    large = sorted((k for k in left if 3 * k > capacity), reverse=True)
    for k in large:
        for other in (x for x in large if x <= min(k, capacity - k)):
            n = left[k] // 2 if other == k else min(left[k], left[other])
            if n:
                gaps[capacity - k - other].append((n, [(k, 1), (other, 1)]))
                left[k] -= n
                left[other] -= n
        if left[k]:
            gaps[capacity - k].append((left.pop(k), [(k, 1)]))
            left[k] = 0
    for k in sorted((k for k in left if 3 * k <= capacity), reverse=True):
        n = left[k]
        for gap in range(k, capacity):
            while n and gaps.get(gap):
                bins, held = gaps[gap].pop()
                copies = min(gap // k, n)
                used = min(bins, n // copies)
                gaps[gap - copies * k].append((used, [*held, (k, copies)]))
                if bins > used:
                    gaps[gap].append((bins - used, held))
                n -= used * copies
        copies = capacity // k
        if n // copies:
            gaps[capacity - copies * k].append((n // copies, [(k, copies)]))
        if n % copies:
            gaps[capacity - n % copies * k].append((1, [(k, n % copies)]))
    return [group for groups in gaps.values() for group in groups]


def _places(groups, spark) -> DataFrame:
    """For each run of ranks of a length, its first sequence and offset."""
    rows, used, sequence = [], defaultdict(int), 0
    for bins, held in groups:
        offset = 0
        for k, copies in held:
            rows.append((k, used[k], used[k] + bins * copies, copies, sequence, offset))
            used[k] += bins * copies
            offset += k * copies
        sequence += bins
    return spark.createDataFrame(rows, "length long, low long, high long, copies int, first long, shift long")


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end: int = END, with_ids: bool = False,
) -> DataFrame:
    """Pieces of all documents with their place in a sequence of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``.  A text's ids are followed by
    ``end``; a null or empty text is only that.  Longer documents are cut into
    pieces of ``capacity``, of which the first may be shorter.  Returns
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset``, and ``ids`` if asked for.  Repeated rows are packed as often as
    they come.  ``tokenizer`` is the path of a ``tokenizers`` file, by default
    byte_bpe_50k.json in TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    fields = [StructField("piece", IntegerType()), StructField("start", LongType()), StructField("length", LongType()),
              StructField("ids_crc32", LongType()), StructField("nth", LongType())]
    if with_ids:
        fields.append(StructField("ids", ArrayType(IntegerType())))

    def prepare():
        encode = kept(("encoder", vocabulary.value, end), lambda: Encoder(vocabulary.value, end))
        seen = np.zeros(capacity + 1, np.int64)

        def compute(texts):
            rows, ends = [], [0]
            for ids in encode(texts):
                n = len(ids) // 4
                stop = (n - 1) % capacity + 1
                start = piece = 0
                while start < n:
                    part = ids[4 * start : 4 * stop]
                    row = [piece, start, stop - start, zlib.crc32(part), int(seen[stop - start])]
                    rows.append([*row, np.frombuffer(part, "<i4")] if with_ids else row)
                    seen[stop - start] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
                ends.append(len(rows))
            names = [f.name for f in fields]
            types = [pa.int32(), *[pa.int64()] * 4, pa.list_(pa.int32())]
            made = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(names), types)]
            part = TaskContext.get().partitionId()
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(made, names)),
                    np.full(len(texts), part, np.int32)]
        return compute

    pieces = stored(with_columns(
        docs, [StructField("pieces", ArrayType(StructType(fields))), StructField("part", IntegerType())],
        prepare, keep=["doc_id"]).select("doc_id", "part", F.inline("pieces")), "pieces")

    # A piece's rank among all of its length: those of earlier parts, then its own number.
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    lengths = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = F.broadcast(_places(plan(lengths, capacity), spark))  # a few rows for each length
    ranked = pieces.join(earlier, ["length", "part"]).withColumn("rank", F.col("earlier") + F.col("nth"))
    at = F.col("rank") - F.col("low")
    return (ranked.join(places, (ranked["length"] == places["length"]) & F.expr("rank >= low and rank < high"))
            .select("doc_id", "piece", "start", ranked["length"], "ids_crc32",
                    (F.col("first") + F.floor(at / F.col("copies"))).alias("sequence_id"),
                    (F.col("shift") + at % F.col("copies") * ranked["length"]).alias("offset"),
                    *(["ids"] if with_ids else [])))


def packed_documents(spark, data_dir: str) -> DataFrame:
    """``pack_documents`` over the ``documents`` table."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
