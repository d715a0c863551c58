"""Exact token counts of documents of any length.

A tokeniser's memory and time grow with the text that it gets at once.  Huge
documents are therefore encoded in overlapping chunks, with the place of each
token.  Two neighbouring chunks are spliced where both begin a token at a place
that no merge can cross, whatever stands around it.  If their overlap has no such
place, it is widened.

Shorter documents are cut at the same kind of place, between a visible character
and white space, and each distinct stretch is encoded once.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField

from encore.llm.texts import with_columns

LIMIT = 512
# Characters of a chunk, of the first overlap tried, and of stretches remembered in a task.
CHUNK = 32_768
OVERLAP = 256
REMEMBERED = 8_000_000

# All white space of Unicode.  A byte-level vocabulary keeps it apart from what stands before it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_STRETCH = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# Letters are also kept apart from a sign after them, and digits from all that is none.
_STABLE = re.compile(
    f"(?<=[^{_SPACE}])(?=[{_SPACE}])"
    "|(?<=[A-Za-z\u4e00-\u9fa5])(?=[!-@\\[-`{-~\u3001\u3002\uff01\uff0c\uff1f])"
    "|(?<=[0-9])(?=[!-/:-~\u3001\u3002\uff01\uff0c\uff1f])")


class Counter:
    """Token counts by one ``tokenizers`` file, without special tokens added.

    Texts are cut only if the file splits them as byte-level vocabularies do, and
    its added tokens hold no white space.  By any other file they are encoded whole.
    """

    def __init__(self, tokenizer_json: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        about = json.loads(tokenizer_json)
        split, added = about.get("pre_tokenizer") or {}, about.get("added_tokens") or []
        self.cuts = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not about.get("normalizer")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(f"[{_SPACE}]", t["content"]) for t in added))
        self.margin = max((len(t["content"]) for t in added), default=0)
        self.chunk, self.overlap = chunk, max(overlap, 2 * self.margin + 2)
        self.known: dict[str, int] = {}
        self.size = 0

    def _count(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        if not self.cuts:
            return self._count(texts)
        huge = [len(t) > self.chunk for t in texts]
        stretches = [[] if far else _STRETCH.findall(t) for t, far in zip(texts, huge)]
        new = list({s for found in stretches for s in found if s not in self.known})
        self.known.update(zip(new, self._count(new)))
        self.size += sum(map(len, new))
        out = [self.huge(t) if far else sum(map(self.known.__getitem__, found))
               for t, far, found in zip(texts, huge, stretches)]
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        return out

    def _places(self, text: str, first: int, stop: int) -> np.ndarray:
        """First and last character of each token of a chunk, as two rows."""
        found = self.tokenizer.encode(text[first:stop], add_special_tokens=False).offsets
        return np.array(found, np.int64).reshape(-1, 2).T + first

    def _splice(self, text: str, first: int, stop: int, *chunks: np.ndarray) -> int | None:
        """A stable place between ``first`` and ``stop`` that no token of either chunk crosses.

        An added token may cross a place that merges cannot.  The margin keeps every
        such token whole in one chunk at least, where it shows.
        """
        for found in _STABLE.finditer(text, first + self.margin, stop - self.margin):
            at = found.start()
            if all(ends[: np.searchsorted(starts, at)][-1:].max(initial=0) <= at for starts, ends in chunks):
                return at
        return None

    def huge(self, text: str) -> int:
        """Tokens of one text, encoded chunk by chunk."""
        total = done = 0  # the tokens of text[:done] are counted, and ``done`` is a stable place
        stop = min(self.chunk, len(text))
        held = self._places(text, 0, stop)
        while stop < len(text):
            overlap, at = self.overlap, None
            while at is None:
                first = max(stop - overlap, done)
                # As long as the overlap at least, so that a text without stable places takes few rounds.
                after = min(stop + max(self.chunk - overlap, overlap), len(text))
                following = self._places(text, first, after)
                # A chunk that begins at the last stable place needs nothing of the one before.
                at = done if first == done else self._splice(text, first, stop, held, following)
                overlap *= 4
            total += int(np.searchsorted(held[0], at) - np.searchsorted(held[0], done))
            done, stop, held = at, after, following
        return total + int(held.shape[1] - np.searchsorted(held[0], done))


@lru_cache(maxsize=1)
def _vocabulary(tokenizer_json: str) -> Counter:
    return Counter(tokenizer_json)


def with_token_counts(docs: DataFrame, tokenizer: str | None = None, limit: int = LIMIT, text_column: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to all rows.

    A null or empty text has 0 of each.  Repeated rows stay.  Columns of ``docs``
    with one of these names give way.  ``tokenizer`` is the path of a
    ``tokenizers`` file, by default byte_bpe_50k.json in TOKENIZER_DIR.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    fields = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType()), StructField("over_limit", BooleanType())]

    def prepare():
        count = _vocabulary(vocabulary.value)
        count.known, count.size = {}, 0  # nothing is remembered from task to task

        def compute(texts):
            texts = pc.fill_null(texts, "")
            tokens = np.array(count(texts.to_pylist()), np.int64)
            return [pc.binary_length(texts).cast(pa.int64()), tokens, tokens > limit]
        return compute

    return with_columns(docs, fields, prepare, text_column)


def token_counts(spark, data_dir: str) -> DataFrame:
    """Token counts of every text of the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id"), F.col("text"))
    return with_token_counts(docs).drop("text")
