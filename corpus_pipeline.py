"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  ``run``
writes each result as Parquet to the shared work folder, and the next stage reads
it from there, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm.decontamination import without_benchmark
from encore.llm.near_duplicates import without_near_duplicates
from encore.llm.packing import pack_documents
from encore.llm.personal_data import without_personal_data
from encore.llm.storage import stored
from encore.llm.texts import filtered
from encore.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half, learnt from the ``labels`` table."""
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return filtered(docs, lambda rows: score_toxicity(rows, model), "toxicity < 0.5", ["toxicity"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, which share at least four fifths of their runs of five words."""
    return without_near_duplicates(docs, percent=80)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no passage of the ``benchmark`` table."""
    return without_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return without_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, in pieces with their places in sequences of 1024 tokens."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
