"""What each document filter removes, by the order in which filters are applied.

Each filter leaves one stored table with the ids of the documents that fail it.
Left-semi joins with these tables part the documents that fail any filter from the
rest, which survive every order.  Left-anti joins then give the survivors of each set
of filters, and the loss from one set to the next is what the added filter removes.
An order of filters is a path through these sets, so all orders share them.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import stored

# Words are what stands between white space.
_INSIDE = "btrim(text, ' \t\n\x0b\f\r')"
_WORDS = rf"if({_INSIDE} = '', array(), split({_INSIDE}, r'[\x20\x09-\x0D]+'))"

# Each filter's name and what fails it.
CONDITIONS = {
    "A": "size(words) < 200",
    "B": "100 * size(array_distinct(words)) < 50 * size(words)",
    "C": "100 * length(regexp_replace(text, '[^A-Z]+', '')) > 2 * length(text)",
    "D": "text rlike '[#$%&*|]'",
}
# Fails a document whose text a smaller id has too.
COPIES = "E"

_COUNTS = ("docs", "good", "toxic")


def _same(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])


def failing_ids(docs: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """All documents' ids with their part, and a stored table of failing ids for each filter.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    A null text is empty and a null source the empty string.  ``text_key`` keeps
    rows of one id but different texts apart.  Rows without an id count as later
    copies of an equal text that has one.
    """
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    judged = stored(
        texts.withColumn("words", F.expr(_WORDS)).select(
            "doc_id", "part", F.xxhash64("text").alias("text_key"), F.unhex(F.sha2("text", 256)).alias("digest"),
            *(F.expr(condition).alias(name) for name, condition in CONDITIONS.items())), "judged")
    ids = judged.select("doc_id", "part", "text_key")
    failing = {name: stored(judged.where(name).select("doc_id", "text_key"), f"failing-{name}") for name in CONDITIONS}
    # One row for each text, however many copies it has, so common texts gather nowhere.
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.min("text_key").alias("text_key"))
    failing[COPIES] = stored(
        ids.join(firsts, _same(ids, firsts), "left_anti").select("doc_id", "text_key"), f"failing-{COPIES}")
    return ids, failing


def audit(ids: DataFrame, failing: dict[str, DataFrame], labels: DataFrame) -> DataFrame:
    """Counts for each part, order of the filters and step.

    ``ids`` has ``doc_id``, ``text_key`` and ``part``, each table of ``failing`` the
    first two.  ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a document
    with several labels has the larger ones.  Repeated rows count as often as they
    come.  Returns ``part``, ``filter_order``, ``step`` and of that step's filter:
    ``kept`` after it, ``removed`` by it, ``redundant`` (fail it, but were removed before),
    ``unique_fails`` (fail no other), ``good_lost``, ``toxic_lost``, and ``shapley``, the
    sum of ``removed`` over all orders.  The result has a row for every order, so this
    is for a handful of filters.  Without documents it is empty.
    """
    spark, names = ids.sparkSession, list(failing)
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("_labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    documents = stored(ids.join(marks, ids["doc_id"] == marks["_labelled"], "left").select(
        "doc_id", "text_key", "part", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic"))), "labelled")

    any_failing = reduce(DataFrame.unionByName, failing.values())
    failed = stored(documents.join(any_failing, _same(documents, any_failing), "left_semi"), "failed")
    # Survivors of each set of filters, which has a bit for each: every join decides about one filter.
    survivors = failed.withColumn("applied", F.lit(0))
    for k, table in enumerate(failing.values()):
        survivors = survivors.withColumn("applied", F.explode(F.array("applied", F.col("applied") + F.lit(1 << k))))
        decided = F.col("applied").bitwiseAND(F.lit(1 << k)) != 0
        survivors = survivors.join(table, _same(survivors, table) & decided, "left_anti")

    # Documents that fail nothing survive all sets: all of a part, less those that fail.
    every = F.explode(F.sequence(F.lit(0), F.lit((1 << len(names)) - 1))).alias("applied")
    clean = _counted(documents).unionByName(
        _counted(failed).select("part", *((-F.col(c)).alias(c) for c in _COUNTS))).select("part", every, *_COUNTS)
    kept = (_counted(survivors, "applied").unionByName(clean)
            .groupBy("part", "applied").agg(*(F.sum(c).alias(c) for c in _COUNTS))
            .groupBy("part").agg(F.sort_array(F.collect_list(F.struct("applied", *_COUNTS))).alias("kept")))  # one entry a set

    steps = F.broadcast(spark.createDataFrame(
        _steps(names), "filter_order string, step int, filter string, before int, after int, others int"))
    paths = kept.select("part", "kept", F.explode("kept.applied").alias("before")).join(steps, "before")

    def loss(before, after, count="docs"):
        return F.col("kept")[before][count] - F.col("kept")[after][count]

    alone, none, all_ = F.lit((1 << len(names)) - 1) - F.col("others"), F.lit(0), F.lit((1 << len(names)) - 1)
    before, after = F.col("before"), F.col("after")
    return paths.select(
        "part", "filter_order", "step", F.col("kept")[after]["docs"].alias("kept"), loss(before, after).alias("removed"),
        (loss(none, alone) - loss(before, after)).alias("redundant"), loss(F.col("others"), all_).alias("unique_fails"),
        loss(before, after, "good").alias("good_lost"), loss(before, after, "toxic").alias("toxic_lost"),
        F.sum(loss(before, after)).over(Window.partitionBy("part", "filter")).alias("shapley"))


def _counted(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy("part", *keys).agg(
        F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))


def _steps(names: list[str]) -> list[tuple]:
    """Each order's steps, with the sets before and after, and that of all other filters."""
    steps, full = [], (1 << len(names)) - 1
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << names.index(name)
            steps.append(("".join(order), step, name, before, before | bit, full - bit))
            before |= bit
    return steps


def filter_interactions(spark, data_dir: str) -> DataFrame:
    """Audit of all five filters over the ``documents`` table, by source."""
    ids, failing = failing_ids(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return audit(ids, failing, spark.read.parquet(f"{data_dir}/labels.parquet"))
