"""encore: recommendations from implicit feedback, built as Spark DataFrame jobs.

The package loads play-count tables (listener, track, plays), cleans and
indexes them, fits three recommenders (a damped bias baseline, implicit ALS
and logistic matrix factorization), produces top-k lists and scores them with
MAP, NDCG and precision.  Every step is a lazy DataFrame plan that Spark
partitions and shuffles; only scalars reach the driver.

Layout:

* ``encore.sources``   -- schema-checked readers, cleaning, model folders.
* ``encore.functions`` -- column expressions shared by operators.
* ``encore.operators`` -- DataFrame -> DataFrame building blocks.
* ``encore.plans``     -- whole jobs and one function per query over a data folder.
* ``encore.streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
