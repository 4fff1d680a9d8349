"""Mixing sources to target weights by Poisson replication.

Each source should make up a given share of the mixed corpus. The share, over
the source's share now, is the mean number of times its documents are repeated.
Every document draws its own count from a Poisson distribution with that mean:
a uniform number hashed from the document and a seed is put through the inverse
distribution, so the same document and seed always give the same count, however
the table is partitioned. Documents are then written out that many times, and
all copies are shuffled over the whole output.

Without given weights a source's target share is its size to the power
``FLATTEN``, which evens out large and small sources. A NULL source is a source
of its own. Rows that repeat an id draw the same count each, and NULL ids are
told apart by their text. Sources without a given weight are left out. Columns
of the documents may have any names; only one named ``copy`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan.session import shared_dir

FLATTEN = 0.7
SEED = 17
UNIT_RATE = 8.0  # larger means are drawn as sums of means up to this
MOST_OF_UNIT = 64  # the chance of more from one such draw is below 1e-30
MOST_SENT = 1_000_000  # sources whose rates are sent to every task; with more, documents are shuffled to their rate


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) hashed from columns."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def poisson(rate: Column, *parts: Column) -> Column:
    """A Poisson count with mean ``rate``, fixed by the hash of ``parts``."""
    draws = F.greatest(F.ceil(rate / UNIT_RATE).cast("int"), F.lit(1))
    mean = rate / draws

    def draw(k: Column) -> Column:
        start = F.struct(
            uniform(*parts, k).alias("left"), F.exp(-mean).alias("chance"), F.lit(0).alias("count"), F.lit(False).alias("done")
        )

        def step(s: Column, n: Column) -> Column:
            done = s["done"] | (s["left"] < s["chance"])
            return F.struct(
                F.when(done, s["left"]).otherwise(s["left"] - s["chance"]).alias("left"),
                (s["chance"] * mean / n).alias("chance"),
                F.when(done, s["count"]).otherwise(n).alias("count"),
                done.alias("done"),
            )

        return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_OF_UNIT)), start, step, lambda s: s["count"])

    return F.aggregate(F.sequence(F.lit(1), draws), F.lit(0), lambda total, k: total + draw(k))


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0) -> DataFrame:
    """(of_source, rate): mean repetitions, so that ``epochs`` times the documents come out in all.

    ``weights`` holds (source, weight); weights need not sum to one.
    """
    shared_dir(docs.sparkSession)
    sizes = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("n", F.lit(FLATTEN)))
    else:
        given = weights.select(F.col("source").alias("named"), "weight")
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    sizes = sizes.checkpoint()
    total = sizes.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    per_weight = epochs * (total["n"] or 0) / (total["weight"] or 1)
    return sizes.select(F.col("source").alias("of_source"), (F.col("weight") * per_weight / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0, seed: int = SEED) -> DataFrame:
    """The columns of ``docs`` and ``copy`` (1, 2, ...), each document as often as it is drawn, shuffled."""
    rates = repetition_rates(docs, weights, epochs)
    if rates.count() <= MOST_SENT:
        rates = F.broadcast(rates)
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    key = [F.coalesce(F.col("doc.doc_id").cast("string"), F.sha1(text.cast("binary"))), F.lit(seed)]
    rows = docs.select(F.struct("*").alias("doc"))
    drawn = rows.join(rates, F.col("doc.source").eqNullSafe(F.col("of_source"))).withColumn("times", poisson(F.col("rate"), *key))
    copies = drawn.filter("times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times"))))
    # Dealt by hash and sorted by another one: a random order over all partitions.
    place = F.xxhash64(*key, F.col("copy"))
    mixed = copies.withColumn("place", place).repartition("place").sortWithinPartitions(F.xxhash64("place"))
    return mixed.select(*(F.col("doc")[c].alias(c) for c in docs.columns if c != "copy"), "copy")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, replicated to evened-out source shares."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs.select("doc_id", "source", "lang", "n_chars", "text"))
