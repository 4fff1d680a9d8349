"""Turn raw documents into mixed, tokenised training data.

``STAGES`` lists the steps in order. Each one takes the documents that the step
before it kept, and all but the last return documents with the same columns.
``run`` writes every step's result to the shared folder and reads it back for
the next, so a lost executor costs at most one step's tasks.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan.llm import mixing, neardups, outliers, pieces, toxicity
from fleetplan.session import shared_dir, ship_package


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold; the scorer is trained on the labelled ones."""
    ship_package(spark)
    speller, weights = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = toxicity.score_toxicity(docs, speller, weights)
    return scored.filter(F.col("toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the plain limits and lie near their group's robust centre."""
    return outliers.drop_outliers(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return neardups.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents replicated to evened-out source shares, in random order."""
    return mixing.mix_sources(docs).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.tokenize_documents(spark, docs, model)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_outliers),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the tokenised corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for step, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{step}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
