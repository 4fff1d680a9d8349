"""Document quality from its passages, by attention over several instances.

A document is cut into passages of ``PASSAGE_WORDS`` words. Every passage is
described by shares of character kinds and of repeated words, and encoded by a
small layer. Only whole documents carry labels, so gated attention weights are
learned along with the encoder: they say how much each passage counts, and the
weighted mean of the encoded passages gives the score.

The model is fitted on at most ``TRAINING_DOCUMENTS`` labelled documents and
has a few hundred numbers. Every passage of every document is scored. A text
without words (also NULL) is one passage of zeros.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan.llm.columns import Words, chunks
from fleetplan.llm.folds import fold, labelled
from fleetplan.session import ship_package

PASSAGE_WORDS = 64
TRAINING_DOCUMENTS = 6000
WIDTH = 12  # numbers that encode a passage
GATES = 8
STEPS = 400
FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.7

# Kinds of characters: 0 other letters, 1 a-z, 2 A-Z, 3 digits, 4 white space,
# 5 sentence marks, 6 symbols, 7 other ASCII marks.
KINDS = 8
_KIND = np.zeros(0x110000, np.uint8)
_KIND[:128] = 7
for _kind, _chars in (
    (1, "abcdefghijklmnopqrstuvwxyz"),
    (2, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (3, "0123456789"),
    (4, " \t\n\x0b\f\r"),
    (5, ".,;:!?"),
    (6, "#*$%&|<>@^~=+_\\{}[]"),
):
    _KIND[[ord(c) for c in _chars]] = _kind
FEATURES = KINDS + 6


def passage_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(features, text index) of all passages, in text order; each text has one at least."""
    words = Words(texts, lower=False)
    empty = np.flatnonzero(words.count == 0)
    rows = np.zeros((0, FEATURES), np.float32)
    owner = np.zeros(0, np.int64)
    if len(words.start):
        first = np.cumsum(words.count) - words.count
        place = np.arange(len(words.start)) - first[words.text]
        begins = np.flatnonzero(place % PASSAGE_WORDS == 0)
        n = np.diff(np.append(begins, len(words.start)))
        passage = np.repeat(np.arange(len(begins)), n)
        owner = words.text[begins]
        head = int(words.start[begins[0]])
        spans = np.diff(np.append(words.start[begins], len(words.points)))
        kind = _KIND[np.minimum(words.points[head:], 0x10FFFF)]
        counts = np.bincount(np.repeat(np.arange(len(begins)) * KINDS, spans) + kind, minlength=len(begins) * KINDS)
        shares = counts.reshape(-1, KINDS) / np.maximum(spans, 1)[:, None]
        length = np.bincount(passage, words.end - words.start) / n
        # Distinct words: sorted per passage, equal neighbours are repeats.
        order = np.lexsort((words.hash, passage))
        h, p = words.hash[order], passage[order]
        again = np.concatenate(([False], (h[1:] == h[:-1]) & (p[1:] == p[:-1])))
        echo = np.concatenate(([False], (words.hash[1:] == words.hash[:-1]) & (passage[1:] == passage[:-1])))
        marks = _KIND[np.minimum(words.points[words.end - 1], 0x10FFFF)]
        rows = np.column_stack([
            shares,
            np.minimum(length, 40) / 10,
            np.bincount(p, again) / n,
            np.bincount(passage, echo) / n,
            np.bincount(passage, marks == 6) / n,
            np.bincount(passage, marks == 5) / n,
            np.log1p(n) / 4,
        ]).astype(np.float32)
    if len(empty):
        rows = np.concatenate([rows, np.zeros((len(empty), FEATURES), np.float32)])
        owner = np.concatenate([owner, empty])
        order = np.argsort(owner, kind="stable")
        rows, owner = rows[order], owner[order]
    return rows, owner


class AttentionModel:
    """Encoder, gated attention and scorer: a few small matrices."""

    def __init__(self, features: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(features), np.ones(features)
        self.params = {
            "E": rng.normal(0, features**-0.5, (features, WIDTH)), "e": np.zeros(WIDTH),
            "V": rng.normal(0, WIDTH**-0.5, (WIDTH, GATES)), "U": rng.normal(0, WIDTH**-0.5, (WIDTH, GATES)),
            "a": np.zeros(GATES), "c": np.zeros(WIDTH), "b": np.zeros(1),
        }

    def _forward(self, rows: np.ndarray, owner: np.ndarray) -> tuple:
        p = self.params
        x = (rows - self.mean) / self.scale
        z = np.tanh(x @ p["E"] + p["e"])
        t, g = np.tanh(z @ p["V"]), 1 / (1 + np.exp(-(z @ p["U"])))
        starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        bag = np.cumsum(np.concatenate(([0], owner[1:] != owner[:-1])))
        weight = np.exp(np.clip((t * g) @ p["a"], -30, 30))
        weight /= np.add.reduceat(weight, starts)[bag]
        doc = np.add.reduceat(weight[:, None] * z, starts)
        score = 1 / (1 + np.exp(-np.clip(doc @ p["c"] + p["b"], -30, 30)))
        return x, z, t, g, starts, bag, weight, doc, score

    def score(self, rows: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """One score for each text that ``owner`` names, in order."""
        return self._forward(rows, owner)[-1]

    def fit(self, rows: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> AttentionModel:
        """Full-batch Adam on the log loss of the documents' labels."""
        self.mean, self.scale = rows.mean(0), rows.std(0) + 1e-3
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.params["b"][:] = np.log(share / (1 - share))
        first = {k: np.zeros_like(v) for k, v in self.params.items()}
        second = {k: np.zeros_like(v) for k, v in self.params.items()}
        for step in range(1, STEPS + 1):
            p = self.params
            x, z, t, g, starts, bag, weight, doc, score = self._forward(rows, owner)
            d = (score - labels) / len(labels)
            d_doc = np.outer(d, p["c"])[bag]
            d_weight = (d_doc * z).sum(1)
            d_gate = weight * (d_weight - np.add.reduceat(weight * d_weight, starts)[bag])
            d_t = np.outer(d_gate, p["a"]) * g * (1 - t * t)
            d_g = np.outer(d_gate, p["a"]) * t * g * (1 - g)
            d_z = (weight[:, None] * d_doc + d_t @ p["V"].T + d_g @ p["U"].T) * (1 - z * z)
            grads = {
                "E": x.T @ d_z, "e": d_z.sum(0), "V": z.T @ d_t, "U": z.T @ d_g,
                "a": (t * g).T @ d_gate, "c": doc.T @ d, "b": np.array([d.sum()]),
            }
            for k, grad in grads.items():
                grad = grad + 1e-5 * p[k]
                first[k] = 0.9 * first[k] + 0.1 * grad
                second[k] = 0.99 * second[k] + 0.01 * grad * grad
                ahead = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-9)
                p[k] -= 0.05 * (1 - step / (STEPS + 1)) * ahead
        return self


def _encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Passage features of labelled texts, packed as bytes."""
    for batch in batches:
        for first, texts in chunks(batch["text"].tolist()):
            rows, owner = passage_features(texts)
            split = np.split(rows, np.flatnonzero(np.diff(owner)) + 1)
            yield pd.DataFrame({
                "rows": [r.tobytes() for r in split],
                "label": batch["label"].to_numpy()[first : first + len(texts)],
            })


def train(examples: DataFrame) -> AttentionModel:
    """Fit the model on (text, label) rows, a bounded number of them."""
    sample = examples.mapInPandas(_encoded, "rows binary, label int").toPandas()
    model = AttentionModel(FEATURES)
    if sample.empty:
        return model
    bags = [np.frombuffer(r, np.float32).reshape(-1, FEATURES) for r in sample["rows"]]
    owner = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    return model.fit(np.concatenate(bags).astype(np.float64), owner, sample["label"].to_numpy(np.float64))


def score_documents(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in chunks(batch["text"].tolist()):
                ids = batch["doc_id"].iloc[first : first + len(texts)].reset_index(drop=True)
                yield pd.DataFrame({"doc_id": ids, "score": model.score(*passage_features(texts))})

    # Ids travel as text: pandas would round large ones next to a NULL.
    scored = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(score, "doc_id string, score double")
    return scored.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; one of four folds is never trained on."""
    ship_package(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train(labelled(docs, labels, "quality", FOLDS, HELD_OUT, TRAINING_DOCUMENTS))
    return score_documents(docs, model).select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
