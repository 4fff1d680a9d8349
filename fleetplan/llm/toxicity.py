"""Toxicity scores that see through disguised spelling.

Insults are often written as ``1d10t``, ``s t u p i d``, ``s.t.u.p.i.d`` or
``moooron``. Words that look disguised (digits or marks among letters, letters
three times in a row, runs of single letters) are read as noisy versions of plain words: every
character opens a few readings, and Viterbi decoding picks the reading that a
character language model finds likeliest. Words without such signs have one
reading and stay as they are.

The restored texts are then scored. For all labelled documents, Spark counts
in how many toxic and clean ones each word, and each beginning of a word,
occurs; the tell-tale ones carry their log-odds as weights. A document's
evidence is the sum over its different words of each word's best weight.

NULL and empty texts hold no evidence and get the score of none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan.llm.columns import Words, chunks, code_points
from fleetplan.llm.folds import fold, labelled
from fleetplan.session import ship_package

FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.5
BEGINNINGS = (4, 5, 6)  # lengths of word beginnings that count besides whole words
BUCKETS = 1 << 24  # hashed words; bounds the tell-tale ones that every task holds
LEAST_SURPRISE = 8.0  # log-likelihood by which a word's toxic share must beat the general share
LEAST_WEIGHT = math.log(12)
EVIDENCE = 6.0  # evidence that makes a score of a half
MOST_LABELLED = 200_000  # labelled documents that the weights are learned from
TEXT_CHARS = 500_000  # of text that are restored and hashed together; each takes over a hundred bytes meanwhile

# Letters that digits and marks stand for in disguised words.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i",
}
LETTERS = 40  # language-model symbols: 0 word edge, 1-26 a-z, others share the rest
_LOOKS = np.zeros(0x110000, bool)
_LOOKS[[ord(c) for c in LOOKALIKES]] = True
_LETTER = np.zeros(0x110000, bool)
_LETTER[0xC0:] = True
_LETTER[[0xD7, 0xF7]] = False
_LETTER[0x2000:0x2C00] = False
_LETTER[0x3000:0x3040] = False
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _symbols(points: np.ndarray) -> np.ndarray:
    """Language-model symbols of lower-case code points."""
    ascii_letter = (points >= 97) & (points <= 122)
    other = 27 + points % (LETTERS - 27)
    return np.where(ascii_letter, points - 96, np.where(_LETTER[points], other, 0)).astype(np.int64)


def letter_triples(texts: list[str]) -> np.ndarray:
    """Counts of three symbols in a row, word edges included."""
    points = code_points(texts)
    points = np.where((points >= 65) & (points <= 90), points + 32, points)
    s = _symbols(points)
    return np.bincount((s[:-2] * LETTERS + s[1:-1]) * LETTERS + s[2:], minlength=LETTERS**3)


class Speller:
    """Reads disguised words under a model of which letters follow which."""

    def __init__(self, triples: np.ndarray):
        counts = triples.reshape(LETTERS, LETTERS, LETTERS).astype(np.float64)
        pairs = counts.sum(0)
        back = (pairs + 0.1) / (pairs + 0.1).sum(1, keepdims=True)
        self.log = np.log((counts + 5 * back) / (counts.sum(2, keepdims=True) + 5)).tolist()
        self.seen: dict[str, str] = {}

    def read(self, word: str) -> str:
        """The likeliest plain spelling of a lower-case word."""
        known = self.seen.get(word)
        if known is None:
            if len(self.seen) > 200_000:
                self.seen.clear()
            known = self.seen[word] = self._decode(word)
        return known

    def _lattice(self, word: str) -> Iterator[tuple[str, ...]]:
        """Readings of each stretch of the word: letters, lookalikes, and repeats as one or two."""
        k = 0
        while k < len(word):
            run = 1
            while k + run < len(word) and word[k + run] == word[k]:
                run += 1
            options = LOOKALIKES.get(word[k], word[k] if word[k].isalpha() else "")
            if options:
                once = tuple(options)
                yield once if run == 1 else tuple(2 * o for o in once) if run == 2 else once + tuple(2 * o for o in once)
            k += run

    def _decode(self, word: str) -> str:
        paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        for options in [*self._lattice(word), ("",)]:
            ahead: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, text) in paths.items():
                for option in options:
                    p, q, total = a, b, score
                    for c in [int(x) for x in _symbols(np.array([ord(c) for c in option]))] if option else [0]:
                        total += self.log[p][q][c]
                        p, q = q, c
                    if (p, q) not in ahead or ahead[p, q][0] < total:
                        ahead[p, q] = (total, text + option)
            paths = ahead
        return max(paths.values())[1]


def restore(texts: list[str], speller: Speller) -> list[str]:
    """The texts in lower case (A-Z), with disguised words put into plain spelling."""
    words = Words(texts)
    if not len(words.start):
        return [""] * len(texts)
    points = words.points
    sums = lambda flags: np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))  # of all flags before a place
    letters, looks = sums(_LETTER[points]), sums(_LOOKS[points])
    same = np.zeros(len(points), bool)
    same[2:] = (points[2:] == points[1:-1]) & (points[1:-1] == points[:-2]) & _LETTER[points[2:]]
    repeats = sums(same)
    start, end = words.start, words.end
    # Marks after a word's last letter or digit are punctuation.
    solid = np.where(_LETTER[points] | (points >= 48) & (points <= 57), np.arange(1, len(points) + 1), 0)
    end = np.maximum(np.maximum.accumulate(solid)[end - 1], start)
    n_letters, n_looks = letters[end] - letters[start], looks[end] - looks[start]
    odd = (n_letters >= 2) & (n_looks > 0) & (n_looks <= 2 * n_letters)
    odd |= repeats[end] > repeats[start]
    # Three single letters in a row with marks between them are a word spaced out by marks.
    edge = np.flatnonzero(np.diff(np.concatenate(([False], _LETTER[points], [False]))))
    first, alone = edge[0::2], edge[1::2] - edge[0::2] == 1
    whose = np.searchsorted(words.start, first, side="right") - 1
    odd[whose[2:][alone[2:] & alone[1:-1] & alone[:-2] & (whose[2:] == whose[:-2])]] = True
    # Four single letters or more in a row are one spaced word.
    single = (words.end - start == 1) & (_LETTER[points[start]] | _LOOKS[points[start]])
    joins = single[1:] & single[:-1] & (words.text[1:] == words.text[:-1])
    edges = np.flatnonzero(np.diff(np.concatenate(([False], joins, [False]))))
    spaced = [(a, b + 1) for a, b in zip(edges[0::2], edges[1::2], strict=True) if b - a >= 3]
    spans = [(int(start[k]), int(end[k])) for k in np.flatnonzero(odd)]
    spans += [(int(start[a]), int(words.end[b - 1])) for a, b in spaced]
    spans.sort()
    whole = points.tobytes().decode("utf-32-le", "surrogatepass")
    restored, at, k = [], 0, 0
    # A span lies within one text, but a spaced word may run over its line breaks.
    for stop in np.cumsum([len(t) + 1 for t in texts]).tolist():
        parts = []
        while k < len(spans) and spans[k][0] < stop:
            a, b = spans[k]
            k += 1
            if a >= at:
                parts += [whole[at:a], speller.read("".join(whole[a:b].split()))]
                at = b
        restored.append("".join(parts) + whole[at : stop - 1])
        at = stop
    return restored


def word_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, text index): for each run of letters a row with its bucket and those of its beginnings."""
    points = code_points(texts)
    letter = _LETTER[points]
    edge = np.flatnonzero(np.diff(np.concatenate(([False], letter, [False]))))
    words = Words.__new__(Words)
    words.points = points
    start, end = edge[0::2], edge[1::2]
    long = end - start >= 3
    start, end = start[long], end[long]
    ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    kinds = [words.span_hash(start, end)]
    for n in BEGINNINGS:
        cut = np.minimum(start + n, end)
        kinds.append(np.where(cut < end, words.span_hash(start, cut) + np.uint64(n), kinds[0]))
    return (np.column_stack(kinds) % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(ends, start, side="right")


def learn_speller(examples: DataFrame) -> Speller:
    """The character model of (text, ...) rows; Spark sums a fixed number of counts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(LETTERS**3, np.int64)
        for batch in batches:
            for _, texts in chunks(batch["text"].tolist()):
                total += letter_triples(texts)
        code = np.flatnonzero(total)
        yield pd.DataFrame({"code": code, "n": total[code]})

    rows = examples.select("text").mapInPandas(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    found = rows.toPandas()
    triples = np.zeros(LETTERS**3)
    triples[found["code"].to_numpy(np.int64)] = found["n"]
    return Speller(triples)


def learn_weights(examples: DataFrame, speller: Speller) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, weights) of tell-tale words, sorted by bucket, from (text, label) rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            for first, texts in chunks(batch["text"].tolist(), TEXT_CHARS):
                buckets, owner = word_buckets(restore(texts, speller))
                keys = np.unique(buckets.ravel() + np.repeat(owner, buckets.shape[1]) * BUCKETS)
                toxic = labels[first + keys // BUCKETS] == 1
                bucket, at = np.unique(keys % BUCKETS, return_inverse=True)
                yield pd.DataFrame({
                    "bucket": bucket, "toxic": np.bincount(at, toxic, len(bucket)).astype(np.int64),
                    "clean": np.bincount(at, ~toxic, len(bucket)).astype(np.int64),
                })

    sizes = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = examples.mapInPandas(count, "bucket long, toxic long, clean long").groupBy("bucket")
    odds = F.log((F.col("toxic") + 0.1) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    general, n = toxic / max(toxic + clean, 1), F.col("toxic") + F.col("clean")
    surprise = F.col("toxic") * F.log(F.col("toxic") / n / max(general, 1e-9)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / n / max(1 - general, 1e-9))
    ).otherwise(0.0)
    found = (
        counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(F.col("toxic") > 0)
        .filter(surprise >= LEAST_SURPRISE)
        .select(F.col("bucket").cast("int").alias("bucket"), odds.alias("weight"))
        .filter(F.col("weight") >= LEAST_WEIGHT)
        .select("bucket", F.col("weight").cast("float").alias("weight"))
        .toPandas()
        .sort_values("bucket")
    )
    return found["bucket"].to_numpy(np.int32), found["weight"].to_numpy(np.float32)


def text_scores(texts: Sequence[str | None], speller: Speller, buckets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Toxicity of each text, 0 to 1."""
    parts = [_piece_scores(piece, speller, buckets, weights) for _, piece in chunks(texts, TEXT_CHARS)]
    return np.concatenate(parts) if parts else np.zeros(0)


def _piece_scores(texts: list[str], speller: Speller, buckets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    evidence = np.zeros(len(texts))
    if len(buckets):
        found, owner = word_buckets(restore(texts, speller))
        at = np.minimum(np.searchsorted(buckets, found.astype(buckets.dtype)), len(buckets) - 1)
        best = np.where(buckets[at] == found, weights[at], 0).max(1, initial=0)
        hit = np.flatnonzero(best)
        _, once = np.unique(owner[hit] * BUCKETS + found[hit, 0], return_index=True)
        hit = hit[once]
        evidence += np.bincount(owner[hit], best[hit], len(texts))
    return 1 / (1 + np.exp(EVIDENCE - np.minimum(evidence, 40)))


def score_toxicity(docs: DataFrame, speller: Speller, weights: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``docs`` with its columns, and ``toxicity`` in place of any column of that name."""
    speller.seen.clear()
    buckets, values = weights

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(text_scores(column.tolist(), speller, buckets, values))

    return docs.withColumn("toxicity", score(F.col("text")))


def train(
    docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED
) -> tuple[Speller, tuple[np.ndarray, np.ndarray]]:
    """Learn spelling from all documents, and tell-tale words from labelled ones outside the held-out fold.

    Of more than ``most_labelled`` labelled documents, a random part of that size
    is taken. Their ids go to every task, so that no text is shuffled.
    """
    speller = learn_speller(docs)
    return speller, learn_weights(labelled(docs, labels, "toxic", FOLDS, HELD_OUT, most_labelled), speller)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; one of five folds is never trained on."""
    ship_package(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    speller, weights = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, speller, weights).select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
