"""Phrases whose words keep company more than their single frequencies suggest.

Only the longest windows are counted: every word with the three that follow it
in its piece of text, padded with NULL where the piece ends. ``ROLLUP`` over
these lead columns then sums shorter and shorter prefixes, so one aggregation
gives the frequency of every phrase of one to four words.

Almost all windows of four words are rare, and shuffling them would dominate.
A phrase is never more frequent than any part of it, so a window is padded from
the first word on that makes it occur fewer than ``least`` times. To find out, each
task counts hashed phrases in small counters, first the pairs, then the longer
phrases of frequent pairs. A counter counts at least as often as each of its phrases,
so no frequent phrase is cut. There are counters for one in ``CHARS`` characters of
all texts. Beyond ``MOST`` counters they get coarser and more windows are shuffled;
the results stay the same.

Scores are whole numbers, calculated in decimals: twice a phrase's frequency
over the sum of its two parts' frequencies, in millionths, for the cut that
gives the least. NULL languages count as ``und``, NULL texts as empty, and
repeated rows as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetplan.llm.columns import Words, chunks, mix
from fleetplan.session import shared_dir, ship_package

LEAST = 30
TOP = 2000
COVERED = 80  # percent of a phrase's occurrences inside one longer phrase that make it superfluous
BREAK = "."  # ends a piece of text; never part of a word
CHARS = 32
MOST = 1 << 28
BLOCK = 1 << 16  # counters that are shuffled together
PARTS = 64  # that the phrases of a language are ranked in before all are
PIECE = 400_000  # characters that a task hashes at a time
WORDS = ["w1", "w2", "w3", "w4"]


def spaced(text: Column) -> Column:
    """The text with A-Z in lower case and every end of a piece as a word of its own."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(lower, "[.,;:!?\\x0A-\\x0D]+", f" {BREAK} ")


def phrase_hashes(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """(hashes of the 2, 3 and 4 words from every word on; whether the next word follows in its piece; words per text)."""
    words = Words(texts, lower=False)
    h, stop = words.hash, Words([BREAK], lower=False).hash[0]
    follows = np.zeros(len(h), bool)
    follows[:-1] = (h[:-1] != stop) & (h[1:] != stop) & (words.text[1:] == words.text[:-1])
    phrases, so_far = [], h
    for k in range(1, len(WORDS)):
        so_far = so_far * np.uint64(0x9E3779B97F4A7C15) + np.roll(h, -k)
        phrases.append(mix(so_far))
    return phrases, follows, words.count


def extend(longer: np.ndarray, fits: np.ndarray) -> np.ndarray:
    """Where a phrase that ``fits`` is followed by another one from its second word on."""
    longer[:-1] &= fits[1:]
    longer[-1:] = False
    return longer


def frequent_phrases(texts: DataFrame, least: int, size: int, known: Frequent | None = None) -> Frequent:
    """Counters of all pairs, or with ``known`` ones of the longer phrases of frequent pairs; ``texts`` has one column."""
    most, block = min(least, 255), min(BLOCK, size)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(size, np.uint8)
        for batch in batches:
            for _, part in chunks(batch["text"].tolist(), PIECE):
                phrases, fits, _ = phrase_hashes(part)
                if known is None:
                    found = [phrases[0][fits]]
                else:
                    pairs = fits & known.test(phrases[0])
                    triples = extend(pairs.copy(), pairs)
                    found = [phrases[1][triples], phrases[2][extend(triples.copy(), triples)]]
                bucket, n = np.unique(np.concatenate(found) % np.uint64(size), return_counts=True)
                bucket = bucket.astype(np.int64)
                seen[bucket] = np.minimum(seen[bucket] + n, most)
        blocks = seen.reshape(-1, block)
        for k in np.flatnonzero(blocks.any(1)):
            yield pd.DataFrame({"block": [int(k)], "counts": [blocks[k].tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch["block"], batch["counts"], strict=True):
                seen = np.frombuffer(counts, np.uint8)
                total[k] = np.minimum(total.get(k, 0) + seen.astype(np.uint16), most).astype(np.uint8)
        for k, seen in total.items():
            yield pd.DataFrame({"block": [k], "bits": [np.packbits(seen >= most).tobytes()]})

    rows = texts.mapInPandas(count, "block int, counts binary").repartition("block").mapInPandas(add, "block int, bits binary")
    bits = np.zeros((size // block, block // 8), np.uint8)
    for row in rows.collect():  # MOST bits in all at most
        bits[row.block] = np.frombuffer(row.bits, np.uint8)
    return Frequent(bits.ravel())


class Frequent:
    """A bit for every counter: whether it reached the least number."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def test(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes % np.uint64(8 * len(self.bits))
        return (self.bits[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1


def windows(docs: DataFrame, least: int) -> DataFrame:
    """(lang, w1 to w4) of every word: itself and those after it, padded where no frequent phrase goes on."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), spaced(F.col("text")).alias("text"))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    size = min(max(1 << (chars // CHARS).bit_length(), 1 << 10), MOST)
    pairs = frequent_phrases(texts.select("text"), least, size)
    longer = frequent_phrases(texts.select("text"), least, size, pairs)

    @F.pandas_udf("array<tinyint>")
    def phrase_words(column: pd.Series) -> pd.Series:
        found = []
        for _, part in chunks(column.tolist(), PIECE):
            phrases, fits, count = phrase_hashes(part)
            two = fits & pairs.test(phrases[0])
            three = extend(two.copy(), two) & longer.test(phrases[1])
            four = extend(three.copy(), three) & longer.test(phrases[2])
            length = 1 + two.astype(np.int8) + three + four
            found += np.split(length.astype(np.int8), np.cumsum(count)[:-1])
        return pd.Series(found, dtype=object)

    placed = texts.select(
        "lang", F.array_remove(F.split("text", "[ \\t]+"), "").alias("words"), phrase_words(F.col("text")).alias("longest")
    )
    lead = lambda i, k: F.when(F.get("longest", i) > k, F.get("words", i + k)).alias(WORDS[k])
    window = lambda word, i: F.struct(word.alias("w1"), lead(i, 1), lead(i, 2), lead(i, 3))
    return placed.select("lang", F.inline(F.transform("words", window))).filter(F.col("w1") != BREAK)


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """(lang, size, words, f): phrases of 1 to 4 words found ``least`` times or more; size 0 counts all words."""
    counted = windows(docs, least).groupBy("lang", *WORDS).agg(F.count("*").alias("f"))
    summed = counted.rollup("lang", *WORDS).agg(F.sum("f").alias("f"), F.grouping_id().alias("rolled"))
    size = F.lit(len(WORDS)) - F.length(F.regexp_replace(F.bin("rolled"), "0", ""))
    last = F.coalesce(F.lit(None).cast("string"), *(F.when(F.col("size") == k + 1, F.col(w)) for k, w in enumerate(WORDS)))
    whole = (F.col("size") == 0) | (last.isNotNull() & (F.col("f") >= least))
    return (
        summed.withColumn("size", size)
        .filter((F.col("size") >= 0) & whole)
        .select("lang", "size", F.array_compact(F.array(*WORDS)).alias("words"), "f")
    )


def part(words: Column | str, first: Column | int, n: Column | int) -> Column:
    return F.array_join(F.slice(words, first, n), " ")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, covered: int = COVERED) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of every language.

    a, l and r count the phrase and its two parts, and n all words of the language.
    """
    ship_package(docs.sparkSession)
    shared_dir(docs.sparkSession)
    counts = phrase_counts(docs, least).withColumn("phrase", F.array_join("words", " ")).checkpoint()
    phrases = counts.filter("size >= 2").select("lang", "size", "words", "phrase", F.col("f").alias("a"))
    parts = counts.filter("size between 1 and 3").select("lang", "phrase", "f")

    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.withColumn("left", part("words", 1, F.col("k"))).withColumn("right", part("words", F.col("k") + 1, F.col("size")))
    left = parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    score = F.expr("2000000BD * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), s -> struct(s, n))))")
    inside = phrases.filter("size > 2").select("lang", "words", "a", F.explode(inner).alias("at"))
    longer = inside.groupBy("lang", part("words", F.col("at.s"), F.col("at.n")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True))
    )

    # The best of every part of a language first, so that no task ranks all phrases of a common one.
    best = [F.desc("cut.score"), F.desc("a"), F.col("phrase")]
    some = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for among in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*among).orderBy(*best))
        some = some.withColumn("rank", place).filter(F.col("rank") <= top)
    ranked = some.drop("part")
    totals = counts.filter("size = 0").select("lang", F.col("f").alias("n"))  # a row per language
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "text"))
