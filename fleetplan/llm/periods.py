"""Periodic runs: stretches of words that repeat with a fixed period.

A run is a longest stretch in which every word equals the one ``period`` words
on, at least ``LEAST`` words and two periods long; its period is the smallest
that fits. The search takes periods by octaves (1, 2-3, 4-7, ...):

* A long text is cut into overlapping tiles, longer ones for longer periods,
  and the tiles are dealt over all tasks. A text of up to ``TILE`` characters
  is a single tile and stays where it was read.
* In a tile, boundaries lie so close that every run of the octave covers one in
  its first half. The Z-function of a boundary tells how far the words from
  there match those a period on, for all periods of the octave at once. Its
  values are found by halving spans whose hashes are compared, which numpy does
  for all boundaries of many texts together.
* Tiles overlap by two of the longest periods, so the pieces of a run that
  crosses tiles overlap by a period at least. Spark groups the pieces by
  document and period and stitches them.

NULL and empty texts have no runs. Repeated rows get equal results each, and
documents are told apart by id and text, so NULL or repeated ids do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetplan.llm.columns import Words, chunks, mix
from fleetplan.session import ship_package

LEAST = 12
TILE = 1 << 18

KEY = "doc_id {id}, text_key long"
PIECES = KEY + ", period long, start long, stop long"
TILES = KEY + ", low long, high long, first long, words binary"


class Spans:
    """Hashes of the spans of a row of 64-bit values, each in constant time."""

    def __init__(self, values: np.ndarray):
        step = 0x9E3779B97F4A7C15
        up, back = (np.full(len(values) + 1, s, np.uint64) for s in (step, pow(step, -1, 1 << 64)))
        up[0] = back[0] = 1
        self.back = np.cumprod(back, dtype=np.uint64)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * np.cumprod(up, dtype=np.uint64)[:-1], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        return self.hash(a, a + length) == self.hash(b, b + length)

    def reach(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
        """How many values from ``a`` on (``way`` 1) or before it (-1) equal those at ``b``, up to ``most``."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            back = middle if way < 0 else 0
            fits = self.same(a - back, b - back, middle)
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def smallest_factors(n: int) -> np.ndarray:
    """The smallest prime factor of every number up to ``n``."""
    factor = np.arange(n + 1)
    for k in range(2, int(n**0.5) + 1):
        if factor[k] == k:
            part = factor[k * k :: k]
            part[part == np.arange(k * k, n + 1, k)] = k
    return factor


def repeats_inside(spans: Spans, start: np.ndarray, period: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Whether a shorter period fits too: the first ``period`` values are copies of a part of them."""
    found, rest = np.zeros(len(start), bool), period.copy()
    while (rest > 1).any():
        part = period // factor[rest]
        found |= (rest > 1) & spans.same(start, start + part, period - part)
        rest //= np.maximum(factor[rest], 1)
    return found


def find_pieces(words: np.ndarray, count: np.ndarray, low: int, high: int) -> tuple[np.ndarray, ...]:
    """(tile, period, start, stop) of the runs with periods in [low, high) in tiles laid end to end.

    ``words`` holds the word hashes of all tiles and ``count`` the words of each.
    """
    tile = np.arange(len(count))
    first = np.cumsum(count + 1) - count - 1
    values = np.empty(len(words) + len(count), np.uint64)
    values[np.arange(len(words)) + np.repeat(tile, count)] = words
    values[first + count] = mix(tile + (1 << 62))  # ends that match nothing
    spans = Spans(values)
    high = min(high, int(count.max(initial=0)) // 2 + 1)
    factor = smallest_factors(max(high, 2))
    found = [np.zeros((4, 0), np.int64)]
    octave = low
    while octave < high:
        # A run of the octave has at least so many words that equal those a period on.
        matches = max(octave, LEAST - 2 * octave + 1, LEAST // 2)
        step = (matches + 1) // 2
        gram = matches - step + 1
        tiles = tile[count >= max(2 * octave, LEAST)]
        places = (count[tiles] - octave - gram) // step + 1
        owner = np.repeat(tiles, places)
        boundary = first[owner] + step * (np.arange(len(owner)) - np.repeat(np.cumsum(places) - places, places))
        starts = np.arange(len(values) - gram + 1)
        grams = np.concatenate((spans.hash(starts, starts + gram), np.zeros(2 * octave, np.uint64)))
        at, ahead = np.nonzero(sliding_window_view(grams, octave)[boundary + octave] == grams[boundary][:, None])
        owner, boundary, period = owner[at], boundary[at], ahead + octave
        end = first[owner] + count[owner]
        fits = (boundary + period + gram <= end) & (2 * period <= count[owner]) & (period < high)
        owner, boundary, period, end = owner[fits], boundary[fits], period[fits], end[fits]
        after = spans.reach(boundary, boundary + period, end - boundary - period, 1)
        before = spans.reach(boundary, boundary + period, boundary - first[owner], -1)
        start, stop = boundary - before, boundary + period + after
        long = stop - start >= np.maximum(LEAST, 2 * period)
        piece = np.unique(np.stack((owner, period, start, stop))[:, long], axis=1)
        piece = piece[:, ~repeats_inside(spans, piece[2], piece[1], factor)]
        piece[2:] -= first[piece[0]]
        found.append(piece)
        octave *= 2
    return tuple(np.concatenate(found, axis=1))


def tiles_of(n: int, tile: int) -> Iterator[tuple[int, int, int, int]]:
    """(low, high, first, stop): periods and word range of each tile of a text with ``n`` words.

    Neighbours overlap by twice the longest of their periods, and by ``LEAST`` words.
    """
    low, high = 1, max(tile // 8, 2)
    while low <= n // 2:
        shared = max(2 * high, LEAST)
        length = max(tile, 2 * shared)
        for first in range(0, max(n - shared, 1), length - shared):
            yield low, high, first, min(first + length, n)
        low, high = high, 2 * high


def periodic_runs(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """(doc_id, text_key, runs) of every text with runs; ``runs`` holds (start, length, period) by start and period.

    ``text_key`` is ``xxhash64`` of the text, and word numbers start at 0.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").filter("text is not null")

    def solve_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin, part in chunks(batch["text"].tolist()):
                words = Words(part, lower=False)
                owner, period, start, stop = find_pieces(words.hash, words.count, 1, len(words.hash))
                rows = batch[["doc_id", "text_key"]].iloc[begin + owner]
                yield rows.assign(period=period, start=start, stop=stop)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, key, text in batch.itertuples(index=False):
                hashes = Words([text], lower=False).hash
                for low, high, first, stop in tiles_of(len(hashes), tile):
                    part = hashes[first:stop].tobytes()
                    yield pd.DataFrame([(doc_id, key, low, high, first, part)], columns=["doc_id", "text_key", "low", "high", "first", "words"])

    def solve_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                hashes = np.frombuffer(row.words, np.uint64)
                _, period, start, stop = find_pieces(hashes, np.array([len(hashes)]), row.low, row.high)
                yield pd.DataFrame({
                    "doc_id": pd.Series([row.doc_id] * len(period), dtype=batch["doc_id"].dtype), "text_key": row.text_key,
                    "period": period, "start": start + row.first, "stop": stop + row.first,
                })

    long = F.length("text") > tile
    dealt = texts.filter(long).mapInPandas(cut, TILES.format(id=id_type)).repartition("text_key", "low", "first")
    pieces = texts.filter(~long).mapInPandas(solve_texts, PIECES.format(id=id_type)).unionByName(
        dealt.mapInPandas(solve_tiles, PIECES.format(id=id_type))
    )
    return stitch(pieces)


def stitch(pieces: DataFrame) -> DataFrame:
    """Whole runs of every text from their overlapping pieces."""
    key = ["doc_id", "text_key", "period"]
    by_start = Window.partitionBy(*key).orderBy("start", "stop")
    so_far = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > so_far - F.col("period"), F.lit(True)).cast("int")
    whole = (
        pieces.withColumn("begins", begins)
        .withColumn("run", F.sum("begins").over(by_start))
        .groupBy(*key, "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    )
    run = F.struct("start", (F.col("stop") - F.col("start")).alias("length"), "period")
    by_text = whole.groupBy("doc_id", "text_key").agg(F.collect_list(run).alias("runs"))
    order = lambda r: F.struct(r["start"], r["period"], r["length"])
    back = lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period"))
    return by_text.withColumn("runs", F.transform(F.array_sort(F.transform("runs", order)), back))


def drop_repeats(text: str, starts: np.ndarray, stops: np.ndarray) -> str:
    """The words of ``text`` joined by spaces, without those in any of the word ranges [start, stop)."""
    words = text.encode("utf-8").split()  # at the six ASCII white-space characters
    if len(starts):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, stops, -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode("utf-8")


def collapse_runs(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """The columns of ``docs``, with ``runs`` and ``collapsed`` (in place of any columns of these names).

    ``collapsed`` is the text with every run cut to its first period, its words joined by one space.
    """
    found = periodic_runs(docs, tile).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("runs").alias("_runs"))
    match = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))

    @F.pandas_udf("string")
    def collapse(text: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
        return pd.Series([drop_repeats(*row) for row in zip(text, starts, stops, strict=True)], dtype=object)

    joined = docs.drop("runs", "collapsed").join(found, match, "left").drop("_id", "_key")
    runs = F.coalesce("_runs", F.array().cast("array<struct<start:bigint,length:bigint,period:bigint>>"))
    starts = F.transform("runs", lambda r: r["start"] + r["period"])
    stops = F.transform("runs", lambda r: r["start"] + r["length"])
    collapsed = collapse(F.coalesce("text", F.lit("")), starts, stops)
    return joined.withColumn("runs", runs).withColumn("collapsed", collapsed).drop("_runs")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    listed = F.concat(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""))
    return (
        collapse_runs(docs.select("doc_id", "text"))
        .withColumn("top", longest)
        .select(
            "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"),
            (-F.col("top.less")).alias("length"), F.col("top.period").alias("period"),
            F.expr("1000 * -top.less div top.period").alias("exponent_milli"),
            F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
            F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
        )
    )
