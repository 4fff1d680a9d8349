"""Document fingerprints that stay close when a text is edited.

A text is walked with a pointer that shared random bits move: at every step the
character under the pointer decides by a random function of that step whether
the pointer moves on, and gives one output bit. After an edit, two walks fall
back into step soon, so edit distance becomes Hamming distance between the
outputs. The fingerprint samples ``BITS`` of the output bits. For each bit the
step with the smallest hash among all steps of its residue is taken, so texts
of like length sample the same steps.

Fingerprints are compared by their share of equal bits, scaled so that chance
agreement is 0 and equality 1. ``similar_documents`` finds near neighbours of
some query documents by banding: fingerprints that agree on all bits of a band
are compared in full.

Short texts are repeated up to ``LEAST_STEPS`` characters before the walk.
NULL and empty texts have the fingerprint of zeros. Equal texts have equal
fingerprints.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan.llm.columns import chunks, mix
from fleetplan.session import ship_package

BITS = 512
LEAST_STEPS = 1024
PERIOD = 1 << 13  # steps after which the random functions repeat
BANDS, BAND_BITS = 40, 24
_rng = np.random.default_rng(20240517)
# For each step and hashed character: bit 0 moves the pointer, bit 1 is output.
_MOVES = _rng.integers(0, 4, (PERIOD, 256), np.uint8)
_MOVES[:, 0] = 0  # the end of a text holds the pointer
_BANDS = np.stack([_rng.choice(BITS, BAND_BITS, replace=False) for _ in range(BANDS)])


def _sampled_steps(steps: int) -> np.ndarray:
    """Whether each step has the smallest hash so far among steps that feed its bit."""
    rank = mix(np.arange(steps, dtype=np.uint64) + np.uint64(99)).astype(np.float64)
    rows = np.append(rank, np.full(-steps % BITS, np.inf)).reshape(-1, BITS)
    return (rows == np.minimum.accumulate(rows)).ravel()[:steps]


def walk_texts(texts: list[str]) -> np.ndarray:
    """(texts, BITS / 8) packed fingerprints; all texts take each step together."""
    out = np.zeros((len(texts), BITS), np.uint8)
    order = np.argsort([-len(t) for t in texts], kind="stable")
    filled = [i for i in order if texts[i]]
    if not filled:
        return np.packbits(out, axis=1)
    long = [texts[i] * -(-LEAST_STEPS // len(texts[i])) for i in filled]
    points = np.frombuffer("\0".join([*long, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in long]) - 1
    chars = (mix(points.astype(np.uint64)) % np.uint64(255) + np.uint64(1)).astype(np.uint8)
    chars[ends] = 0
    at = np.concatenate(([0], ends[:-1] + 1))
    rows = np.array(filled)
    sampled = _sampled_steps(3 * max(len(t) for t in long))
    for step in range(len(sampled)):
        move = _MOVES[step % PERIOD].take(chars.take(at))
        if sampled[step]:
            out[rows, step % BITS] = move >> 1
        at += move & 1
        if step % 256 == 255:  # drop the walks that are over
            going = chars[at] != 0
            if not going.all():
                at, rows = at[going], rows[going]
                if not len(rows):
                    break
    return np.packbits(out, axis=1)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column, as hexadecimal digits."""

    @F.pandas_udf("string")
    def walk(column: pd.Series) -> pd.Series:
        found = []
        for _, texts in chunks(column.tolist(), 6_000_000):
            found += [row.tobytes().hex() for row in walk_texts(texts)]
        return pd.Series(found, dtype=object)

    return walk(text)


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are: 0 for chance agreement or less, 1 for equality."""
    number = lambda c, k: F.conv(F.substring(c, 16 * k + 1, 16), 16, -10).cast("long")
    apart = sum((F.bit_count(number(left, k).bitwiseXOR(number(right, k))) for k in range(BITS // 64)), F.lit(0))
    return F.greatest(F.lit(0.0), 1 - 2.0 * apart / BITS)


def bands(fingerprints: Column) -> Column:
    """``array<long>``: the bits of every band, told apart by the band's number."""

    @F.pandas_udf("array<long>")
    def cut(column: pd.Series) -> pd.Series:
        packed = np.frombuffer(bytes.fromhex("".join(column)), np.uint8).reshape(-1, BITS // 8)
        bits = np.unpackbits(packed, axis=1)
        keys = (bits[:, _BANDS].astype(np.int64) << np.arange(BAND_BITS)).sum(2) + (np.arange(BANDS) << BAND_BITS)
        return pd.Series(list(keys))

    return cut(fingerprints)


def similar_documents(queries: DataFrame, documents: DataFrame, least: float = 0.8) -> DataFrame:
    """(query_id, doc_id, likeness) of documents at least ``least`` alike, for a set of query documents.

    Both inputs hold (doc_id, fingerprint). Equal fingerprints are compared
    once: bands join different fingerprints, and ids are added afterwards.
    """
    parts = lambda rows, name: rows.select(F.col("fingerprint").alias(name)).distinct().select(name, F.explode(bands(F.col(name))).alias("band"))
    pairs = parts(queries, "f").join(parts(documents, "g"), "band").select("f", "g").distinct()
    near = pairs.withColumn("likeness", likeness(F.col("f"), F.col("g"))).filter(F.col("likeness") >= least)
    asked = queries.select(F.col("doc_id").alias("query_id"), F.col("fingerprint").alias("f"))
    return near.join(asked, "f").join(documents.select("doc_id", F.col("fingerprint").alias("g")), "g").select("query_id", "doc_id", "likeness")


def fingerprint_edits(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """Adds fingerprints of ``text`` and ``edited``, keeping the table's partitioning."""
    ship_package(spark)
    return texts.withColumn("fingerprint", fingerprint(F.col("text"))).withColumn(
        "edited_fingerprint", fingerprint(F.col("edited"))
    )
