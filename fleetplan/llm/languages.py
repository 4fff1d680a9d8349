"""Language of texts by a small convolutional network over bytes.

A text's UTF-8 bytes (A-Z as a-z) are cut into windows of ``WINDOW`` bytes. In
a window, filters two, three and four bytes wide look for telling letter groups
at every place; the strongest response of each filter feeds a softmax over the
languages. The languages' probabilities of all windows of a text are averaged
by the bytes that they hold.

The network is trained in numpy on windows from all over labelled texts: about
``SAMPLE`` documents of every language, chosen by a hash of their text, outside
the held-out fold. Language, source and id are never read to score a text. NULL texts
and those without a letter are ``und`` with score 0, as all are if no
language was learned. Equal texts get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan.llm.columns import chunks
from fleetplan.llm.folds import fold
from fleetplan.session import ship_package

FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"
SAMPLE = 3000  # documents of each language to learn from
WINDOWS_OF_TEXT = 3  # windows that a learned document gives at most

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
DEPTH = 8  # numbers that stand for a byte
BLOCK = 128  # windows that are held at a time
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(windows of bytes, text index, bytes held) over whole texts; the last window of a text is padded with zeros."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    size = np.fromiter(map(len, encoded), np.int64, len(encoded))
    count = -(-size // WINDOW)
    joined = b"".join(e.ljust(n * WINDOW, b"\0") for e, n in zip(encoded, count.tolist(), strict=True))
    owner = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    held = np.minimum(size[owner] - place * WINDOW, WINDOW)
    return LOWER[np.frombuffer(joined, np.uint8)].reshape(-1, WINDOW), owner, held


class ByteNetwork:
    """Byte vectors, filters of several widths, the greatest response of each, and a softmax."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        widths = np.repeat(WIDTHS, FILTERS)
        # Filters share one matrix; a narrow one has zeros for the bytes beyond its width.
        self.mask = (np.arange(max(WIDTHS) * DEPTH)[:, None] < widths * DEPTH).astype(np.float32)
        shapes = {"bytes": (256, DEPTH), "filters": self.mask.shape, "shift": len(widths), "out": (len(widths), len(languages)), "bias": len(languages)}
        self.weights = {k: rng.normal(0, 0.2, s).astype(np.float32) for k, s in shapes.items()}
        self.weights["filters"] *= self.mask

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bytes' vectors at every place, filters' responses there)."""
        w = self.weights
        flat = w["bytes"][windows].reshape(len(windows), -1)
        places = np.ascontiguousarray(sliding_window_view(flat, len(self.mask), axis=1)[:, ::DEPTH])
        return places, (places.reshape(-1, len(self.mask)) @ w["filters"]).reshape(*places.shape[:2], -1)

    def softmax(self, strongest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(strongest + self.weights["shift"], 0)
        logits = hidden @ self.weights["out"] + self.weights["bias"]
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return hidden, odds / odds.sum(1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        places, found = self.responses(windows)
        best = found.argmax(1)
        hidden, chance = self.softmax(np.take_along_axis(found, best[:, None], 1)[:, 0])
        chance[np.arange(len(labels)), labels] -= 1
        chance /= len(labels)
        back = (chance @ w["out"].T) * (hidden > 0)
        seen = places[np.arange(len(windows))[:, None], best]  # window, filter, value
        to_bytes = (back[:, :, None] * w["filters"].T).reshape(-1, DEPTH)
        read = windows[np.arange(len(windows))[:, None, None], best[:, :, None] + np.arange(max(WIDTHS))].ravel()
        bytes_ = np.stack([np.bincount(read, to_bytes[:, k], 256) for k in range(DEPTH)], 1)
        return {
            "bytes": bytes_, "filters": np.einsum("nf,nfv->vf", back, seen) * self.mask, "shift": back.sum(0),
            "out": hidden.T @ chance, "bias": chance.sum(0),
        }

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 1200, batch: int = 64, rate: float = 0.01) -> None:
        """Adam on random batches, each language equally often, with a falling rate."""
        rng = np.random.default_rng(11)
        of_label = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            label = rng.integers(0, len(of_label), batch)
            chosen = np.array([of_label[k][rng.integers(len(of_label[k]))] for k in label])
            for k, g in self.gradients(windows[chosen], label).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] -= (rate * (1 - step / (steps + 1)) * move).astype(np.float32)

    def predict(self, texts: list[str]) -> np.ndarray:
        """Probabilities of the languages for every text."""
        windows, owner, held = text_windows(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for k in range(0, len(windows), BLOCK):
            part = slice(k, k + BLOCK)
            _, chance = self.softmax(self.responses(windows[part])[1].max(1))
            np.add.at(total, owner[part], chance * held[part, None])
        return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def learned_windows(labelled: DataFrame, sample: int = SAMPLE) -> pd.DataFrame:
    """(lang, window) from (lang, text): about ``sample`` texts of each language, some windows from all over each."""
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return pd.DataFrame({"lang": [], "window": []})
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(sample / n, 1.0))))
    chance = F.shiftrightunsigned(F.xxhash64("text", F.lit(3)), 11) / F.lit(float(1 << 53))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in chunks(batch["text"].tolist()):
                windows, owner, _ = text_windows(texts)
                count = np.bincount(owner, minlength=len(texts))
                begin = np.cumsum(count) - count
                places = begin[:, None] + (np.arange(WINDOWS_OF_TEXT) * np.maximum(count - 1, 0)[:, None]) // max(WINDOWS_OF_TEXT - 1, 1)
                for k in np.flatnonzero(count):
                    rows = [windows[p].tobytes() for p in np.unique(places[k])]
                    yield pd.DataFrame({"lang": batch["lang"].iloc[first + k], "window": rows})

    return labelled.filter(chance < share[F.col("lang")]).mapInPandas(cut, "lang string, window binary").toPandas()


def train(docs: DataFrame, sample: int = SAMPLE) -> ByteNetwork | None:
    """A network for the languages of (lang, text) rows; None if no row has both."""
    found = learned_windows(docs.select("lang", "text").filter("lang is not null and text rlike '\\\\p{L}'"), sample)
    if found.empty:
        return None
    found = found.sort_values(["lang", "window"])  # the same whatever the order of partitions
    languages, labels = np.unique(found["lang"].to_numpy(str), return_inverse=True)
    network = ByteNetwork(languages.tolist())
    network.fit(np.frombuffer(b"".join(found["window"]), np.uint8).reshape(-1, WINDOW), labels)
    return network


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, in place of any columns of these names."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("lang_pred string, lang_score double")
    def predict(column: pd.Series) -> pd.DataFrame:
        parts = [network.predict(texts) for _, texts in chunks(column.tolist())]
        chance = np.concatenate(parts) if parts else np.zeros((0, len(network.languages)))
        best = chance.argmax(1)
        return pd.DataFrame({"lang_pred": np.array(network.languages, object)[best], "lang_score": chance.max(1, initial=0)})

    none = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("lang_score"))
    readable = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    found = none if network is None else F.when(readable, predict(F.coalesce("text", F.lit("")))).otherwise(none)
    rest = docs.drop("lang_pred", "lang_score")
    return rest.select("*", found.alias("_found")).select(*rest.columns, "_found.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; one of four folds is never learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT
    network = train(docs.filter(~held_out))
    return identify(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
