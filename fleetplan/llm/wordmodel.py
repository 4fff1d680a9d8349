"""A hashed maximum-entropy language model over words.

A text is a run of lower-case words (A-Z only) and one end mark. The chance of
a word is that of its class after the words before it, times that of the word
within its class. The class comes from a softmax whose weights are looked up
by hashed features: the classes of the last words alone, in pairs, and with a
word skipped. Classes are groups of word beginnings that keep similar company,
found from the whole training part of the corpus.

Within its class a word has its smoothed share, raised or lowered by features of
whole words: the word with the one before it, and with the one before that. All
pairs of the training texts count, so this table grows with the corpus. Either
kind of pair gives a distribution over the class, smoothed towards the shares;
the weights of both are half their log-odds over the share. Such an average of
two log-probabilities is never above that of the same product brought to a sum
of one, so scores don't flatter the model.

Everything the corpus contributes is counted by Spark. A pass over the training
texts counts neighbouring beginnings, another one counts (context, class) events.
Those are few enough for every training round to be a short distributed job:
tasks take some gradient steps on their events, and the driver averages where
they arrive. Words and pairs grow with the corpus and never leave the executors.
They are counted where they are needed: texts are packed into blocks, every block
sends its distinct hashes, sorted and packed by range, and gets back how often the
training texts have each of them. So one small shuffle counts and looks up
all of them. Features are told apart by ``FEATURE_BITS`` bits of their hashes.

NULL and empty texts are a single end mark.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan.llm.columns import Words, chunks, mix
from fleetplan.llm.folds import fold
from fleetplan.session import shared_dir, ship_package

FOLDS, HELD_OUT = 7, 2
BEGINNINGS = 1024  # hashed first two letters; one more stands for the end mark
CLASSES = 32  # learned; one more for the end mark, and one that only contexts use: the start
BLOCK_CHARS = 12_000_000  # of text in a block
WORD_BITS, FEATURE_BITS = 63, 40  # of the hashes that are counted; a word's last six bits name its class
RANGE_CHARS = 8_000_000  # of text for each range of hashes: some two million hashes
WEIGHT_ROWS = 4096  # hashed features
SHARDS = 6  # parts of the event table that are climbed side by side
ROUNDS, LOCAL_STEPS = 5, 12
PRIORS = [4.0**k for k in range(1, 11)]  # strengths of the shares within a class to choose from
START, END = np.uint64(0x7374617274), np.uint64(0x656E64)
STATES = CLASSES + 2


@dataclass
class WordModel:
    """What was learned, all of bounded size, plus the training texts, whose words and pairs count in every score."""

    classes: np.ndarray  # class of each hashed beginning
    weights: np.ndarray  # feature rows x classes
    sizes: np.ndarray  # tokens of each class
    texts: DataFrame

    @property
    def tokens(self) -> int:
        return int(self.sizes.sum())


def tokens_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, beginning, text index) of all tokens, each text's end mark included."""
    words = Words(texts)
    at = words.start
    first = words.points[at].astype(np.uint64)
    second = words.points[np.minimum(at + 1, words.end - 1)].astype(np.uint64)
    beginning = (mix(first * np.uint64(1_000_003) + second) % np.uint64(BEGINNINGS)).astype(np.int64)
    ends = np.cumsum(words.count)
    place = np.arange(len(texts))
    return (
        np.insert(words.hash, ends, END),
        np.insert(beginning, ends, BEGINNINGS),
        np.insert(words.text, ends, place),
    )


def contexts(classes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The classes one, two and three tokens back as one number; the start of a text has its own."""
    code = np.zeros(len(classes), np.int64)
    for back in (1, 2, 3):
        before = np.full(len(classes), STATES - 1)
        same = owner[back:] == owner[:-back]
        before[back:] = np.where(same, classes[:-back], STATES - 1)
        code = code * STATES + before
    return code


def word_contexts(word: np.ndarray, classes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes of each token's class with the word before it (first row) and the one before that (second row)."""
    rows = []
    for back in (1, 2):
        before = np.full(len(word), START)
        before[back:] = np.where(owner[back:] == owner[:-back], word[:-back], START)
        # Spread out, as sums with small numbers meet the hashes of one-letter words.
        rows.append(mix(before + mix((classes * 2 + back).astype(np.uint64))))
    return np.stack(rows)


def features(context: np.ndarray) -> np.ndarray:
    """Weight rows of contexts: single, pair, triple and skip features, hashed."""
    one, two, three = context // STATES**2, context // STATES % STATES, context % STATES
    parts = [one, STATES + two, 2 * STATES + three, 10_000 + one * STATES + two, 20_000 + one * STATES + three, 50_000 + context]
    rows = [(mix(p.astype(np.uint64)) % np.uint64(WEIGHT_ROWS - 1)).astype(np.int64) + 1 for p in parts]
    return np.column_stack([np.zeros(len(context), np.int64), *rows])


def class_logs(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Natural-log class probabilities, one row per context."""
    logits = weights[features(context)].sum(1)
    logits -= logits.max(1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(1, keepdims=True))


def squeeze(values: np.ndarray) -> bytes:
    """Numbers, packed byte by byte: all lowest bytes first. Only runs and frequent bytes are worth a search."""
    packer = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return packer.compress(np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)) + packer.flush()


def unsqueeze(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def count_codes(texts: DataFrame, size: int, codes_of: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """(code, n): how often ``codes_of`` finds each number below ``size``; tasks send their counts packed by span."""
    span = -(-size // 64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for _, part in chunks(batch["text"].tolist()):
                total += np.bincount(codes_of(part), minlength=size)
        start = np.arange(0, size, span)
        yield pd.DataFrame({"start": start, "n": [squeeze(total[k : k + span]) for k in start]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(unsqueeze(data) for data in rows["n"])
        code = np.flatnonzero(total)
        return pd.DataFrame({"code": rows["start"].iloc[0] + code, "n": total[code].astype(np.int64)})

    return texts.select("text").mapInPandas(count, "start long, n binary").groupBy("start").applyInPandas(add, "code long, n long")


def count_beginnings(texts: DataFrame) -> DataFrame:
    """(code, n): how often two beginnings are neighbours, and, after those codes, how often each one occurs."""

    def codes(part: list[str]) -> np.ndarray:
        _, beginning, owner = tokens_of(part)
        near = owner[1:] == owner[:-1]
        return np.append(beginning[:-1][near] * (BEGINNINGS + 1) + beginning[1:][near], (BEGINNINGS + 1) ** 2 + beginning)

    return count_codes(texts, (BEGINNINGS + 1) * (BEGINNINGS + 2), codes)


def group_beginnings(pairs: np.ndarray) -> np.ndarray:
    """Put beginnings with similar neighbours into one class (spectral k-means)."""
    both = pairs + pairs.T
    total = both.sum()
    share = both.sum(1) / max(total, 1)
    expected = np.outer(share, share)
    lift = np.where(both > 0, np.log((both / max(total, 1) + 1e-9) / (expected + 1e-9)), 0).clip(-3)
    values, vectors = np.linalg.eigh(lift * expected**0.25)
    top = np.argsort(-np.abs(values))[:8]
    points = vectors[:, top] * np.sqrt(np.abs(values[top])) / np.sqrt(np.sqrt(share) + 1e-6)[:, None]
    centres = points[np.argsort(-share)[:CLASSES]]
    for _ in range(30):
        nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        for k in range(CLASSES):
            mine = nearest == k
            if share[mine].sum() > 0:
                centres[k] = np.average(points[mine], axis=0, weights=share[mine])
    return nearest


def count_events(texts: DataFrame, classes: np.ndarray) -> DataFrame:
    """(code, n): how often each class follows each context."""

    def codes(part: list[str]) -> np.ndarray:
        _, beginning, owner = tokens_of(part)
        mine = classes[beginning]
        return contexts(mine, owner) * STATES + mine

    return count_codes(texts, STATES**4, codes)


def _climb(weights: np.ndarray, context: np.ndarray, counts: np.ndarray, rate: float) -> np.ndarray:
    """``LOCAL_STEPS`` gradient steps on the likelihood of some events."""
    rows, total = features(context), counts.sum()
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    weights = weights.copy()
    for step in range(1, LOCAL_STEPS + 1):
        ahead = counts - counts.sum(1, keepdims=True) * np.exp(class_logs(weights, context))
        gradient = -1e-7 * weights
        for column in rows.T:
            np.add.at(gradient, column, ahead / total)
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient * gradient
        weights += rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def fit_weights(events: DataFrame) -> np.ndarray:
    """Distributed gradient ascent: tasks move the shared weights on their events, the moves are averaged."""
    context = F.floor(F.col("code") / STATES)
    shards = events.withColumn("context", context).repartition(SHARDS, "context").checkpoint()
    weights = np.zeros((WEIGHT_ROWS, CLASSES + 1))
    for turn in range(ROUNDS):

        def move(batches: Iterator[pd.DataFrame], weights: np.ndarray = weights, turn: int = turn) -> Iterator[pd.DataFrame]:
            rows = list(batches)  # a shard has STATES ** 4 / SHARDS events at most
            if not rows or not sum(map(len, rows)):
                return
            rows = pd.concat(rows)
            context, at = np.unique(rows["context"].to_numpy(), return_inverse=True)
            counts = np.zeros((len(context), CLASSES + 1))
            np.add.at(counts, (at, rows["code"].to_numpy() % STATES), rows["n"].to_numpy())
            moved = _climb(weights, context, counts, 0.3 / (1 + turn))
            yield pd.DataFrame({"weights": [moved.astype(np.float32).tobytes()], "seen": [float(counts.sum())]})

        moved = shards.mapInPandas(move, "weights binary, seen double").collect()
        if not moved:
            break
        total = np.zeros(weights.shape, np.float32)
        for row in moved:
            total += np.frombuffer(row["weights"], np.float32).reshape(weights.shape) * row["seen"]
        weights = total / sum(row["seen"] for row in moved)
    return weights


def train(texts: DataFrame) -> WordModel:
    """Fit the model on every row of ``texts``."""
    shared_dir(texts.sparkSession)
    found = count_beginnings(texts).toPandas()
    counts = np.zeros((BEGINNINGS + 2, BEGINNINGS + 1))
    counts.ravel()[found["code"].to_numpy(np.int64)] = found["n"]
    classes = np.append(group_beginnings(counts[:BEGINNINGS, :BEGINNINGS]), CLASSES)
    sizes = np.bincount(classes, counts[-1], CLASSES + 1)
    return WordModel(classes, fit_weights(count_events(texts, classes)), sizes, texts.select("text"))


def sorting(keys: np.ndarray, bits: int) -> np.ndarray:
    """The order that sorts keys of so many bits; key and place are sorted as one number where they fit, which is fast."""
    if len(keys) >> (64 - bits):
        return np.argsort(keys)
    both = keys << np.uint64(64 - bits)
    both |= np.arange(len(keys), dtype=np.uint64)
    both.sort()
    both &= np.uint64((1 << (64 - bits)) - 1)
    return both.view(np.int64)


def look_up(keys: np.ndarray, bits: int, packed: Iterable[bytes]) -> np.ndarray:
    """The count of each key, from those of the distinct keys in sorted order."""
    order = sorting(keys, bits)
    ordered = keys[order]
    place = np.cumsum(np.append(False, ordered[1:] != ordered[:-1])[: len(keys)], dtype=np.int32)
    del ordered
    out = np.empty(len(keys), np.int64)
    out[order] = np.concatenate([np.zeros(0, np.int64), *[unsqueeze(data).view(np.int64) for data in packed]])[place]
    return out


def gain(pair: np.ndarray, skip: np.ndarray, context: np.ndarray, further: np.ndarray, prior: float) -> np.ndarray:
    """Natural logarithm by which two pairs, counted over the word's share, and their contexts raise its chance."""
    part = 1 / prior
    return np.log((1 + pair * part) * (1 + skip * part) / ((1 + context * part) * (1 + further * part)))


def text_blocks(docs: DataFrame) -> DataFrame:
    """(block, doc_ids, trained, asked, lengths, data) from (doc_id, text, trained, asked), each text in one block."""

    def block(rows: list[tuple]) -> pd.DataFrame:
        doc_id, text, trained, asked = zip(*rows, strict=True)
        joined = "".join(text).encode("utf-8", "surrogatepass")
        data = len(joined).to_bytes(8, "little") + pa.Codec("zstd", 9).compress(joined, asbytes=True)
        return pd.DataFrame({
            "doc_ids": [list(doc_id)], "trained": [list(trained)], "asked": [list(asked)], "lengths": [[len(t) for t in text]], "data": [data],
        })

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for doc_id, text, trained, asked in batch.itertuples(index=False):
                text = text or ""
                if held and size + len(text) > BLOCK_CHARS:
                    yield block(held)
                    held, size = [], 0
                held.append((doc_id, text, trained, asked))
                size += len(text) + 1
        if held:
            yield block(held)

    # Ids travel as text: pandas would round large ones next to a NULL.
    rows = docs.select(F.col("doc_id").cast("string"), "text", "trained", "asked")
    schema = "doc_ids array<string>, trained array<boolean>, asked array<boolean>, lengths array<int>, data binary"
    return rows.mapInPandas(pack, schema).select(F.monotonically_increasing_id().alias("block"), "*").checkpoint()


def block_tokens(lengths: np.ndarray, data: bytes, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, class, text index) of all tokens of a block."""
    joined = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True).decode("utf-8", "surrogatepass")
    ends = np.cumsum(lengths)
    parts = []
    for low, part in chunks([joined[end - n : end] for n, end in zip(lengths, ends, strict=True)]):
        word, beginning, owner = tokens_of(part)
        parts.append((word, classes[beginning], owner + low))
    word, mine, owner = (np.concatenate(column) for column in zip(*parts, strict=True))
    return word, mine, owner


def block_keys(word: np.ndarray, mine: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """(kind, bits, keys) of a block's tokens.

    Kind 0 names each word and its class. Kinds 1 and 2 have a row for the pairs
    with one of the two words before, and one for their contexts; end marks have none.
    """
    yield 0, WORD_BITS, ((word >> np.uint64(7) << np.uint64(6)) | mine.astype(np.uint64))[None]
    inner = word != END
    for kind, before in enumerate(word_contexts(word, mine, owner), 1):
        before = before[inner]
        yield kind, FEATURE_BITS, np.stack([before ^ word[inner], before]) >> np.uint64(64 - FEATURE_BITS)


def distinct(keys: np.ndarray, trained: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, and how many of each are from training texts."""
    keys = (keys << np.uint64(1)) | trained.astype(np.uint64)
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] >> np.uint64(1) != keys[:-1] >> np.uint64(1))[: len(keys)])
    n = np.add.reduceat(keys & np.uint64(1), first) if len(first) else first
    return keys[first] >> np.uint64(1), n


def count_keys(blocks: DataFrame, classes: np.ndarray) -> DataFrame:
    """(kind, range, block, n, words): how often training texts have each distinct key of a block, in sorted order.

    ``words`` is set once for a range of words: how many distinct ones each class has.
    """
    chars = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n))).first()[0] or 0
    range_bits = (chars // RANGE_CHARS).bit_length()

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, trained, lengths, data in batch.itertuples(index=False):
                word, mine, owner = block_tokens(lengths, data, classes)
                trained = np.asarray(trained, bool)[owner]
                for kind, bits, rows in block_keys(word, mine, owner):
                    keys, n = distinct(rows.ravel(), np.tile(trained if kind == 0 else trained[word != END], len(rows)))
                    at = keys >> np.uint64(bits - range_bits)
                    edges = np.append(np.flatnonzero(np.append(True, at[1:] != at[:-1])[: len(at)]), len(at))
                    spans = list(zip(edges[:-1], edges[1:], strict=True))
                    yield pd.DataFrame({
                        "kind": kind, "range": at[edges[:-1]].astype(np.int64), "block": block,
                        "keys": [squeeze(np.diff(keys[a:b], prepend=at[a] << np.uint64(bits - range_bits))) for a, b in spans],
                        "n": [squeeze(n[a:b]) for a, b in spans],
                    })

    def add(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        kind, place = (int(value) for value in group)
        keys = [np.cumsum(unsqueeze(data), dtype=np.uint64) for data in rows["keys"]]  # from the start of the range
        ends = np.cumsum([len(k) for k in keys])
        keys, n = np.concatenate(keys), np.concatenate([unsqueeze(data) for data in rows["n"]])
        order = sorting(keys, (FEATURE_BITS if kind else WORD_BITS) - range_bits)
        keys = keys[order]
        new = np.append(True, keys[1:] != keys[:-1])
        total = np.add.reduceat(n[order], np.flatnonzero(new))
        n[order] = total[np.cumsum(new) - 1]
        words = [None] * len(rows)
        if kind == 0:
            known = keys[new][total > 0] & np.uint64(63)
            words[0] = np.bincount(known.astype(np.int64), minlength=CLASSES + 1)
        return pd.DataFrame({
            "kind": kind, "range": place, "block": rows["block"], "n": [squeeze(part) for part in np.split(n, ends[:-1])], "words": words,
        })

    sent = blocks.select("block", "trained", "lengths", "data").mapInPandas(send, "kind int, range long, block long, keys binary, n binary")
    return sent.groupBy("kind", "range").applyInPandas(add, "kind int, range long, block long, n binary, words array<long>").checkpoint()


def _sums(table: DataFrame, column: str, size: int) -> np.ndarray:
    """The sum of an array column, place by place."""
    found = table.select(F.posexplode(column).alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(size)
    out[found["at"].to_numpy(np.int64)] = found["value"]
    return out


def score_texts(docs: DataFrame, model: WordModel, trained: Column | None = None) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, n_known, base_score and score, in log10.

    ``trained`` marks the model's training texts if all of them are rows of
    ``docs``; they are packed once then, not twice.

    A word seen n times among the N of its context has the chance
    (n + prior * share) / (N + prior). Its logarithm is that of the share, plus
    a weight of the pair, plus one of the context. The prior is the one under
    which the training texts are likeliest when each token is left out of its
    own counts.
    """
    asked = docs.select("doc_id", "text", (F.lit(False) if trained is None else trained).alias("trained"), F.lit(True).alias("asked"))
    if trained is None:
        asked = asked.union(model.texts.select(F.lit(None).alias("doc_id"), "text", F.lit(True), F.lit(False)))
    blocks = text_blocks(asked)
    classes, weights = model.classes, model.weights
    counts = count_keys(blocks, classes)
    vocabulary = _sums(counts, "words", CLASSES + 1)
    totals = 1 + model.sizes + vocabulary

    def score(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        doc_ids, trained, asked, lengths, data = block[["doc_ids", "trained", "asked", "lengths", "data"]].iloc[0]
        word, mine, owner = block_tokens(lengths, data, classes)
        found = found.sort_values("range")
        context, at = np.unique(contexts(mine, owner), return_inverse=True)
        chance = np.concatenate([
            class_logs(weights, context[k : k + 20_000]) for k in range(0, len(context), 20_000)
        ])[at, mine] / np.log(10) - np.log10(totals)[mine]
        inner = word != END
        whose = owner[inner]
        learned = np.asarray(trained, bool)[whose]
        features = []  # counts of a pair and of its context, for either word before
        for kind, bits, rows in block_keys(word, mine, owner):
            seen = look_up(rows.ravel(), bits, found.loc[found["kind"] == kind, "n"])
            if kind == 0:
                words, share = seen, ((seen + 1) / totals[mine])[inner]
            else:
                features.append(seen.reshape(rows.shape))
        by_prior, fit = np.zeros((len(lengths), len(PRIORS))), np.zeros(len(PRIORS))
        (pair, context), (skip, further) = features
        counts = [(pair, share), (skip, share), (context, 1.0), (further, 1.0)]
        left_out = [(np.maximum(n - 1, 0) / unit)[learned] for n, unit in counts]
        lifts = [n / unit for n, unit in counts]
        del features, counts, pair, skip, context, further, seen  # as large as the lifts
        for k, prior in enumerate(PRIORS):
            by_prior[:, k] = np.bincount(whose, gain(*lifts, prior), len(lengths))
            fit[k] = gain(*left_out, prior).sum()
        add = lambda values: np.bincount(owner, values, len(lengths))
        return pd.DataFrame({
            "doc_id": doc_ids, "asked": asked, "n_tokens": add(None), "n_known": add(words > 0).astype(np.int64),
            "logs": add(np.log10(words + 1)), "classes": add(chance),
            "by_prior": list(by_prior * 0.5 / np.log(10)), "fit": [fit] + [None] * (len(lengths) - 1),
        })

    schema = "doc_id string, asked boolean, n_tokens long, n_known long, logs double, classes double, by_prior array<double>, fit array<double>"
    scored = blocks.groupBy("block").cogroup(counts.drop("words").groupBy("block")).applyInPandas(score, schema).checkpoint()
    fit = _sums(scored, "fit", len(PRIORS))
    best = max(range(len(PRIORS)), key=lambda k: (fit[k], k))
    base = float(np.log10(model.sizes.sum() + vocabulary.sum() + 1))
    return scored.filter("asked").select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_tokens", "n_known",
        (F.col("logs") - F.col("n_tokens") * base).alias("base_score"),
        (F.col("logs") + F.col("classes") + F.col("by_prior")[best]).alias("score"),
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; one of seven folds is never trained on."""
    ship_package(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT
    model = train(docs.filter(~held_out))
    return score_texts(docs, model, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
