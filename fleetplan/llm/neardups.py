"""Near-duplicate documents by an exact Jaccard join over word shingles.

A document's set holds its distinct runs of ``SHINGLE`` words (A-Z lower-cased;
shorter texts are one shingle, texts without words have none). Two documents
link when their sets' Jaccard similarity is at least ``LEAST`` percent. The
result gives each document the smallest id it can reach over links.

1. Sets are hashed once and written to the shared folder. Equal sets are one
   node from here on, however many documents have them.
2. Linked sets must share one of their first fifth of shingles, in any order
   common to all. The order puts shingles that are frequent in the corpus last,
   so that passages which many documents quote bring few of them together.
3. Nodes that share such a shingle are first compared with the smallest of
   them. That joins large groups of near copies with one link each.
4. Where a shingle still brings different components together, a signature tree
   searches its nodes: tree nodes hold OR-combined bitmaps of shingles and size
   ranges, and pairs of tree nodes whose largest possible overlap is too small
   are dropped with all that lies below them. Groups of more than ``BLOCK``
   nodes are split into pairs of blocks.
5. All remaining pairs are checked on their whole sets.

NULL texts count as empty, and link with nothing. Rows that repeat an id with
different texts each keep their own row; a NULL id is never a component's name
unless no other exists.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetplan.llm.columns import Words, chunks, mix
from fleetplan.session import shared_dir, ship_package

SHINGLE = 5
LEAST = 80  # percent
FREQUENT = 1 << 17  # frequent shingles that go last, the most frequent ones first
PIECE_BYTES = 48 << 20  # of packed sets that are looked through together for repeated shingles
TEXT_CHARS = 500_000  # of text that are cut into shingles together
BLOCK = 4096
BITMAP = 2048
FAN = 8  # children of a tree node
PAIRS = 1 << 15  # pairs of tree nodes looked at together
FILTER_BITS = 23  # 2 ** 23 bits say which sets a comparison needs


def least_overlap(sizes: np.ndarray) -> np.ndarray:
    """The overlap that two sets with sizes of this sum need to link."""
    return -(-LEAST * sizes // (100 + LEAST))


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted 48-bit hashes of every text's distinct shingles."""
    words = Words(texts)
    if not len(words.hash):
        return [np.zeros(0, np.uint64)] * len(texts)
    first = np.cumsum(words.count) - words.count
    left = words.count[words.text] - (np.arange(len(words.text)) - first[words.text])
    take = np.flatnonzero((left >= SHINGLE) | (left == words.count[words.text]))
    padded = np.append(words.hash, np.zeros(SHINGLE, np.uint64))
    code = np.zeros(len(take), np.uint64)
    for k in range(SHINGLE):
        code = mix(code + np.where(left[take] > k, padded[take + k], np.uint64(k)))
    code >>= np.uint64(16)
    owner = words.text[take]
    order = np.lexsort((code, owner))
    code, owner = code[order], owner[order]
    new = np.concatenate(([True], (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])))
    code, owner = code[new], owner[new]
    return np.split(code, np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1])


def pack(codes: np.ndarray) -> bytes:
    """Six bytes for each hash."""
    return np.ascontiguousarray(codes.view(np.uint16).reshape(-1, 4)[:, :3]).tobytes()


def unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 4), np.uint16)
    wide[:, :3] = np.frombuffer(data, np.uint16).reshape(-1, 3)
    return wide.view(np.uint64).ravel()


def write_sets(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, text_key, node, n, codes) of every document, written to ``path``; node names the set."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in chunks(batch["text"].tolist(), TEXT_CHARS):
                sets = shingle_sets(texts)
                nodes = [int(mix(mix(s) + np.uint64(len(s))).sum(dtype=np.uint64).view(np.int64)) for s in sets]
                mine = batch.iloc[first : first + len(texts)].reset_index(drop=True)
                yield pd.DataFrame({
                    "doc_id": mine["doc_id"], "text_key": mine["text_key"],
                    "node": nodes, "n": [len(s) for s in sets], "codes": [pack(s) for s in sets],
                })

    # Ids travel as text: pandas would round large ones next to a NULL.
    schema = "doc_id string, text_key long, node long, n long, codes binary"
    keyed = docs.select(F.col("doc_id").cast("string"), "text", F.xxhash64("text").alias("text_key"))
    keyed.mapInPandas(encode, schema).write.parquet(path, compression="none")
    return docs.sparkSession.read.schema(schema).parquet(path).withColumn("doc_id", F.col("doc_id").cast("long"))


def repeated_shingles(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in two or more of these sets, sorted, and in how many; holds one sorted copy of all, no more."""
    codes = np.empty(sum(map(len, packed)) // 6, np.uint64)
    at = 0
    for data in packed:
        codes[at : at + len(data) // 6] = unpack(data)
        at += len(data) // 6
    codes.sort()
    same = codes[1:] == codes[:-1]
    first = np.flatnonzero(same & ~np.append(False, same[:-1]))
    last = np.flatnonzero(same & ~np.append(same[1:], False))
    return codes[first], last - first + 2


def frequent_shingles(sets: DataFrame) -> np.ndarray:
    """Shingles that occur often all over the corpus, rarest first; at most ``FREQUENT``.

    Only those that repeat within a piece of some thousand texts are counted.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch.drop_duplicates("node")["codes"]
            piece = found.str.len().cumsum() // PIECE_BYTES
            for _, part in found.groupby(piece):
                code, n = repeated_shingles(part.tolist())
                yield pd.DataFrame({"code": code.view(np.int64), "n": n})

    counts = sets.select("node", "codes").mapInPandas(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "code").limit(FREQUENT).toPandas()
    return top["code"].to_numpy(np.int64).view(np.uint64)[::-1]


def prefix_rows(sets: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(code, node, n): the shingles of which linked sets must share one."""
    by_code = np.argsort(frequent)
    known = frequent[by_code]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: set[int] = set()  # copies within a task are one row before the shuffle
        for batch in batches:
            codes, nodes, sizes = [], [], []
            for node, data in zip(batch["node"], batch["codes"], strict=True):
                if node in done or not data:
                    continue
                done.add(node)
                code = unpack(data)
                n = len(code)
                keep = n - -(-LEAST * n // 100) + 1
                if len(known):
                    at = np.minimum(np.searchsorted(known, code), len(known) - 1)
                    late = np.where(known[at] == code, by_code[at] + 1, 0)
                    if late.any():
                        code = code[np.argsort(late, kind="stable")]
                codes.append(code[:keep])
                nodes.append(node)
                sizes.append(n)
            if len(done) > 1_000_000:
                done.clear()
            if codes:
                times = [len(c) for c in codes]
                yield pd.DataFrame({
                    "code": np.concatenate(codes).view(np.int64), "node": np.repeat(nodes, times), "n": np.repeat(sizes, times),
                })

    return sets.select("node", "codes").mapInPandas(rows, "code long, node long, n int")


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node with a link (a, b): the smallest node it can reach."""
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
    while True:
        named = labels.select(F.col("node").alias("b"), "component")
        near = both.join(named, "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        step = labels.join(near, "node").select("node", F.col("component").alias("was"), F.least("component", "near").alias("now"))
        jump = labels.select(F.col("node").alias("now"), F.col("component").alias("further"))
        step = step.join(jump, "now").select("node", "was", F.least("now", "further").alias("component")).checkpoint()
        labels = step.select("node", "component")
        if step.filter("was != component").isEmpty():
            return labels


def _bitmap(data: bytes, size: int) -> np.ndarray:
    """``size`` bits with the bit of every shingle of a packed set switched on."""
    out = np.zeros(size, np.uint8)
    out[(unpack(data) % np.uint64(size)).astype(np.int64)] = 1
    return np.packbits(out)


def sketch(data: bytes) -> bytes:
    """A bitmap of a packed set with four to eight bits for each shingle."""
    return _bitmap(data, 1 << max(9, (4 * len(data) // 6).bit_length())).tobytes()


def may_link(x: bytes, y: bytes, n: int, m: int) -> bool:
    """Whether sets of ``n`` and ``m`` shingles with these sketches can overlap enough.

    A bit that only one sketch has stands for a shingle that the other set lacks.
    """
    a, b = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
    size = min(len(a), len(b))
    a, b = (np.bitwise_or.reduce(v.reshape(-1, size), axis=0) for v in (a, b))
    most = min(n - int(np.bitwise_count(a & ~b).sum()), m - int(np.bitwise_count(b & ~a).sum()))
    return most >= -(-LEAST * (n + m) // (100 + LEAST))


def sets_of(nodes: DataFrame, sets: DataFrame, encode: Callable[[bytes], bytes]) -> DataFrame:
    """(node, n, data), once each, of the nodes in a one-column table; data is their encoded set.

    A fixed-size bit field of the wanted nodes goes to every task, so sets that
    nobody asks for are dropped where they are read and never shuffled.
    """
    place = F.pmod(F.xxhash64("node"), F.lit(1 << FILTER_BITS))
    words = nodes.select(place.alias("at")).groupBy(F.floor(F.col("at") / 32).alias("word"))
    found = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 32 as int))")).alias("bits")).toPandas()
    wanted = np.zeros(1 << (FILTER_BITS - 5), np.int64)
    wanted[found["word"].to_numpy(np.int64)] = found["bits"]

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: set[int] = set()
        for batch in batches:
            at = batch["at"].to_numpy()
            some = batch[(wanted[at // 32] >> (at % 32)) & 1 == 1].drop_duplicates("node")
            some = some[~some["node"].isin(done)]
            if len(done) < 1_000_000:
                done.update(some["node"])
            yield pd.DataFrame({"node": some["node"], "n": some["n"], "data": [encode(c) for c in some["codes"]]})

    picked = sets.select("node", "n", "codes", place.alias("at")).mapInPandas(pick, "node long, n long, data binary")
    return picked.groupBy("node").agg(F.first("n").alias("n"), F.first("data").alias("data"))


def _compared(pairs: DataFrame, sets: DataFrame, encode: Callable, passes: Callable) -> DataFrame:
    """The pairs (a, b) whose encoded sets pass ``passes(x, y, n, m)``."""
    picked = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), sets, encode).checkpoint()
    left = picked.select(F.col("node").alias("a"), F.col("data").alias("x"), F.col("n").alias("n"))
    right = picked.select(F.col("node").alias("b"), F.col("data").alias("y"), F.col("n").alias("m"))

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(batch["x"], batch["y"], batch["n"], batch["m"], strict=True)
            yield batch.loc[[passes(*row) for row in rows], ["a", "b"]]

    return pairs.join(left, "a").join(right, "b").mapInPandas(check, "a long, b long").checkpoint()


def _links(x: bytes, y: bytes, n: int, m: int) -> bool:
    common = len(np.intersect1d(unpack(x), unpack(y), assume_unique=True))
    return 100 * common >= LEAST * (n + m - common)


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose whole sets link; small sketches rule out most others first."""
    near = _compared(pairs.select("a", "b").checkpoint(), sets, sketch, may_link)
    return _compared(near, sets, bytes, _links)


def _levels(run: np.ndarray, n: np.ndarray, bits: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Trees over each run of rows, bottom up; rows of a run lie together, by size."""
    extra = n - np.bitwise_count(bits).sum(1)
    level = {"run": run, "low": n, "high": n, "extra": extra, "bits": bits, "first": np.arange(len(run)), "size": np.ones(len(run), int)}
    levels = [level]
    while len(np.unique(level["run"])) < len(level["run"]):
        run = level["run"]
        start = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1])))
        place = np.arange(len(run)) - np.repeat(start, np.diff(np.append(start, len(run))))
        first = np.flatnonzero(place % FAN == 0)
        level = {
            "run": run[first], "low": np.minimum.reduceat(level["low"], first), "high": np.maximum.reduceat(level["high"], first),
            "extra": np.maximum.reduceat(level["extra"], first), "bits": np.bitwise_or.reduceat(level["bits"], first, axis=0),
            "first": first, "size": np.diff(np.append(first, len(run))),
        }
        levels.append(level)
    return levels


def tree_join(run: np.ndarray, n: np.ndarray, bits: np.ndarray, apart: np.ndarray) -> Iterator[np.ndarray]:
    """Index pairs of rows of one run that may link and differ in ``apart``; trees are searched against themselves."""
    levels = _levels(run, n, bits)
    top = np.arange(len(levels[-1]["run"]))
    stack = [(len(levels) - 1, top[k : k + PAIRS], top[k : k + PAIRS]) for k in range(0, len(top), PAIRS)]
    while stack:
        depth, a, b = stack.pop()
        t = levels[depth]
        most = np.minimum(t["high"][a], t["high"][b])
        common = np.bitwise_count(t["bits"][a] & t["bits"][b]).sum(1) + np.minimum(t["extra"][a], t["extra"][b])
        may = np.minimum(most, common) >= least_overlap(t["low"][a] + t["low"][b])
        may &= 100 * np.minimum(t["high"][a], t["high"][b]) >= LEAST * np.maximum(t["low"][a], t["low"][b])
        a, b = a[may], b[may]
        if depth == 0:
            yield np.column_stack([a, b])[(a != b) & (apart[a] != apart[b])]
            continue
        wide = t["size"][b]
        times = t["size"][a] * wide
        which = np.repeat(np.arange(len(a)), times)
        k = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)
        left, right = t["first"][a][which] + k // wide[which], t["first"][b][which] + k % wide[which]
        once = left <= right
        left, right = left[once], right[once]
        stack += [(depth - 1, left[k : k + PAIRS], right[k : k + PAIRS]) for k in range(0, len(left), PAIRS)]


def open_pairs(shared: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes in different components that share a shingle and may link."""
    by_code = Window.partitionBy("code")
    rows = shared.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    rows = rows.withColumn("low", F.min("component").over(by_code)).withColumn("high", F.max("component").over(by_code))
    rows = rows.filter("low != high").withColumn("blocks", F.ceil(F.count("*").over(by_code) / BLOCK).cast("int"))
    # Long texts share thousands of shingles; those with the same nodes are one group.
    rows = rows.withColumn("group", F.bit_xor(F.xxhash64("node")).over(by_code))
    # A row of block i goes to every pair of blocks that i is part of.
    rows = rows.withColumn("mine", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    run = F.xxhash64("group", "blocks", F.least("mine", "other"), F.greatest("mine", "other"))
    rows = rows.select(run.alias("run"), "node", "n", "component").distinct().checkpoint()

    signed = sets_of(rows.select("node"), sets, lambda codes: _bitmap(codes, BITMAP).tobytes())

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = held["run"] == held["run"].iloc[-1]
            if not last.all():  # the last run may go on in the next batch
                yield _search(held[~last])
                held = held[last].reset_index(drop=True)
        if held is not None:
            yield _search(held)

    ready = rows.join(signed.select("node", F.col("data").alias("bits")), "node").repartition("run").sortWithinPartitions("run", "n", "node")
    return ready.mapInPandas(search, "a long, b long").distinct()


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """Node pairs that the signature trees of some complete runs leave over."""
    if rows.empty:
        return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
    bits = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(-1, BITMAP // 64)
    component, node = rows["component"].to_numpy(), rows["node"].to_numpy()
    found = np.concatenate(list(tree_join(rows["run"].to_numpy(), rows["n"].to_numpy(np.int64), bits, component)))
    pairs = np.unique(np.sort(node[found], axis=1), axis=0)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of (doc_id, text)."""
    spark = docs.sparkSession
    ship_package(spark)
    sets = write_sets(docs, f"{shared_dir(spark)}/shingles-{uuid.uuid4().hex}")
    by_code = Window.partitionBy("code")
    # Copies in several tasks bring the same row more than once; the shuffle for this serves the windows, too.
    prefix = prefix_rows(sets, frequent_shingles(sets)).repartition("code").distinct()
    leader = F.min(F.struct("node", "n")).over(by_code)
    shared = prefix.withColumn("leader", leader).withColumn("last", F.max("node").over(by_code))
    shared = shared.filter("leader.node != last").drop("last").checkpoint()

    alike = 100 * F.least("n", "leader.n") >= LEAST * F.greatest("n", "leader.n")
    stars = shared.filter((F.col("leader.node") != F.col("node")) & alike)
    links = linked(stars.select(F.col("leader.node").alias("a"), F.col("node").alias("b")).distinct(), sets)
    rest = linked(open_pairs(shared.select("code", "node", "n"), components(links), sets), sets)
    labels = components(links.union(rest))

    rows = sets.select("doc_id", "text_key", "node", "n").join(labels, "node", "left")
    rows = rows.withColumn("component", F.coalesce("component", "node")).checkpoint()
    # One row a component, written out: a component with many documents can be split in the join.
    first = F.min(F.struct(F.isnull("doc_id"), F.col("doc_id").alias("id"), F.col("text_key").alias("key"))).alias("first")
    named = rows.join(rows.filter("n > 0").groupBy("component").agg(first).checkpoint(), "component", "left")
    alone = F.col("n") == 0
    is_first = F.col("first.id").eqNullSafe(F.col("doc_id")) & (F.col("first.key") == F.col("text_key"))
    return named.select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.id")).alias("component_id"),
        "text_key",
        (alone | is_first).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component: that with the smallest id. Texts without words all stay."""
    found = near_duplicates(docs).filter("is_first").groupBy(F.col("doc_id").alias("first_id"), F.col("text_key").alias("first_key"))
    first = found.agg(F.count("*").alias("rows"), F.max("n_shingles").alias("words"))
    key = F.col("first_id").eqNullSafe(F.col("doc.doc_id")) & (F.col("first_key") == F.xxhash64("doc.text"))
    kept = docs.select(F.struct("*").alias("doc")).join(first.checkpoint(), key)
    repeated = (F.col("rows") > 1) & (F.col("words") > 0)
    single = kept.filter(~repeated).select("doc.*")
    # The same row more than once: only these few are compared again.
    return single.union(kept.filter(repeated).dropDuplicates(["first_id", "first_key"]).select("doc.*"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_shingles", "component_id")
