"""Quality rules: plain limits, then robust multivariate outliers.

Every text is measured in SQL: its words, symbols, repeated lines and words in
repeated passages. Texts that are very short or mostly repetition fail outright.
For the rest, shares of symbols, capitals, repetition and the mean word length
form a vector. For every language and source the centre and spread of these
vectors are estimated by minimum covariance determinant: from two starts, the
closest three quarters of the documents are taken again and again to set the
next estimate, and the start that ends with the smaller determinant wins.
Documents far away from their group's centre, by Mahalanobis distance, go.

Every group has its own estimate, whatever its size. It is blended with one over
all documents of the language, which weighs the same for a group of ``EVEN_SIZE``
documents and soon less for larger ones, and that one in turn with a wide fixed spread. So small groups are
judged mostly like their language, large ones by themselves, and a document more
never switches the rule. NULL texts have no words and fail.
NULL languages and sources form groups of their own. Repeated rows are judged
alike, each on its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan.session import shared_dir

SPACES = "[\\x20\\x09-\\x0D]+"
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of words inside repeated windows
WINDOW = 8
SYMBOLS = "#*$%&|<>"

EVEN_SIZE = 30.0  # documents at which a group's own estimate and its language's weigh the same
FIXED_WEIGHT = 20.0  # documents that the fixed spread counts for in a language's estimate
MOST_SENT = 100_000  # groups whose estimates are sent to every task; with more, rows are shuffled to theirs
SUBSET = 0.75
STEPS = 3
MEDIAN = 3.357  # of a chi-square distribution with four degrees of freedom
CUTOFF = 60.0  # its 1 - 3e-12 quantile: clean texts vary more than normal vectors do
# Smallest spread that counts, per measure: a group without any symbols must
# not reject the first document that has one.
FLOORS = {"x0": 0.35, "x1": 0.35, "x2": 0.35, "x3": 0.12}
# The spread that is blended in where a language has few documents.
WIDE = {"x0": 1.0, "x1": 1.0, "x2": 1.0, "x3": 0.4}
AXES = list(FLOORS)
PAIRS = [(i, j) for i in range(len(AXES)) for j in range(i + 1)]


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of ``WINDOW`` words that occur twice or more."""

    def covered(sorted_windows: Column) -> Column:
        twin = lambda e, i: (F.get(sorted_windows, i - 1)["h"] == e["h"]) | (F.get(sorted_windows, i + 1)["h"] == e["h"])
        twins = F.filter(sorted_windows, lambda e, i: F.coalesce(twin(e, i), F.lit(False)))
        return bind(
            F.array_sort(F.transform(twins, lambda e: e["p"])),
            lambda p: F.aggregate(
                F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
                F.lit(0).cast("long"),
                lambda total, x: total + x,
            ),
        )

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    def count(found: Column) -> Column:
        placed = F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("p")))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(
            bind(F.array_sort(placed), covered)
        )

    some = F.size(words) >= WINDOW
    return F.when(some, bind(F.transform(words, lambda w: F.xxhash64(w)), lambda h: bind(windows(h), count))).otherwise(
        F.lit(0).cast("long")
    )


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` without text, with its word, symbol, capital and repetition counts."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    length_without = lambda chars: F.length(text) - F.length(F.translate(text, chars, ""))
    counts = bind(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("again")))
    return (
        docs.withColumn("words", counts)
        .withColumn("n_words", F.col("words.n"))
        .withColumn("word_chars", F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"))
        .withColumn("n_symbols", length_without(SYMBOLS).cast("long"))
        .withColumn("n_capitals", length_without("ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜ").cast("long"))
        .withColumn("n_dup_lines", bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("n_repeat_words", F.col("words.again"))
        .drop("words", "text")
    )


def with_vectors(measured: DataFrame) -> DataFrame:
    """Adds base_failed and the transformed measures x0 to x3."""
    share = lambda n, of: F.col(n) / F.greatest(F.col(of), F.lit(1))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("x0", F.log1p(50 * share("n_symbols", "word_chars")))
        .withColumn("x1", F.log1p(50 * share("n_capitals", "word_chars")))
        .withColumn("x2", F.log1p(10 * share("n_repeat_words", "n_words")))
        .withColumn("x3", F.log(F.greatest(share("word_chars", "n_words"), F.lit(0.5))))
    )


def with_groups(rows: DataFrame) -> DataFrame:
    """Adds ``grp``, the name of a row's language and source, and ``wide``, that of its language."""
    name = lambda *parts: F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
    return rows.withColumn("grp", name("lang", "source")).withColumn("wide", name("lang"))


def factored(groups: DataFrame) -> DataFrame:
    """Adds the Cholesky factor l of the covariance s, and ``spread``, half its log-determinant."""
    for i, j in PAIRS:
        rest = F.col(f"s{i}{j}")
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        groups = groups.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    return groups.withColumn("spread", sum((F.log(f"l{i}{i}") for i in range(len(AXES))), F.lit(0.0)))


def estimate(rows: DataFrame) -> DataFrame:
    """Per group: centre m, and the floored covariance s with its factor."""
    sums = [F.avg(x).alias(f"m_{x}") for x in AXES]
    floor = lambda i, j: F.lit(FLOORS[AXES[i]] ** 2 if i == j else 0.0)
    sums += [(F.covar_pop(AXES[i], AXES[j]) + floor(i, j)).alias(f"s{i}{j}") for i, j in PAIRS]
    return factored(rows.groupBy(F.col("grp").alias("of")).agg(*sums))


def with_distance(rows: DataFrame, model: DataFrame, sent: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Adds ``d2``, the squared Mahalanobis distance to the group's centre."""
    near = rows.join(sent(model), F.col("grp") == F.col("of"), "left")
    total = F.lit(0.0)
    for i, x in enumerate(AXES):
        part = F.col(x) - F.col(f"m_{x}")
        for k in range(i):
            part = part - F.col(f"l{i}{k}") * F.col(f"z{k}")
        near = near.withColumn(f"z{i}", part / F.col(f"l{i}{i}"))
        total = total + F.col(f"z{i}") * F.col(f"z{i}")
    return near.withColumn("d2", total).select(*rows.columns, "d2")


def robust_model(rows: DataFrame, sent: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Minimum-covariance-determinant estimate of every group: size n, centre m and covariance s."""

    def limit(near: DataFrame, share: float) -> DataFrame:
        most = F.percentile_approx("d2", share, 2000).alias("most")
        return near.groupBy(F.col("grp").alias("of")).agg(most, F.count("*").alias("n"))

    middle = rows.groupBy(F.col("grp").alias("of")).agg(*(F.percentile_approx(x, 0.5, 2000).alias(f"c_{x}") for x in AXES))
    around = rows.join(sent(middle), F.col("grp") == F.col("of"))
    from_middle = sum(((F.col(x) - F.col(f"c_{x}")) / FLOORS[x]) ** 2 for x in AXES)
    ends = []
    for start in (around.withColumn("d2", from_middle).select(*rows.columns, "d2"), with_distance(rows, estimate(rows), sent)):
        near = start
        for _ in range(STEPS):
            kept = near.join(sent(limit(near, SUBSET)), F.col("grp") == F.col("of")).filter("d2 <= most")
            model = estimate(kept).checkpoint()
            near = with_distance(rows, model, sent)
        ends.append(model)
    both = ends[0].unionByName(ends[1])
    best = both.groupBy("of").agg(F.min_by(F.struct(*both.columns), "spread").alias("best")).select("best.*").checkpoint()
    # The subset spreads less than all rows; its median distance says how much.
    scale = F.greatest(F.col("most") / MEDIAN, F.lit(0.3))
    scaled = [(F.col(f"s{i}{j}") * scale).alias(f"s{i}{j}") for i, j in PAIRS]
    return best.join(limit(with_distance(rows, best, sent), 0.5), "of").select("of", "n", *(f"m_{x}" for x in AXES), *scaled)


def blended_model(sound: DataFrame, sent: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The estimate of every language and source in (grp, wide, measures), blended with that of its language."""
    members = sound.select(F.explode(F.array("grp", "wide")).alias("grp"), *AXES).checkpoint()
    found = robust_model(members, sent).checkpoint()
    parts = sound.select("grp", "wide").distinct()
    own = parts.join(found, F.col("grp") == F.col("of"))
    language = found.select(F.col("of").alias("wide"), *(F.col(c).alias(f"w_{c}") for c in found.columns[1:]))
    share = 1 / (1 + F.pow(EVEN_SIZE / F.col("n"), F.lit(2)))
    of_language = F.col("w_n") / (F.col("w_n") + FIXED_WEIGHT)
    apart = [F.col(f"m_{x}") - F.col(f"w_m_{x}") for x in AXES]
    spread = []
    for i, j in PAIRS:
        fixed = WIDE[AXES[i]] ** 2 if i == j else 0.0
        general = of_language * F.col(f"w_s{i}{j}") + (1 - of_language) * fixed
        # The last part is how far the two centres lie apart, as in any mixture.
        both = share * F.col(f"s{i}{j}") + (1 - share) * general + share * (1 - share) * apart[i] * apart[j]
        spread.append(both.alias(f"s{i}{j}"))
    centre = [(F.col(f"w_m_{x}") + share * apart[k]).alias(f"m_{x}") for k, x in enumerate(AXES)]
    return factored(own.join(language, "wide").select("of", *centre, *spread)).checkpoint()


def judge_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source, text_key, counts, base_failed, distance, kept) for every row of (doc_id, text, lang, source)."""
    shared_dir(docs.sparkSession)
    own = docs.select("doc_id", "text", "lang", "source", F.xxhash64("text").alias("text_key"))
    rows = with_groups(with_vectors(measure_texts(own)).checkpoint())
    # Sent to every task if there are few enough, estimates leave large groups spread over all tasks.
    few = rows.select("grp", "wide").distinct().count() <= MOST_SENT
    sent = F.broadcast if few else lambda table: table
    judged = with_distance(rows, blended_model(rows.filter(~F.col("base_failed")), sent), sent).withColumnRenamed("d2", "distance")
    # Groups without any sound document have no estimate, and nothing to judge.
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(False)))


def drop_outliers(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that the rules reject."""
    key = ["doc_id", "lang", "source", "text_key"]
    rejected = judge_documents(docs).filter(~F.col("kept")).select(*(F.col(c).alias(f"bad_{c}") for c in key))
    match = F.xxhash64("doc.text") == F.col("bad_text_key")
    for c in key[:-1]:
        match &= F.col("doc")[c].eqNullSafe(F.col(f"bad_{c}"))
    # Packed, so that columns of the documents may have any names.
    return docs.select(F.struct("*").alias("doc")).join(rejected.checkpoint(), match, "left_anti").select("doc.*")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
