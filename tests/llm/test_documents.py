"""Document operators on small tables with odd rows, against plain Python."""

import itertools
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

sentencepiece = pytest.importorskip("sentencepiece")

from fleetplan.llm import fingerprints, mixing, neardups, outliers, passages, pieces, toxicity, wordmodel

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, node long, range int"
BASE = [f"word{k}" for k in range(60)]


def rows(texts):
    """Documents with columns whose names the operators use themselves."""
    return [(i, t, "en" if i and i % 2 else None, "a", None, 0.5, 1, 2) for i, t in texts]


@pytest.fixture(scope="module")
def docs(spark):
    near = BASE[:30] + ["changed"] + BASE[31:]
    texts = [
        (5, " ".join(BASE)), (3, " ".join(BASE)), (9, " ".join(near)), (7, " ".join(BASE[:30])),
        (11, None), (12, ""), (13, " \n\t "), (14, "One two"), (15, "one TWO"), (16, "é ß 漢字 \U0001f600 ▁x  y"),
        (17, "same line here\nsame line here\n" + "again and again " * 40), (18, "x" * 200_000), (19, " ".join(BASE * 400)),
        (5, " ".join(BASE)), (None, "no id at all"),
    ]
    return spark.createDataFrame(rows(texts), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def test_repeated_shingles_match_counts():
    rng = np.random.default_rng(3)
    for sets, most in ((0, 9), (1, 9), (5, 9), (40, 300)):
        codes = [np.unique(rng.integers(0, most, rng.integers(0, 60)).astype(np.uint64)) for _ in range(sets)]
        want, n = np.unique(np.concatenate([*codes, np.zeros(0, np.uint64)]), return_counts=True)
        code, times = neardups.repeated_shingles([neardups.pack(c) for c in codes])
        assert code.tolist() == want[n > 1].tolist() and times.tolist() == n[n > 1].tolist()


def test_near_duplicates_match_all_pairs(docs):
    sets = [(r.doc_id, shingles(r.text)) for r in docs.collect()]
    name = list(range(len(sets)))
    for _ in sets:
        for (i, (_, x)), (j, (_, y)) in itertools.combinations(enumerate(sets), 2):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                name[i] = name[j] = min(name[i], name[j])
    first = {n: min((s[0] for s, m in zip(sets, name, strict=True) if m == n), key=lambda d: (d is None, d)) for n in name}
    expected = Counter((d, len(s), first[n]) for (d, s), n in zip(sets, name, strict=True))
    found = neardups.near_duplicates(docs).select("doc_id", "n_shingles", "component_id")
    assert Counter(map(tuple, found.collect())) == expected


def test_large_ids_stay_exact_next_to_missing_ones(spark):
    ids = {(1 << 60) + 1, (1 << 60) + 3, None}
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").coalesce(1)
    model = wordmodel.train(docs)
    quality = passages.AttentionModel(passages.FEATURES)
    for found in (neardups.near_duplicates(docs), wordmodel.score_texts(docs, model), passages.score_documents(docs, quality)):
        assert {r.doc_id for r in found.collect()} == ids


def test_one_row_of_each_group_stays(docs):
    kept = neardups.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[3] == 1 and ids[5] == 0 and ids[9] == 0
    assert ids[11] == ids[12] == ids[13] == 1 and ids[None] == 1


def test_signature_tree_loses_no_pair():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 40, 300, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, 250, replace=False), rng.integers(0, 1 << 40, rng.integers(0, 90), dtype=np.uint64)])) for _ in range(70)]
    run, n = np.repeat([1, 2], 35), np.array([len(s) for s in sets])
    bits = np.stack([neardups._bitmap(neardups.pack(s), neardups.BITMAP).view(np.uint64) for s in sets])
    found = {tuple(sorted(p)) for part in neardups.tree_join(run, n, bits, np.arange(70)) for p in part.tolist()}
    for i, j in itertools.combinations(range(70), 2):
        common = len(np.intersect1d(sets[i], sets[j]))
        if run[i] == run[j] and 100 * common >= 80 * (n[i] + n[j] - common):
            assert (i, j) in found


def test_rule_counts_match_plain_python(docs):
    found = {(r.doc_id, r.n_words): r for r in outliers.judge_documents(docs).collect()}
    for row in docs.collect():
        words = WORD.findall(row.text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        again = {i for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for i in range(k, k + 8)}
        got = found[row.doc_id, len(words)]
        assert (got.word_chars, got.n_repeat_words) == (sum(map(len, words)), len(again))
        lines = [line for line in (row.text or "").split("\n") if WORD.search(line)]
        assert got.n_symbols == sum(c in "#*$%&|<>" for c in row.text or "")
        assert got.n_dup_lines == len(lines) - len(set(lines))
        assert got.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert got.kept == (not got.base_failed)  # among so few documents only extremes are far away


def test_far_vectors_are_rejected(spark):
    rng = np.random.default_rng(1)
    text = lambda mark: " ".join(rng.choice(BASE) + mark + "abc"[: rng.integers(0, 4)] for _ in range(80))
    made = [(i, text("###$$$" if i % 10 == 0 else "")) for i in range(400)]
    found = outliers.judge_documents(spark.createDataFrame([(i, t, "en", "a") for i, t in made], "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.collect() if not r.kept} == set(range(0, 400, 10))


@pytest.mark.parametrize("size", [10, 199, 201])
def test_small_sources_are_judged_like_large_ones(spark, size):
    # Texts made up for the test: one in ten of each source is full of symbols.
    rng = np.random.default_rng(2)
    text = lambda mark: " ".join(rng.choice(BASE) + mark + "abc"[: rng.integers(0, 4)] for _ in range(80))
    made = [(i, text("###$$$" if i % 10 == 0 else ""), "en", "large" if i < 400 else None) for i in range(400 + size)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in outliers.judge_documents(table).collect() if not r.kept} == set(range(0, 400 + size, 10))


def test_stages_keep_columns_of_any_name(spark):
    names = ["rate", "times", "of_source", "place", "rows", "words", "first_id", "first_key", "bad_doc_id", "bad_text_key", "doc"]
    texts = [(1, " ".join(BASE)), (2, " ".join(BASE)), (3, " ".join(BASE[::-1])), (4, "too short")]
    made = [(i, t, "en", "a", *(f"{n}{i}" for n in names)) for i, t in texts]
    table = spark.createDataFrame(made, ["doc_id", "text", "lang", "source", *names])
    ids = {outliers.drop_outliers: {1, 2, 3}, neardups.drop_near_duplicates: {1, 3, 4}}
    for stage, kept in ids.items():
        found = stage(table)
        assert found.columns == table.columns
        assert sorted(map(tuple, found.collect())) == [row for row in made if row[0] in kept]
    mixed = mixing.mix_sources(table, epochs=20.0)
    assert {tuple(r)[:-1] for r in mixed.collect()} == set(made) and mixed.columns == [*table.columns, "copy"]


def test_a_source_that_rejects_a_text_leaves_its_copy_elsewhere(spark):
    # Texts made up for the test: symbols are usual in one source only.
    rng = np.random.default_rng(4)
    text = lambda mark: " ".join(rng.choice(BASE) + mark for _ in range(60))
    rows = [(i, text("###$$$" if i % 2 else ""), "en", "code" if i % 2 else "prose") for i in range(1200)]
    rows += [(1, rows[1][1], "en", "prose")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {(r.doc_id, r.source) for r in outliers.drop_outliers(table).collect()}
    assert kept == {(r[0], r[3]) for r in rows[:-1]}


def test_given_weights_set_the_shares(spark):
    table = spark.range(30_000).selectExpr("id AS doc_id", "'t' AS text", "if(id % 10 = 0, NULL, if(id % 10 = 1, 'b', 'c')) AS source")
    weights = spark.createDataFrame([(None, 3.0), ("b", 1.0)], "source string, weight double")
    counts = {r.source: r["count"] for r in mixing.mix_sources(table, weights, epochs=2.0).groupBy("source").count().collect()}
    assert set(counts) == {None, "b"}  # sources without a weight are left out
    assert abs(counts[None] / 9_000 - 1) < 0.05 and abs(counts["b"] / 3_000 - 1) < 0.08


def test_piece_ids_equal_the_library(spark, docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = Counter((r.doc_id, tuple(r.ids), r.decoded) for r in pieces.tokenize_documents(spark, docs, model).collect())
    ids = [(r.doc_id, library.encode(r.text or "")) for r in docs.collect()]
    assert found == Counter((d, tuple(x), library.decode(x)) for d, x in ids)


def test_equal_texts_share_fingerprints_and_edits_stay_near(docs):
    found = docs.select("doc_id", "text", fingerprints.fingerprint(F.col("text")).alias("f")).collect()
    by_text = {}
    for row in found:
        assert by_text.setdefault(row.text or "", row.f) == row.f
    marks = {r.doc_id: r.f for r in found}
    near = docs.sparkSession.createDataFrame([(marks[3], marks[9], marks[18])], "a string, b string, c string")
    close, far = near.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.likeness(F.col("a"), F.col("c"))).first()
    assert close > 0.5 > far


def test_poisson_counts_have_the_target_mean_and_are_fixed(spark):
    for rate in (0.0, 0.3, 2.5, 40.0):
        counts = spark.range(20_000).select(mixing.poisson(F.lit(rate), F.col("id")).alias("n"))
        mean, spread = counts.agg(F.avg("n"), F.var_pop("n")).first()
        assert abs(mean - rate) <= 0.05 * rate + 0.01 and abs(spread - rate) <= 0.08 * rate + 0.01


def test_mixing_repeats_whole_rows(docs):
    mixed = mixing.mix_sources(docs, epochs=3.0)
    assert mixed.columns == [*docs.columns, "copy"]
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, mixing.mix_sources(docs.repartition(5), epochs=3.0).collect()))


def test_disguised_words_are_restored():
    # Spellings made up for the test.
    speller = toxicity.Speller(toxicity.letter_triples(["you idiot you moron so stupid"] * 50))
    texts = ["You 1d10t!", "a m o r o n here", "stuuupid", "plain words, 1999 and $5", ""]
    assert toxicity.restore(texts, speller)[0].startswith("you idiot")
    assert "moron" in toxicity.restore(texts, speller)[1].replace(" ", "")
    assert toxicity.restore(texts, speller)[2:] == ["stupid", "plain words, 1999 and $5", ""]


def test_single_letters_on_lines_of_their_own_stay_in_their_text():
    # Spellings made up for the test.
    speller = toxicity.Speller(toxicity.letter_triples(["you idiot you moron so stupid"] * 50))
    texts = ["A\nB\nC\nD", "one\ntwo\n", "s\nt\nu\np\ni\nd and more\nlines", "", "a b", "c d"]
    restored = toxicity.restore(texts, speller)
    assert restored[0].replace("\n", "") == "abcd"
    assert restored[1:] == ["one\ntwo\n", "stupid and more\nlines", "", "a b", "c d"]


@pytest.mark.parametrize("mark", [".", "-", "_", "*", "..", "/"])
def test_words_spaced_out_by_marks_are_restored(mark):
    # Spellings made up for the test.
    speller = toxicity.Speller(toxicity.letter_triples(["you idiot you moron so stupid"] * 50))
    texts = [f"So {mark.join('Stupid')}, really", f"{mark.join('idiot')}", f"s{mark}t{mark}u{mark}pid", f"well{mark}a{mark}day"]
    assert toxicity.restore(texts, speller) == ["so stupid, really", "idiot", "stupid", f"well{mark}a{mark}day"]


def test_every_tell_tale_word_counts(spark):
    # Words made up for the test: as many as a large labelled table holds.
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    code = np.arange(60_000) * 7
    words = ["".join(w) + "xyz" for w in letters[np.stack([code // 26**k % 26 for k in range(4)], 1)]]
    rows = [(" ".join(words), 1)] * 4 + [("plain words", 0)] * 400
    speller = toxicity.Speller(toxicity.letter_triples(words))
    weights = toxicity.learn_weights(spark.createDataFrame(rows, "text string, label int"), speller)
    assert (toxicity.text_scores(words, speller, *weights) >= toxicity.THRESHOLD).all()


@pytest.mark.parametrize("job, label", [(passages.document_quality, "quality"), (toxicity.document_toxicity, "toxic")])
def test_held_out_accuracy(spark, mid_dir, job, label):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    found = job(spark, mid_dir).join(labels, "doc_id").filter("held_out").select(label, "predicted").collect()
    assert sum(r[0] == r[1] for r in found) >= 0.9 * len(found) > 20


def test_scoring_many_texts_for_toxicity_holds_few_at_a_time():
    texts = ["some plain words that nobody disguised " * 50] * 2000
    speller = toxicity.Speller(toxicity.letter_triples(texts[:1]))
    weights = np.array([3], np.int32), np.array([5], np.float32)
    toxicity.text_scores(texts[:300], speller, *weights)
    tracemalloc.start()
    scores = toxicity.text_scores(texts, speller, *weights)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(scores) == len(texts) and len(set(scores)) == 1
    assert peak < 120 << 20


def test_word_model_beats_single_word_counts(spark, mid_dir):
    scores = wordmodel.document_likelihood(spark, mid_dir).filter("held_out")
    ours, base = scores.agg(F.sum("score"), F.sum("base_score")).first()
    assert ours > base


def test_word_order_counts_within_a_class(spark):
    # Words made up for the test; they share their first two letters, so their class.
    texts = [(k, f"red stone {'blue' if k % 2 else 'green'} stick") for k in range(200)]
    model = wordmodel.train(spark.createDataFrame(texts, "doc_id long, text string"))
    asked = [(1, "red stone blue stick"), (2, "red stick blue stone"), (3, "red stone blue stone")]
    found = wordmodel.score_texts(spark.createDataFrame(asked, "doc_id long, text string"), model)
    scores = {r.doc_id: r.score for r in found.collect()}
    assert scores[1] > scores[3] + 0.1 > scores[2] + 0.2


def test_blocks_get_packed_counts_of_the_training_texts(spark):
    rng = np.random.default_rng(3)
    texts = [(k, " ".join(f"w{w}" for w in rng.zipf(1.3, 3000) % 5000), k % 3 > 0, True) for k in range(12)]
    blocks = wordmodel.text_blocks(spark.createDataFrame(texts, "doc_id long, text string, trained boolean, asked boolean").repartition(3))
    classes = np.append(np.arange(wordmodel.BEGINNINGS) % wordmodel.CLASSES, wordmodel.CLASSES)
    found = wordmodel.count_keys(blocks, classes).filter("kind = 0").orderBy("range").toPandas()
    want = Counter(w for _, text, trained, _ in texts if trained for w in text.split())
    for block in blocks.collect():
        mine = {w for k in block.doc_ids for w in texts[int(k)][1].split()}
        counts = np.concatenate([wordmodel.unsqueeze(n) for n in found.loc[found["block"] == block.block, "n"]])
        assert sorted(counts.tolist()) == sorted([want[w] for w in mine] + [8])  # and the end marks of eight texts
    assert sum(found["words"].dropna()).sum() == len(want) + 1
    keys = np.unique(rng.integers(0, 1 << wordmodel.FEATURE_BITS, 1 << 20, dtype=np.uint64))
    packed = wordmodel.squeeze(np.diff(keys, prepend=np.uint64(0)))
    assert len(packed) < 3 * len(keys)
    assert (np.cumsum(wordmodel.unsqueeze(packed), dtype=np.uint64) == keys).all()


def test_empty_tables_give_empty_results(spark, empty):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    words = wordmodel.train(empty)
    results = [
        neardups.near_duplicates(empty), neardups.drop_near_duplicates(empty), outliers.judge_documents(empty),
        mixing.mix_sources(empty), pieces.tokenize_documents(spark, empty, model), wordmodel.score_texts(empty, words),
        toxicity.score_toxicity(empty, *toxicity.train(empty, labels)),
        passages.score_documents(empty, passages.AttentionModel(passages.FEATURES)),
        empty.select(fingerprints.fingerprint(F.col("text"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
