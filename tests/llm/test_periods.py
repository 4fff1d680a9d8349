"""Periodic runs against a search of all periods, in one tile and stitched over many."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetplan.llm import periods

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words):
    """(start, length, period) of every run, by comparing the words with themselves at every distance."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        k = 0
        while k + q < len(words):
            first = k
            while k + q < len(words) and words[k] == words[k + q]:
                k += 1
            if k + q - first >= max(12, 2 * q):
                found.setdefault((first, k + q), q)  # the smallest period comes first
            k += 1
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def made_texts():
    # Texts made up for the test: repeated blocks of all lengths between other words.
    rng = np.random.default_rng(5)
    texts = []
    for k in range(60):
        alphabet = [f"w{c}" for c in range(2 + k % 5 * 8)]
        parts = []
        for _ in range(rng.integers(1, 6)):
            block = rng.choice(alphabet, rng.integers(1, 60)).tolist()
            copies = block * int(rng.integers(1, 6))
            parts += copies[: len(copies) - int(rng.integers(0, len(block)))]
        texts.append(" ".join(parts))
    texts += ["same " * 500, "a b " * 300 + "a a a a a a a a a a a a", "a b " * 6, "a b a b a b a b a b a", "", " \n ", None, "Ab ab " * 9]
    return texts + ["\n".join(rng.choice(["x", "y"], 3000)), ("p q r s " * 40 + "stop\t") * 7]


@pytest.mark.parametrize("tile", [64, 200, periods.TILE])
def test_runs_equal_those_of_a_full_search(spark, tile):
    rows = [(None if i == 3 else i // 2 * 2, t, 0, "x") for i, t in enumerate(made_texts())]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, runs int, period string")
    found = periods.collapse_runs(docs, tile)
    assert sorted(found.columns) == sorted([*docs.columns, "collapsed"])
    got = found.collect()
    assert len(got) == len(rows) + 5
    for row in got:
        words = WORD.findall(row.text or "")
        expected = all_runs(words)
        assert [tuple(r) for r in row.runs] == expected
        dropped = {i for a, n, q in expected for i in range(a + q, a + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_summary_gives_the_longest_run_and_digests(spark):
    texts = [(1, "a b " * 10 + "c d e " * 8), (2, "no run here"), (3, None)]
    found = {r.doc_id: r for r in periods.run_summary(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1]) == (1, 2, 20, 24, 3, 8000, sha("0,20,2\n20,24,3\n"), sha("a b c d e"))
    assert tuple(found[2]) == (2, 0, None, None, None, None, sha(""), sha("no run here"))
    assert tuple(found[3])[1:] == (0, None, None, None, None, sha(""), sha(""))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert periods.collapse_runs(empty).count() == 0 and periods.run_summary(empty.select("text", "doc_id")).count() == 0
    assert periods.periodic_runs(empty.withColumn("x", F.lit(1))).columns == ["doc_id", "text_key", "runs"]
