"""Phrase counts, scores and ranks against plain Python counters."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetplan.llm import collocations


def expected_rows(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[k : k + len(p)] == p for k in range(len(q) - len(p) + 1))
        scored = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(p, q) for q, b in phrases.items()):
                continue
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(found)


def made_rows():
    # Texts made up for the test: common phrases, breaks of all kinds, other alphabets and odd spaces.
    rng = np.random.default_rng(2)
    phrases = ["in spite of", "New York", "new york city hall", "a a", "très bien", "漢 字 é", "at\tlast", "b\x0bc", "x y z", "of"]
    marks = [" ", " ", " ", ", ", ". ", "\n", "\r\n", "  ", "!"]
    text = lambda n: "".join(str(rng.choice(phrases)) + str(rng.choice(marks)) for _ in range(n))
    rows = [(["en", "fr", None, "und"][k % 4], text(int(rng.integers(1, 60)))) for k in range(300)]
    return rows + rows[:20] + [("en", None), ("de", ""), ("de", "one two"), (None, " . ,"), ("en", "the end " * 3000)]


@pytest.mark.parametrize("least, top", [(30, 2000), (5, 7), (300, 2000)])
def test_phrases_equal_plain_counts(spark, least, top):
    rows = made_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, w1 int, phrase string")
    found = collocations.collocations(docs, least, top).collect()
    assert sorted(map(tuple, found)) == expected_rows(rows, least, top)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
