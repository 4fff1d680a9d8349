"""The byte network: gradients by differences, held-out accuracy, odd rows."""

import numpy as np
from pyspark.sql import functions as F

from fleetplan.llm import languages


def loss(network, windows, labels):
    _, chance = network.softmax(network.responses(windows)[1].max(1))
    return -np.log(chance[np.arange(len(labels)), labels]).mean()


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    network = languages.ByteNetwork(["a", "b", "c"])
    network.mask = network.mask.astype(np.float64)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    windows, labels = rng.integers(97, 110, (9, languages.WINDOW)).astype(np.uint8), rng.integers(0, 3, 9)
    found = network.gradients(windows, labels)
    for name, weight in network.weights.items():
        for at in rng.integers(0, weight.size, 12):
            if name == "filters" and not network.mask.flat[at]:
                continue
            ends = []
            for step in (1e-5, -1e-5):
                weight.flat[at] += step
                ends.append(loss(network, windows, labels))
                weight.flat[at] -= step
            assert abs((ends[0] - ends[1]) / 2e-5 - found[name].flat[at]) < 1e-5


def test_windows_hold_whole_texts():
    texts = ["", "ABC é", "x" * 1000, "漢" * 300]
    windows, owner, held = languages.text_windows(texts)
    for k, text in enumerate(texts):
        whole = b"".join(w.tobytes()[:n] for w, n in zip(windows[owner == k], held[owner == k], strict=True))
        assert whole.decode() == text.lower()


def test_held_out_documents_are_recognised(spark, mid_dir):
    found = languages.document_languages(spark, mid_dir)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    known = spark.read.parquet(f"{mid_dir}/documents.parquet").filter("lang is not null").select("doc_id", "lang")
    right = found.filter("held_out").join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right[0] >= 0.97 and right[1] > 100


def test_odd_rows(spark):
    # Texts made up for the test.
    schema = "doc_id long, text string, lang string, lang_pred int"
    pairs = [("the cat and the dog ", "en"), ("le chat et le chien ", "fr")] * 40
    rows = [(k, t * (1 + k % 19), g, 1) for k, (t, g) in enumerate(pairs)]
    odd = [(None, None, "en", 1), (50, "", None, 1), (51, "12 - 3!", "fr", 1), (52, "the cat and the dog " * 20_000, None, 1), (0, "LE CHAT ET", None, 1)]
    docs = spark.createDataFrame(rows + odd, schema)
    found = [(r.text, r.lang_pred, r.lang_score) for r in languages.identify(docs, languages.train(docs)).collect()]
    assert len(found) == len(rows) + len(odd)
    for text, language, score in found:
        if text in (None, "", "12 - 3!"):
            assert (language, score) == ("und", 0.0)
        else:
            assert language == ("fr" if "chat" in text.lower() else "en") and 0.5 < score <= 1
    empty = spark.createDataFrame([], schema)
    assert languages.train(empty) is None
    assert {r.lang_pred for r in languages.identify(docs, None).collect()} == {"und"}
    assert languages.identify(empty, languages.train(docs)).count() == 0
