"""The recurrent model against slow definitions, and document scores against plain counting."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from marketlake.llm import recurrent_model as R
from marketlake.llm.language_model import document_likelihoods, score_documents, words_of


@pytest.fixture()
def weights():
    rng = np.random.default_rng(2)
    made = R.first_weights(rng.integers(1, 9, 300), 40.0)
    return {k: v.astype(np.float64) + rng.normal(0, 0.05, v.shape) for k, v in made.items()}


def _naive(weights, doc):
    """Log-probability of a document, one word and one full softmax at a time."""
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    h, before, total, n = np.zeros(R.HIDDEN), R.START, 0.0, R.HIDDEN
    for word in doc:
        x, a = weights["input"][before], h @ weights["recur"]
        update, reset = sigmoid(x[:n] + a[:n]), sigmoid(x[n : 2 * n] + a[n : 2 * n])
        new = np.tanh(x[2 * n :] + reset * a[2 * n :])
        h = (1 - update) * new + update * h
        groups = np.exp(np.append(h, 1) @ weights["group"])
        members = np.exp(np.append(h, 1) @ weights["word"])
        full = (groups[:-1] / groups.sum())[:, None] * members / members.sum(1, keepdims=True)
        full = np.append(full, groups[-1] / groups.sum())
        assert full.sum() == pytest.approx(1)
        total += math.log(full[word])
        before = word
    return total


def test_state_runs_through_whole_documents(weights):
    rng = np.random.default_rng(3)
    docs = [np.append(rng.choice([*range(300), R.OTHER], size), 0) for size in (0, 1, 15, 16, 17, 90, 3, 3)]
    expected = [_naive(weights, d) for d in docs]
    for width in (1, 3, 512):
        assert R.log_likelihoods(weights, docs, width) == pytest.approx(expected, rel=1e-4)
    assert len(R.log_likelihoods(weights, [])) == 0


def test_gradients_equal_differences(weights):
    rng = np.random.default_rng(4)
    inputs, targets = rng.integers(0, 300, (6, 3)), rng.integers(0, 300, (6, 3))
    inputs[0], inputs[3, 1], targets[2, 0] = R.START, R.START, R.OTHER
    state = rng.normal(0, 0.3, (3, R.HIDDEN))
    grads = R.gradients(weights, inputs, targets, state)[1]
    word = int(targets[0, 0])
    places = [("recur", (3, k)) for k in (5, 30, 60)] + [("input", (R.START, 2)), ("input", (int(inputs[1, 0]), 50))]
    for name, at in [*places, ("group", (2, 0)), ("word", (word // R.MEMBERS, 4, word % R.MEMBERS))]:
        value, losses = weights[name][at], []
        for step in (1e-2, -1e-2):
            weights[name][at] = value + step
            losses.append(R.gradients(weights, inputs, targets, state)[0])
        weights[name][at] = value
        assert grads[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-2, rel=0.05, abs=1e-4)


def test_weights_are_judged_once_for_all_classes(monkeypatch):
    judged, large = [], R._large
    monkeypatch.setattr(R, "_large", lambda layers: judged.append(layers.shape) or large(layers))
    words = np.arange(R.WORDS).reshape(16, -1)
    R.gradients(R.first_weights(np.ones(R.WORDS), 1.0), words, words, np.zeros((words.shape[1], R.HIDDEN), np.float32))
    assert len(judged) == 2
    # Weights far too large for plain exponentials.
    huge = {k: v * 1e4 for k, v in R.first_weights(np.arange(1, 301), 40.0).items()}
    assert np.isfinite(R.log_likelihoods(huge, [np.arange(300)])).all()


def test_training_learns_a_pattern():
    docs = [np.array([1, 2, 3] * 20 + [0]) for _ in range(1500)]
    start = R.first_weights(np.bincount(np.concatenate(docs)), 0.0)
    assert R.log_likelihoods(R.train(start, docs), docs[:9]).sum() > 0.5 * R.log_likelihoods(start, docs[:9]).sum()


def test_every_word_is_learned_from(monkeypatch):
    seen = []
    slow = R.gradients
    monkeypatch.setattr(R, "gradients", lambda w, given, wanted, state: seen.append(np.unique(wanted)) or slow(w, given, wanted, state))
    docs = np.array_split(np.arange(4000), 7)
    R.Learner(R.first_weights(np.ones(4000), 0.0)).learn(docs)
    assert set(np.concatenate(seen)) == set(range(4000))


def test_every_training_document_is_learned_from(spark, monkeypatch):
    from marketlake.llm import language_model

    learned = []
    monkeypatch.setattr(language_model, "_trained", lambda docs, known, weights, *_: learned.extend(docs.collect()) or weights)
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.format_string("text number %s", "id").alias("text"))
    score_documents(docs, F.col("doc_id") % 4 == 0)
    assert sorted(r["doc_id"] for r in learned) == [i for i in range(200) if i % 4]


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")) + [None]


def _base(rows):
    """``doc_id, text, held_out`` to counts and smoothed shares, one word at a time."""
    counts = Counter(w for _, text, held in rows if not held for w in _words(text))
    n, v = sum(counts.values()), len(counts)
    for doc_id, text, held in rows:
        words = _words(text)
        score = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words)
        yield (doc_id, held, len(words), sum(counts[w] > 0 for w in words), n, pytest.approx(score, rel=1e-9))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_equals_plain_counting(spark, folder):
    docs = spark.read.parquet(sf_dir(folder) + "/documents.parquet").select("doc_id", "text").collect()
    rows = [(i, t, zlib.crc32(str(i).encode()) % 7 == 2) for i, t in docs]
    got = [tuple(r) for r in document_likelihoods(spark, sf_dir(folder)).collect()]
    assert sorted(r[:6] for r in got) == sorted(_base(rows), key=lambda r: r[:5])
    held = [r for r in got if r[1]]
    assert sum(r[6] for r in held) > sum(r[5] for r in held)
    assert all(math.isfinite(r[6]) and r[6] < 0 for r in got)


def test_odd_rows_and_rare_words(spark, monkeypatch):
    from marketlake.llm import language_model

    # So few known words that most are looked up by joining.
    monkeypatch.setattr(language_model, "KNOWN_WORDS", 8)
    # Made-up texts: none, blank, repeated rows, wide characters, a very long text.
    texts = ["the Cat sat", "the Cat sat", "the dog", None, "", " \t\n", "É é\x0bthe", "long words " * 150_000]
    rows = [(max(i, 1), t, i == 2, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, held boolean, score string")
    got = sorted(tuple(r)[:6] for r in score_documents(docs, F.col("held")).collect())
    assert got == sorted(_base([r[:3] for r in rows]), key=lambda r: r[:4])
    assert score_documents(docs.limit(0), F.col("held")).count() == 0
    unknown = score_documents(docs, F.lit(True)).collect()
    assert len(unknown) == len(rows) and all(r["n_known"] == 0 and r["base_score"] == 0 for r in unknown)


def test_long_texts_are_split_at_white_space(monkeypatch):
    from marketlake.llm import language_model

    monkeypatch.setattr(language_model, "SPLIT_BYTES", 5)
    text = b"  A bb ccccccccccc\td \x0b e  "
    assert [w for part in words_of(text) for w in part] == [*text.lower().split(), b""]
