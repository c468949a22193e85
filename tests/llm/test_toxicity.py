"""Decoding of disguised words against a search through all readings."""

import random

import pytest

from marketlake.llm import toxicity as T
from test_small_parts import character_model

# Sentences are made up for the tests.
MODEL = character_model(" ".join(["what a moron", "you stupid idiot", "the scum", "a good idea", "in the lid", "not on it"] * 50))


def _all_readings(run):
    """Every reading of a short run with its score."""
    start = (0.0, "", (0, 0, 0), "")
    paths = [start]
    for char in run:
        options = [(x, T.READ_AS) for x in T.LOOKALIKES.get(char, "")]
        options += [(char, 0.0)] if char.isalpha() else []
        options += [(x, T.UNMASK) for x in T.LETTERS] if char in T.MASKS else []
        droppable = char in T.SEPARATORS or char.isspace() or not options
        letters = [x for x, _ in options]
        options += [(" ", T.SPLIT)] if droppable else []
        onward = []
        for score, text, (a, b, c), last in paths:
            if droppable or last in letters:
                onward.append((score + T.DROP, text, (a, b, c), last))
            for letter, cost in options:
                code = 0 if letter == " " else ord(letter) - 96
                chance = MODEL[((a * T.SYMBOLS + b) * T.SYMBOLS + c) * T.SYMBOLS + code]
                onward.append((score + cost + chance, text + letter, (b, c, code), letter))
        paths = onward
    return {text: s + MODEL[((a * T.SYMBOLS + b) * T.SYMBOLS + c) * T.SYMBOLS] for s, text, (a, b, c), _ in sorted(paths)}


def test_decoding_equals_search_through_all_readings():
    draw = random.Random(8)
    runs = ["1d1ot", "m**on", "s.c.um", "id iot", "moo0n", "5tup!d"] + ["".join(draw.choices("ido1t0*. m", k=5)) for _ in range(40)]
    for run in runs:
        readings = _all_readings(run)
        found = T.restore_words(run, MODEL)
        best = max(readings.values())
        assert max(s for text, s in readings.items() if text.split() == found) == pytest.approx(best, abs=1e-4), run


def test_words_cut_by_one_space():
    restorer = T.Restorer(MODEL, ["idiot", "moron"])
    assert "idiot" in restorer.words("such an id iot today") and "idiot" not in restorer.words("the id of it")
    assert "moron" in restorer.words("what a m  o  r  o  n")
    assert {"fine", "day"} <= restorer.words("fine" + "*" * 5000 + "day")


def test_repeated_and_long_texts(spark):
    texts = [f"number {k // 2} {'you idiot' if k % 2 == 0 else 'fine day'}" for k in range(120)]
    docs = spark.createDataFrame([(k, t, 0.5) for k, t in enumerate(texts)] + [(0, texts[0], 0.5), (500, "number " * 100_000 + "1d1ot", 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(120)], "doc_id long, toxic int")
    found = [(r.doc_id, r.predicted) for r in T.toxicity_scores(docs, labels).collect()]
    assert len(found) == 122 and found.count((0, 1)) == 2 and (500, 1) in found
    assert {r.doc_id for r in T.drop_toxic(docs, labels).collect()} == {k for k in range(120) if k % 2}
    assert T.drop_toxic(docs, labels).columns == docs.columns
