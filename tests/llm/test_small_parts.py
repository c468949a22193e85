"""Parts that need no Spark, against plain definitions."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa

from marketlake.llm import licenses, mixing, near_duplicates, quality, toxicity
from marketlake.llm.staging import ROW_KEY
from marketlake.llm.suffix_order import prefix_ranks, suffix_array


def test_suffix_order_equals_sorted_suffixes():
    draw = random.Random(3)
    for size in range(60):
        for letters in (b"a", b"ab", b"ab\x00\xff"):
            text = bytes(draw.choice(letters) for _ in range(size))
            order = suffix_array(text)
            assert order == sorted(range(size), key=lambda i: text[i:])
    assert suffix_array(b"a" * 100_000) == list(range(99_999, -1, -1))


def test_suffixes_that_begin_alike_share_a_rank():
    draw = random.Random(5)
    for width in (1, 7, 9, 30, 100):
        text = bytes(draw.choices(b"\x00a\xff", k=20)) * 9 + b"a"
        begins = [text[i : i + width] for i in range(len(text))]
        places = {begin: place for place, begin in enumerate(sorted(set(begins)))}
        assert prefix_ranks(text, width).tolist() == [places[begin] for begin in begins]


def test_sketches_merge_by_maximum_and_agree_as_often_as_sets_are_similar():
    draw = np.random.default_rng(5)
    common, left, right = (draw.integers(0, 2**63, n, dtype=np.uint64) for n in (900, 50, 50))
    a, b = np.concatenate([common, left]), np.concatenate([common, right])
    one, other = near_duplicates.registers(a), near_duplicates.registers(b)
    assert (np.maximum(one, other) == near_duplicates.registers(np.concatenate([a, b]))).all()
    assert abs((one == other).mean() - 0.9) < 0.1
    sizes = np.array([950]), np.array([950])
    assert near_duplicates.may_be_similar(one[None], other[None], *sizes, 0.85)[0]
    unlike = near_duplicates.registers(draw.integers(0, 2**63, 950, dtype=np.uint64))
    assert not near_duplicates.may_be_similar(one[None], unlike[None], *sizes, 0.85)[0]


def test_bands_rarely_miss_a_pair_at_the_threshold():
    assert near_duplicates.band_layout(85) == (24, 6)
    for percent in (50, 70, 80, 85, 95):
        bands, width = near_duplicates.band_layout(percent)
        assert bands * width <= near_duplicates.REGISTERS and (1 - (percent / 100) ** width) ** bands <= 1 / 80_000


def test_rounding_keeps_the_words_of_a_group():
    draw = np.random.default_rng(1)
    group = pd.DataFrame({"size": draw.integers(0, 500, 400), "chance": 0.3, "luck": draw.random(400), ROW_KEY[0]: range(400), ROW_KEY[1]: 0})
    before = (group["size"] * group["chance"]).sum()
    half = mixing.decide(group, last=False)
    assert ((half["chance"] > 0) & (half["chance"] < 1)).sum() <= 1
    assert abs((half["size"] * half["chance"]).sum() - before) < 1e-6
    whole = mixing.decide(group, last=True)
    assert set(whole["chance"]) <= {0.0, 1.0}
    assert abs((whole["size"] * whole["chance"]).sum() - before) <= 10


def character_model(text: str) -> np.ndarray:
    counts = np.zeros(toxicity.SYMBOLS**toxicity.ORDER)
    batch = pa.RecordBatch.from_arrays([pa.array([text])], names=["text"])
    found = next(toxicity._count_grams([batch]))
    counts[found.column("gram").to_numpy()] = found.column("n").to_numpy()
    return np.log((counts.reshape(-1, toxicity.SYMBOLS) + 0.01) / (counts.reshape(-1, toxicity.SYMBOLS).sum(axis=1, keepdims=True) + 0.28)).reshape(-1)


def test_disguised_words_are_restored():
    # The text is made up for the test.
    model = character_model(" ".join(["you stupid idiot", "the scum", "a good idea in the lid", "trash is moron"] * 50))
    words = toxicity.Restorer(model).words("An 1d10t, 5tup!d and s c u m and morrrron! ***")
    assert {"idiot", "stupid", "scum", "moron"} <= words


def test_spelt_out_words_of_any_length_are_told_apart():
    # The text is made up for the test.
    restorer = toxicity.Restorer(character_model(" ".join(["what a moron", "you stupid idiot", "the scum", "a good idea"] * 50)))
    assert {"a", "moron"} <= restorer.words("what a m o r o n")
    assert {"you", "stupid", "idiot", "moron"} <= restorer.words("y o u s t u p i d i d i o t w h a t a m o r o n")
    assert "moron" in restorer.words("mo" + "r" * 60 + "on")


def test_licence_phrases_are_found_at_their_places():
    index = licenses.RareWordIndex(licenses.TEMPLATES, {"": 100, "license": 50, "the": 90, "mit": 2})
    words = licenses.split_words("MIT License. Released under the MIT-License; mit big license")
    base = sorted(start for t, start, _ in index.find(words) if licenses.TEMPLATES[t].base)
    assert base == [0, 5]


def test_views_take_missing_values_and_empty_texts():
    assert len(quality.text_view(None)) == len(quality.text_view("a b\n\nc" * 1000))
    assert len(quality.metadata_view(None, None, None)) == quality.METADATA_CELLS + 1
