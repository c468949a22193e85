"""Token ids of words put together, against the whole tokenizer."""

import multiprocessing
import os
import random
import re
from pathlib import Path
from unittest import mock

import pyarrow as pa

from marketlake.llm import token_tables
from marketlake.llm.token_tables import TOKENIZER_FILE, WordEncoder


def encoder() -> WordEncoder:
    return WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def test_ids_equal_those_of_the_whole_tokenizer():
    own, draw = encoder(), random.Random(4)
    # Texts are made up for the test: signs, scripts and white space in any order.
    parts = [*"aZéß09.,;:!?()\"/-'    \n\t\r\x0b\x1c\x85\xa0<|>_&*^²½٣́ʰяΩµª÷😀", "  ", "\n\n", "<|endoftext|>", "'s", "don't", "中文", "한국"]
    texts = ["", " ", "\n", *("".join(draw.choice(parts) for _ in range(draw.randint(1, 9))) for _ in range(20_000))]
    expected = [[*e.ids, 7] for e in own._tokenizer.encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):
        assert own.encode(pa.array(["left out", *texts])[1:], 7).to_pylist() == expected


def test_words_in_new_company_are_merged_once():
    own, merged = encoder(), []
    merge = own._merge
    own._merge = lambda letters: merged.append(letters) or merge(letters)
    own._tokenizer = None
    own.encode(pa.array(["one plainword, two plainword. (plainword) plainword!\nplainword", "one plainword\nplainword; plainword"]), 0)
    assert merged.count("Ġplainword") == 1 and len(merged) == len(set(merged))


def _memory_left(_: int) -> float:
    """MB that encoding 24 MB of text has added to a process and left there."""
    used = lambda: int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1024
    draw = random.Random(8)
    # Words are made up for the test.
    words = ["".join(draw.choices("abcdefghij", k=7)) for _ in range(20_000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(6000), "text": [" ".join(draw.choices(words, k=500)) for _ in range(6000)]})
    before = used()
    with mock.patch.object(token_tables, "TaskContext"):
        token_tables.TaskContext.get().partitionId.return_value = 0
        for _ in token_tables._tokenize(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), 0)(iter([batch])):
            pass
    return used() - before


def test_encoding_leaves_little_memory_behind():
    with multiprocessing.get_context("spawn").Pool(1) as fresh:
        assert fresh.map(_memory_left, [0])[0] < 60
