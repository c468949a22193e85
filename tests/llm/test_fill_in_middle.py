"""Fill-in-the-middle documents against plain Python slicing."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from marketlake.llm.fill_in_middle import WideCharacters, rearrange, rearranged_documents, restored


def _expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return (doc_id, n, "plain", None, None, text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    if h[3] % 100 < 20:
        return (doc_id, n, "spm", a, b - a, s + p + m)
    return (doc_id, n, "psm", a, b - a, p + s + m)


def test_index_converts_both_ways():
    text = "aé中\U0001f600bcß"
    index = WideCharacters.of(np.frombuffer(text.encode(), np.uint8))
    assert index.length == len(text)
    for k in range(len(text) + 1):
        byte = len(text[:k].encode())
        assert index.byte_of(k) == byte and index.point_of(byte) == k


def test_rows_equal_plain_slicing(spark):
    # Made-up texts: no text, one character, wide characters, marks and near-marks, a very long text.
    texts = [None, "", "x", "\U0001f600", "a <S> b", "ends in <", "<S", "café 中文 \U0001f600 ok", "éa" * 200_000]
    rows = [(i * 7 + k, t, "extra") for i, t in enumerate(texts) for k in range(7)] + [(3, "", "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    out = rearrange(docs)
    assert sorted(map(tuple, out.collect())) == sorted(_expected(i, t) for i, t, _ in rows)
    back = out.select("doc_id", restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(tuple, back)) == sorted((i, t or "") for i, t, _ in rows)
    assert rearrange(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_digests_of_whole_table(spark, folder):
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    docs = spark.read.parquet(sf_dir(folder) + "/documents.parquet").select("doc_id", "text").collect()
    expected = [(*_expected(i, t)[:5], sha(_expected(i, t)[5]), sha(t or "")) for i, t in docs]
    got = [tuple(r) for r in rearranged_documents(spark, sf_dir(folder)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
