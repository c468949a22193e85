"""Collocations against plain counting, and the count automaton against a dictionary."""

import random
import re
from collections import Counter, defaultdict

import pytest

from conftest import sf_dir
from marketlake.llm.collocations import collocations
from marketlake.llm.transducers import CountTransducer


def test_automaton_equals_dictionary():
    rng = random.Random(5)
    phrases = [tuple(rng.choices("abcd", k=rng.randint(1, 4))) for _ in range(400)]
    counts = [(p, rng.randint(1, 9)) for p in phrases]
    expected = Counter()
    for p, n in counts:
        expected[p] += n
    made = CountTransducer.build(sorted(counts))
    assert {p: made.count(p) for p in expected} == expected
    assert made.count(()) == made.count("abcda") == made.count("x") == 0
    with pytest.raises(ValueError):
        CountTransducer.build([(("b",), 1), (("a",), 1)])
    assert CountTransducer.build([]).count("a") == 0


def test_automaton_shares_endings():
    # Both words go on in the same way, with counts that differ by 10 throughout.
    counts = [((first, then), n + more) for first, more in (("p", 0), ("q", 10)) for then, n in (("x", 1), ("y", 4))]
    assert CountTransducer.build(sorted(counts)).states == 3


def _brute(rows, least, top):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for m in range(1, 5):
                f[lang].update(tuple(words[i : i + m]) for i in range(len(words) - m + 1))
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        covered = set()
        for p, a in found.items():
            for m in range(2, len(p)):
                covered |= {s for i in range(len(p) - m + 1) if 100 * a >= 80 * counts[s := p[i : i + m]]}
        kept = []
        for p, a in found.items():
            if p not in covered:
                cuts = [(2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                kept.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_phrases_equal_plain_counting(spark, folder):
    docs = spark.read.parquet(sf_dir(folder) + "/documents.parquet").select("lang", "text")
    expected = _brute([tuple(r) for r in docs.collect()], 30, 100)
    assert sorted(map(tuple, collocations(docs, top=100).collect())) == expected and expected


def test_odd_rows(spark):
    # Made-up texts: punctuation inside a phrase, capitals, tabs, wide characters, no language, a very long text.
    texts = ["New York is big", "new\tYORK, is big. new york", "É a A a a a", "one \x0b two", "", None, "x y z " * 30_000]
    rows = [(lang, t, 1) for t in texts for lang in ("en", None, "é")] + [("en", "New York is big", 1)] * 3
    docs = spark.createDataFrame(rows, "lang string, text string, n int")
    for least in (1, 2, 3):
        assert sorted(map(tuple, collocations(docs, least=least, top=9).collect())) == _brute([r[:2] for r in rows], least, 9)
    assert collocations(docs.limit(0)).count() == 0
