"""Licence notices in documents, found by a positional index of rare words.

Licence templates are indexed by word: which template holds it, and where. A document's licence
words are looked up rarest first, by document frequency over the whole corpus. Each hit
proposes a place where the template would begin; hits that agree on the place are intersected.
A place counts if the template's mandatory key phrase stands there word for word; the share of
the template's rarity weight that lines up, before and after the phrase, is the score.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.license_templates import TEMPLATES, Template
from marketlake.llm.staging import read_table

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


#: Words that may be missing from a notice or stand in it besides, such as names and numbers of
#: clauses, before it counts as ended.
SLACK = 24
#: Words that must agree for a notice to go on at another distance.
RESUMING = 3


def split_words(text: str | None) -> list[bytes]:
    """Words in order: runs of digits, letters and characters beyond ASCII; A-Z lower-cased."""
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def _document_frequency(vocabulary: frozenset[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = defaultdict(int)
        for batch in batches:
            for text in batch.column("text"):
                counts[b""] += 1
                for word in vocabulary.intersection(split_words(text.as_py())):
                    counts[word] += 1
        words = [w.decode() for w in counts]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    return run


def _aligned(expected: list[bytes], words: list[bytes], rarity: dict[bytes, float]) -> float:
    """Rarity weight of the ``expected`` words that stand in ``words`` in order, from its first word on."""
    total, shift = 0.0, 0
    for i, word in enumerate(expected):
        if words[i + shift : i + shift + 1] != [word]:
            resumed = expected[i : i + RESUMING]
            places = (s for d in range(1, SLACK + 1) for s in (shift + d, shift - d))
            shift = next((s for s in places if i + s >= 0 and words[i + s : i + s + len(resumed)] == resumed), shift)
            if words[i + shift : i + shift + 1] != [word]:
                continue
        total += rarity[word]
    return total


class RareWordIndex:
    """Postings of template words, with their rarity."""

    #: Rarest words of a template that propose places; a key phrase always has one of them.
    PROPOSING = 2

    def __init__(self, templates: tuple[Template, ...], frequency: dict[str, int]):
        total = frequency.get("", 0)
        self.templates = templates
        self.words = [split_words(t.text) for t in templates]
        self.rarity = {w: math.log((total + 1) / (frequency.get(w.decode(), 0) + 0.5)) + 1e-3 for ws in self.words for w in ws}
        self.keys, self.banned = [], []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for k, (template, words) in enumerate(zip(templates, self.words)):
            phrase = split_words(template.key_phrase)
            self.banned.append({w.encode() for w in template.not_after})
            at = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
            self.keys.append((at, phrase))
            inside = sorted(range(at, at + len(phrase)), key=lambda i: (-self.rarity[words[i]], i))
            for i in inside[: self.PROPOSING]:
                self.postings[words[i]].append((k, i))

    def find(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """``(template, place of its key phrase, score)`` for each notice."""
        hits: dict[tuple[int, int], int] = defaultdict(int)
        for position, word in enumerate(words):
            for template, i in self.postings.get(word, ()):
                hits[template, position - i] += 1
        found = []
        for (template, begin), n in hits.items():
            at, phrase = self.keys[template]
            start = begin + at
            if n < min(self.PROPOSING, len(phrase)) or start < 0 or words[start : start + len(phrase)] != phrase:
                continue
            if start and words[start - 1] in self.banned[template]:
                continue
            expected = self.words[template]
            reach = len(expected) + SLACK * 2
            after = _aligned(expected[at:], words[start : start + reach], self.rarity)
            before = _aligned(expected[:at][::-1], words[max(0, start - reach) : start][::-1], self.rarity)
            share = (before + after) / sum(self.rarity[w] for w in expected)
            found.append((template, start, share * self.templates[template].certainty))
        return found


def _scan(templates: tuple[Template, ...], frequency: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RareWordIndex(templates, frequency)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = split_words(text.as_py())
                found = index.find(words)
                base = [(start, templates[t].label) for t, start, _ in found if templates[t].base]
                starts = [start for start, _ in base]
                rows.append(
                    {
                        "n_words": len(words),
                        "n_base": len(base),
                        "first_word": min(starts, default=None),
                        "last_word": max(starts, default=None),
                        "base_labels": ",".join(sorted({label for _, label in base})),
                        "labels": ",".join(sorted({templates[t].label for t, _, _ in found})),
                        "score": min(1.0, max((score for _, _, score in found), default=0.0)),
                    }
                )
            columns = pa.RecordBatch.from_pylist(rows, schema=RESULT)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns.columns], names=["doc_id", *RESULT.names])

    return run


RESULT = pa.schema(
    [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64())]
    + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]
)


def license_notices(
    docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document with the licence notices of its whole text.

    ``n_base``, ``first_word`` and ``last_word`` count and place the base phrases, in words from
    0; ``labels`` adds those of the longer templates. ``score`` is highest for a complete notice
    and lower for a part of one or a bare name. A document without notices, also an empty or NULL
    one, has empty labels, NULL places and score 0. Repeated rows give equal rows, and very long
    texts are read whole.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    vocabulary = frozenset(w for t in templates for w in split_words(t.text))
    counted = texts.select("text").mapInArrow(_document_frequency(vocabulary), "word string, n long")
    frequency = {row["word"]: row["n"] for row in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(
        _scan(templates, frequency),
        f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )
    return found.withColumnRenamed("doc_id", id_col)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the table ``documents``."""
    return license_notices(read_table(spark, folder, "documents"))
