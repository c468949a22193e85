"""Toxicity scores that see through disguised spelling.

A reader takes ``1d10t``, ``i d i o t`` and ``idiooot`` for the same word. Each disguised word is a
lattice of readings: look-alike characters stand for letters, separators may be dropped or end
a word, repeats may be shortened. The most likely reading under a character language model of the
whole corpus is found by Viterbi decoding. The restored words then go to a logistic regression
on word presence, fitted to labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.staging import ROW_KEY, RunFolder, read_table, with_row_key

#: Letters that a character is read as.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
#: Characters that hide one letter, or separate letters.
MASKS, SEPARATORS = "*#%?", ".-_*~'/\\"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Log-probability of reading a character as another letter, a mask as a letter, a separator or a repeat as nothing,
#: a separator as the end of a word.
READ_AS, UNMASK, DROP, SPLIT = -0.5, -2.0, -0.5, -1.5
#: More than three masks in a row are a line, not letters.
LINE = re.compile(r"(?:[*#%?][\s.\-_~]*){4,}")

ORDER = 4
SYMBOLS = 28  # word boundary, a to z, any other letter
#: Labelled documents of each kind, at most, that the classifier is fitted to.
TRAINING_DOCUMENTS = 10_000

_WORD = re.compile(r"[^\W\d_]+")
_SPACED = re.compile(r"(?<![^\s])(?:[^\s][ .\-_*~]{1,3}){3,}[^\s](?![^\s.,!?;:])")
_REPEATED = re.compile(r"([^\W\d_])\1\1")

_CODES = np.zeros(256, np.int64)
_CODES[128:] = SYMBOLS - 1
for _k, _letter in enumerate(LETTERS, 1):
    _CODES[ord(_letter)] = _CODES[ord(_letter.upper())] = _k


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SYMBOLS**ORDER, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            text = "   ".join(t for t in batch.column("text").slice(at, 200).to_pylist() if t)
            codes = _CODES[np.frombuffer(f"   {text}   ".encode("utf-8", "replace"), np.uint8)]
            grams = np.zeros(max(0, len(codes) - ORDER + 1), np.int64)
            for k in range(ORDER):
                grams = grams * SYMBOLS + codes[k : len(codes) - ORDER + 1 + k]
            counts += np.bincount(grams, minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["gram", "n"])


def character_model(texts: DataFrame) -> np.ndarray:
    """Log-probability of a character after three others, from all of ``texts(text)``.

    Counts are summed by Spark; the table has 28**4 cells at most, whatever the corpus.
    """
    rows = texts.mapInArrow(_count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SYMBOLS**ORDER)
    counts[rows["gram"].to_numpy(np.int64)] = rows["n"]
    chances = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        table = counts.reshape(-1, SYMBOLS**order).sum(axis=0).reshape(-1, SYMBOLS)
        shorter = np.tile(chances.reshape(-1, SYMBOLS), (len(table) // max(1, chances.size // SYMBOLS), 1))
        chances = (table + 5 * shorter) / (table.sum(axis=1, keepdims=True) + 5)
    return np.log(chances).astype(np.float32).reshape(-1)


def restore_words(run: str, model: np.ndarray) -> list[str]:
    """The likeliest reading of a disguised word, or of several spelt out in one run, lower case.

    Every state that can be reached is kept, a state being the last three letters.
    """
    # A path is its score, its last symbol and a link to the path before, so that long runs take linear time.
    paths: dict[tuple, tuple[float, str, tuple | None]] = {(0,) * (ORDER - 1): (0.0, "", None)}
    for char in run.lower():
        readings = [(letter, READ_AS) for letter in LOOKALIKES.get(char, "")]
        if char.isalpha() and char not in LOOKALIKES:
            readings.append((char, 0.0))
        if char in MASKS:
            readings += [(letter, UNMASK) for letter in LETTERS]
        droppable = char in SEPARATORS or char.isspace() or not readings
        if droppable:
            readings.append((" ", SPLIT))
        reached: dict[tuple, tuple[float, str, tuple | None]] = {}
        for state, path in paths.items():
            score, last, _ = path
            if droppable or any(letter == last for letter, _ in readings):
                total = score + DROP
                if state not in reached or total > reached[state][0]:
                    reached[state] = (total, *path[1:])
            cell = ((state[0] * SYMBOLS + state[1]) * SYMBOLS + state[2]) * SYMBOLS
            for letter, cost in readings:
                code = 0 if letter == " " else ord(letter) - 96 if letter in LETTERS else SYMBOLS - 1
                total = score + cost + float(model[cell + code])
                onward = (state[1], state[2], code)
                if onward not in reached or total > reached[onward][0]:
                    reached[onward] = (total, letter, path)
        paths = reached
    ends = ((path[0] + float(model[((s[0] * SYMBOLS + s[1]) * SYMBOLS + s[2]) * SYMBOLS]), path) for s, path in paths.items())
    path, letters = max(ends, key=lambda end: end[0])[1], []
    while path:
        letters.append(path[1])
        path = path[2]
    return "".join(reversed(letters)).split()


class Restorer:
    """Finds a text's words, disguised ones restored; remembers recent readings.

    Of the ``wanted`` words, also those that a single space cuts in two are found, where the whole
    word is likelier than its halves.
    """

    def __init__(self, model: np.ndarray, wanted: Iterable[str] = ()):
        self._restore = lru_cache(maxsize=100_000)(lambda run: restore_words(run, model))
        halves = ((w[:k], w[k:]) for w in wanted for k in range(1, len(w)))
        self._halves = {h for h in halves if self._restore(" ".join(h)) == ["".join(h)]}

    def words(self, text: str | None) -> set[str]:
        text = (text or "").lower()
        order = text.split()
        tokens = {t.strip(".,;:\"()[]&?!*#%") for t in set(order)}
        disguised = {t for t in tokens if not t.isalpha() and any(map(str.isalpha, t))}
        if _REPEATED.search(text):
            disguised |= {t for t in tokens if _REPEATED.search(t)}
        disguised |= {m.group() for m in _SPACED.finditer(text)}
        found = set(_WORD.findall(text))
        for run in disguised:
            for part in LINE.split(run):
                if part and not part.isspace():
                    found.update(self._restore(part))
        if self._halves:
            found.update(a + b for a, b in self._halves.intersection(zip(order, order[1:])))
        return found


def _presence(model) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model.value)
        for batch in batches:
            words = [sorted(restorer.words(t.as_py())) for t in batch.column("text")]
            kept = [batch.column(c) for c in ("toxic", "same")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(words, pa.list_(pa.string()))], names=["toxic", "same", "words"])

    return run


def _placed(places: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[places[w] for w in words if w in places] for words in batch.column("words").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))], names=["toxic", "places"])

    return run


def fit_words(documents: list[np.ndarray], toxic: np.ndarray, n_words: int, rounds: int = 400) -> np.ndarray:
    """Weights of a logistic regression on word presence, the bias last. A text without known words counts as clean."""
    rows = np.repeat(np.arange(len(documents)), [len(d) + 1 for d in documents])
    columns = np.concatenate([np.append(d, n_words) for d in documents]).astype(np.int64)
    weights, speed = np.zeros(n_words + 1), np.full(n_words + 1, 1e-8)
    share = np.where(toxic > 0, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum()))
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(np.bincount(rows, weights[columns], len(documents)), -30, 30)))
        slope = np.bincount(columns, ((chance - toxic) * share)[rows], n_words + 1) + 1e-5 * weights
        slope[-1] += 0.05 / (1 + np.exp(-weights[-1]))
        speed += slope**2
        weights -= 0.5 * slope / np.sqrt(speed)
    return weights


def labelled_sample(labels: DataFrame) -> DataFrame:
    """``doc_id, toxic``: at most ``TRAINING_DOCUMENTS`` ids of each label, by hash."""
    kinds = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    pick = lambda toxic: kinds.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    return pick(1).unionByName(pick(0))


def learn_toxic_words(texts: DataFrame, labels: DataFrame, model) -> dict[str, float]:
    """Word weights from ``texts(doc_id, text)`` and ``labels(doc_id, toxic)``; the empty word carries the bias.

    A bounded sample of labelled ids goes to the texts, which stay where they are. Words are
    chosen by how clearly their presence goes with the label, each distinct text counting once.
    """
    folder = RunFolder(texts.sparkSession, "toxicity")
    sample = F.broadcast(folder.write(labelled_sample(labels), "sample"))
    read = texts.join(sample, "doc_id").select("toxic", F.xxhash64("text").alias("same"), "text")
    present = read.mapInArrow(_presence(model), "toxic int, same long, words array<string>").dropDuplicates(["same"])
    present = folder.write(present, "words")
    totals = present.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not totals[1] or totals[1] == totals[0]:
        return {"": 8.0 if totals[1] else -8.0}
    toxic_share = totals[1] / totals[0]
    word = present.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("bad")
    )
    expected = F.col("n") * F.lit(toxic_share)
    clear = (F.col("bad") - expected) / F.sqrt(expected * F.lit(1 - toxic_share) + 1)
    places = {row["word"]: k for k, row in enumerate(word.where("n >= 5").where(F.abs(clear) >= 5).select("word").orderBy("word").collect())}
    rows = present.mapInArrow(_placed(places), "toxic int, places array<int>").collect()
    documents = [np.array(row["places"], np.int64) for row in rows]
    weights = fit_words(documents, np.array([row["toxic"] for row in rows], float), len(places))
    return {"": float(weights[-1])} | {w: float(weights[k]) for w, k in places.items()}


def _score(model, weights: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, known = weights[""], {w: x for w, x in weights.items() if w}
        restorer = Restorer(model.value, [w for w, x in known.items() if x > 0])
        for batch in batches:
            sums = np.array([bias + sum(known[w] for w in known.keys() & restorer.words(t.as_py())) for t in batch.column("text")])
            scores = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            kept = [batch.column(k) for k in range(batch.num_columns) if batch.schema.names[k] != "text"]
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(scores, pa.float64())], names=[*names, "score"])

    return run


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a fifth of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, held_out, score, predicted`` and the row key, one row per document.

    ``labels(doc_id, toxic)`` teaches the model, except for held-out ids and NULL labels. The
    score uses the text alone; NULL and empty texts get the score of a text without known
    words. Repeated rows get equal scores; an unlabelled corpus is scored as not toxic.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    model = spark.sparkContext.broadcast(character_model(texts.select("text")))
    taught = labels.select(F.col(id_col).alias("doc_id"), "toxic").where(~held_out(F.col("doc_id")))
    weights = learn_toxic_words(texts, taught, model)
    keyed = with_row_key(texts, "doc_id", "text").select("doc_id", *ROW_KEY, "text")
    id_type = keyed.schema["doc_id"].dataType.simpleString()
    scored = keyed.mapInArrow(_score(model, weights), f"doc_id {id_type}, {ROW_KEY[0]} long, {ROW_KEY[1]} long, score double")
    return scored.select(
        F.col("doc_id").alias(id_col), held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), *ROW_KEY,
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those predicted toxic, columns unchanged."""
    toxic = toxicity_scores(docs, labels, id_col, text_col).where("predicted = 1").select(*ROW_KEY).distinct()
    return with_row_key(docs, id_col, text_col).join(toxic, ROW_KEY, "left_anti").drop(*ROW_KEY)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the table ``documents``, taught by ``labels``."""
    return toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).drop(*ROW_KEY)
