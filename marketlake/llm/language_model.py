"""Log-likelihoods of whole documents under a recurrent language model of the corpus.

Words are counted over all training documents. The most frequent ones get numbers that the
network predicts; any other word is predicted as such and then by its share of those words. The
network learns from every training document once, in rounds: each task takes its documents of the
round, starting from the same weights as all others, and the results are averaged.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.recurrent_model import OTHER, WORDS, Learner, first_weights, log_likelihoods
from marketlake.llm.staging import RunFolder, read_table

#: The training documents are dealt over so many rounds.
ROUNDS = 3
#: Words with at least this part of all counts are known to every task; there can't be more of them.
KNOWN_WORDS = 1 << 17
#: Words a task counts, or documents' words it learns from or scores, before it goes on to the next.
COUNTED_WORDS, LEARNED_WORDS, SCORED_WORDS = 500_000, 1_000_000, 1_000_000
#: Bytes of one text that are split at once.
SPLIT_BYTES = 1 << 20
#: Results averaged by one task, and numbers in one row of weights.
AVERAGED, ROW_WEIGHTS = 32, 65_536

_SPACE = re.compile(rb"[\t-\r ]")
#: Ends every document. No word is empty.
END = b""


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """Lower-cased words of a text, some at a time, then its end."""
    at = 0
    while at < len(text):
        gap = _SPACE.search(text, at + SPLIT_BYTES) if len(text) > at + SPLIT_BYTES else None
        to = gap.start() if gap else len(text)
        yield text[at:to].lower().split()
        at = to
    yield [END]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def rows() -> Iterator[pa.RecordBatch]:
        words, n = pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())
        for at in range(0, len(words), 100_000):
            yield pa.RecordBatch.from_arrays([words.slice(at, 100_000), n.slice(at, 100_000)], names=["word", "n"])
        counts.clear()

    for batch in batches:
        for text in batch.column("text").cast(pa.binary()):
            for words in words_of(text.as_py()):
                counts.update(words)
            if len(counts) >= COUNTED_WORDS:
                yield from rows()
    yield from rows()


class _Places(dict):
    """Places of known words; -1 for any other."""

    def __missing__(self, word: bytes) -> int:
        return -1


def _numbers(places: np.ndarray) -> np.ndarray:
    return np.where((places < 0) | (places >= WORDS), OTHER, places)


def _train(known, weights, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, docs, waiting, size = _Places(known.value), [], 0, 0
    learner = Learner(weights.value)
    for batch in batches:
        for text in batch.column("text").cast(pa.binary()):
            parts = [np.fromiter(map(places.__getitem__, words), np.int64, len(words)) for words in words_of(text.as_py())]
            docs.append(_numbers(np.concatenate(parts)))
            waiting += len(docs[-1])
            if waiting >= LEARNED_WORDS:
                learner.learn(docs)
                docs, waiting, size = [], 0, size + waiting
    if docs:
        learner.learn(docs)
        size += waiting
    if size:
        flat = np.concatenate([v.ravel() for v in learner.weights.values()])
        rows = [flat[at : at + ROW_WEIGHTS] for at in range(0, len(flat), ROW_WEIGHTS)]
        task = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([task] * len(rows), pa.int64()), pa.array(range(len(rows)), pa.int32()),
                pa.array([float(size)] * len(rows)), pa.array(rows, pa.list_(pa.float32())),
            ],
            names=["task", "part", "size", "weights"],
        )


def _average(group: pd.DataFrame) -> pd.DataFrame:
    size = group["size"].sum()
    mean = sum(w * (s / size) for w, s in zip(group["weights"], group["size"]))
    return pd.DataFrame({"task": [group["task"].iloc[0] // AVERAGED], "part": [group["part"].iloc[0]], "size": [size], "weights": [mean.astype(np.float32)]})


def _trained(docs: DataFrame, known, weights: dict, round_: int, folder: RunFolder) -> dict:
    """Weights after one round: tasks' results, averaged in a tree."""
    spark = docs.sparkSession
    schema = "task long, part int, size double, weights array<float>"
    sent = spark.sparkContext.broadcast(weights)
    results = folder.write(docs.select("text").mapInArrow(partial(_train, known, sent), schema), f"round_{round_}")
    tasks = (results.agg(F.max("task")).first()[0] or 0) + 1
    while True:
        results = results.groupBy("part", F.floor(F.col("task") / AVERAGED)).applyInPandas(_average, schema)
        tasks = -(-tasks // AVERAGED)
        if tasks == 1:
            break
    rows = results.orderBy("part").collect()
    folder.drop(f"round_{round_}")
    if not rows:
        return weights
    flat = np.concatenate([np.array(r["weights"], np.float32) for r in rows])
    sizes = np.cumsum([v.size for v in weights.values()])[:-1]
    return {k: x.reshape(v.shape) for (k, v), x in zip(weights.items(), np.split(flat, sizes))}


def _score(known, logs, weights, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, log_counts = _Places(known.value), logs.value
    waiting: list[tuple] = []
    docs: list[np.ndarray] = []

    def rows() -> pa.RecordBatch:
        ids, held_out, *numbers, unknown = zip(*waiting)
        columns = [pa.array(ids, id_type), pa.array(held_out), *map(pa.array, numbers), pa.array(log_likelihoods(weights.value, docs)), pa.array(unknown, pa.list_(pa.string()))]
        waiting.clear()
        docs.clear()
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "held_out", "n_tokens", "n_known", "n_other", "known", "known_other", "model", "unknown"])

    size = 0
    for batch in batches:
        id_type = batch.schema.field("doc_id").type
        for doc_id, held_out, text in zip(batch.column("doc_id"), batch.column("held_out"), batch.column("text").cast(pa.binary())):
            parts, unknown = [], []
            for words in words_of(text.as_py()):
                parts.append(np.fromiter(map(places.__getitem__, words), np.int64, len(words)))
                unknown += [words[k] for k in np.flatnonzero(parts[-1] < 0)]
            found = np.concatenate(parts)
            numbers = _numbers(found)
            counted = np.where(found < 0, 0.0, log_counts[found])
            other = numbers == OTHER
            waiting.append((doc_id.as_py(), held_out.as_py(), len(found), len(found) - len(unknown), int(other.sum()), counted.sum(), counted[other].sum(), unknown))
            docs.append(numbers)
            size += len(found)
            if size >= SCORED_WORDS:
                yield rows()
                size = 0
    if waiting:
        yield rows()


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its log10-probability under the model, and under word counts alone.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Documents
    that are ``held_out`` teach nothing. Words are what stands between white space, A to Z
    lower-cased; each document ends with an end token. ``base_score`` gives each word its smoothed
    share of the training words. A NULL text is an empty one, which has only its end; a NULL
    ``held_out`` counts as false; repeated rows are rows of their own. Long texts are scored
    whole, with the network's state carried through. With nothing to learn from, all words are
    equally unknown.
    """
    spark, folder = docs.sparkSession, RunFolder(docs.sparkSession, "language-model")
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    taught = texts.where(~F.col("held_out"))
    counts = taught.select("text").mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = folder.write(counts, "words")
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    often = F.col("n") * KNOWN_WORDS >= total
    table = sorted(((r["n"], r["word"].encode()) for r in counts.where(often | (F.col("word") == "")).collect()), key=lambda x: (-x[0], x[1]))
    numbers = np.array([n for n, _ in table], np.float64)
    known = spark.sparkContext.broadcast({word: place for place, (_, word) in enumerate(table)})
    logs = spark.sparkContext.broadcast(np.log10(np.append(numbers, 0) + 1))
    predicted = numbers[:WORDS]
    weights = first_weights(predicted, total - predicted.sum())
    for round_ in range(ROUNDS):
        share = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(ROUNDS)) == round_
        weights = _trained(taught.where(share), known, weights, round_, folder)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, n_other long, "
        "known double, known_other double, model double, unknown array<string>"
    )
    model = spark.sparkContext.broadcast(weights)
    scored = folder.write(texts.mapInArrow(partial(_score, known, logs, model), schema).withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = (
        scored.select("row", F.explode("unknown").alias("word"))
        .join(counts.where(~often & (F.col("word") != "")), "word")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare"))
    )
    count, log_rare = F.coalesce("n_rare", F.lit(0)), F.coalesce("rare", F.lit(0.0))
    words, others = math.log10(total + different + 1), math.log10(total - predicted.sum() + different - len(predicted) + 1)
    return (
        scored.drop("unknown")
        .join(rare, "row", "left")
        .select(
            F.col("doc_id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + count).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("known") + log_rare - F.col("n_tokens") * words).alias("base_score"),
            (F.col("model") / math.log(10) + F.col("known_other") + log_rare - F.col("n_other") * others).alias("score"),
        )
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of ``documents``; a seventh of them, by a checksum of the id, is held out."""
    docs = read_table(spark, folder, "documents")
    return score_documents(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
