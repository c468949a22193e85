"""Document quality by co-training on two views.

One classifier sees a document's text, the other its metadata. Both start from the labelled
documents. In each round, either names the unlabelled documents it is surest about, and those
join the other's training set. Both are then calibrated on labelled documents that neither
was trained on, and their calibrated log-odds are combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.staging import read_table

#: Bounds on the documents the classifiers are fitted to.
LABELLED, UNLABELLED = 20_000, 20_000
ROUNDS, NAMED = 5, 0.05
METADATA_CELLS = 64


def text_view(text: str | None) -> list[float]:
    """Shape of a text: variety, word lengths, symbols, capitals, repeated lines."""
    text = text or ""
    words, lines = text.split(), [line for line in text.split("\n") if line]
    n, chars = max(1, len(words)), max(1, len(text))
    letters = sum(map(str.isalpha, text))
    return [
        len(set(words)) / n,
        len(set(words)) / n**0.8,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        letters / chars,
        sum(map(str.isupper, text)) / max(1, letters),
        sum(map(str.isdigit, text)) / chars,
        sum(not c.isalnum() and not c.isspace() for c in text) / n,
        min(40.0, letters / n) / 10,
        len(set(lines)) / max(1, len(lines)),
        np.log1p(len(words)),
    ]


def metadata_view(source: str | None, lang: str | None, n_chars: int | None) -> list[float]:
    """Source and language as hashed cells, and the stated length."""
    cells = [0.0] * METADATA_CELLS
    for value in (f"source {source}", f"lang {lang}"):
        cells[zlib.crc32(value.encode("utf-8", "replace")) % METADATA_CELLS] = 1.0
    return [*cells, float(np.log1p(max(0, n_chars or 0)))]


class Logistic:
    """Ridge logistic regression on standardised features, by Newton steps."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0):
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-6
        x = self._with_bias(rows)
        self.weights = np.zeros(x.shape[1])
        penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
        for _ in range(15):
            chance = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            curve = (x * (chance * (1 - chance))[:, None]).T @ x + penalty
            self.weights -= np.linalg.solve(curve, x.T @ (chance - labels) + penalty @ self.weights)

    def _with_bias(self, rows: np.ndarray) -> np.ndarray:
        return np.hstack([np.clip((rows - self.mean) / self.scale, -8, 8), np.ones((len(rows), 1))])

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return self._with_bias(rows) @ self.weights


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, pools: tuple[np.ndarray, np.ndarray]) -> tuple[list[Logistic], Logistic]:
    """The two views' classifiers and the classifier that combines their log-odds."""
    aside = np.arange(len(labels)) % 4 == 0
    rows = [view[~aside] for view in views]
    known = [labels[~aside].astype(float)] * 2
    free = np.ones(len(pools[0]), bool)
    models = [Logistic(x, y) for x, y in zip(rows, known)]
    for _ in range(ROUNDS):
        for one, other in ((0, 1), (1, 0)):
            left = np.flatnonzero(free)
            count = int(NAMED * len(left) / 2)
            if not count:
                break
            order = left[np.argsort(models[one].log_odds(pools[one][left]), kind="stable")]
            share = labels.mean()
            poor, good = order[: int(2 * count * (1 - share)) or 1], order[len(order) - (int(2 * count * share) or 1) :]
            rows[other] = np.vstack([rows[other], pools[other][poor], pools[other][good]])
            known[other] = np.concatenate([known[other], np.zeros(len(poor)), np.ones(len(good))])
            free[poor] = free[good] = False
        models = [Logistic(x, y) for x, y in zip(rows, known)]
    judged = np.column_stack([m.log_odds(view[aside]) for m, view in zip(models, views)])
    return models, Logistic(judged, labels[aside].astype(float))


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    text = np.array([text_view(t.as_py()) for t in batch.column("text")], float)
    columns = (batch.column(c).to_pylist() for c in ("source", "lang", "n_chars"))
    return text, np.array([metadata_view(*row) for row in zip(*columns)], float)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            lists = [pa.array(list(view), pa.list_(pa.float64())) for view in _views(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), *lists], names=["quality", "text_view", "metadata_view"])


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``doc_id, text_score, metadata_score, score, kept`` for every row of ``docs``.

    ``docs`` has ``text, source, lang, n_chars``, any of them NULL; ``labels(doc_id, quality)``
    teaches. ``score`` is the chance of good quality, ``kept`` whether it reaches 0.5. Empty texts
    are scored like others, repeated rows alike. Without labels of both kinds every score is 0.5.
    """
    fields = docs.select(F.col(id_col).alias("doc_id"), "text", "source", "lang", F.col("n_chars").cast("long").alias("n_chars"))
    taught = labels.where("quality IS NOT NULL").groupBy(F.col(id_col).alias("doc_id")).agg(F.max("quality").cast("int").alias("quality"))
    joined = fields.join(taught, "doc_id", "left")
    known, total = joined.agg(F.count("quality"), F.count("*")).first()

    def sample(rows: DataFrame, size: int, most: int) -> list[np.ndarray]:
        luck = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < F.lit(int(1e6 * min(1.0, most / max(1, size))))
        found = rows.where(luck).select("quality", "text", "source", "lang", "n_chars").mapInArrow(
            _features, "quality int, text_view array<double>, metadata_view array<double>"
        ).limit(most).toPandas()
        return [np.array(found["quality"]), *(np.array(found[c].tolist(), float) for c in ("text_view", "metadata_view"))]

    id_type = fields.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {id_type}, text_score double, metadata_score double, score double"
    truth, *views = sample(joined.where("quality IS NOT NULL"), known, LABELLED) if known else (np.empty(0), None, None)
    if len(set(truth[::4])) < 2 or len(set(truth)) < 2:
        even = F.lit(0.5)
        return fields.select(F.col("doc_id").alias(id_col), even.alias("text_score"), even.alias("metadata_score"), even.alias("score"), F.lit(True).alias("kept"))
    pools = sample(joined.where("quality IS NULL"), total - known, UNLABELLED)[1:] if total > known else [v[:0] for v in views]
    models, combined = co_train(tuple(views), truth.astype(float), tuple(pools))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                odds = [m.log_odds(view) for m, view in zip(models, _views(batch))]
                chances = [1 / (1 + np.exp(-np.clip(o, -30, 30))) for o in (*odds, combined.log_odds(np.column_stack(odds)))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *map(pa.array, chances)], names=["doc_id", "text_score", "metadata_score", "score"]
                )

    return fields.mapInArrow(score, result).withColumnRenamed("doc_id", id_col).withColumn("kept", F.col("score") >= 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the table ``documents``, taught by ``labels``."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
