"""Find secrets in documents, with a random forest that weeds out false positives.

Every long unbroken run of key characters is a candidate, and so is any value that the text names
a token, key or password; most long runs are words, addresses or numbers. The forest looks at a
candidate's length, its character transitions, how much of it the document's own words cover,
where the document comes from, and the words around it.

It is trained on findings known to be secrets. The other candidates are not taken for harmless,
as secrets that nobody has labelled are among them: the forest learns how likely a candidate is
to be labelled, and what known secrets get on average is the mark that others are held against.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.staging import RunFolder, read_table

#: Shortest candidate that nothing names.
SHORTEST = 16
#: Bound on the known secrets, and on the other candidates, that a forest is trained on.
TRAINING_FINDINGS = 25_000
#: Known secrets and others that each half of the findings needs to be judged by the other half.
FEWEST = 5
PATH_CELLS = 16

_CANDIDATE = re.compile(rf"[A-Za-z0-9+/=_\-.@]{{{SHORTEST},}}")
_NAME = r"(?<![^\W_])(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)"
_ASSIGNED = re.compile(rf"(?i)[\w-]*{_NAME}\W{{0,4}}$")
#: A name and "=" that a candidate starts with; "=" at the end of a candidate is padding.
_LEADING_NAME = re.compile(r"[^=]+=(?=[^=])")
#: A named value: in quotes, right after "=", or up to the end of the line.
_NAMED = re.compile(
    rf"""(?i){_NAME}["']?[ \t]*(?:=>|:=|[:=])[ \t]*(?:(?P<quote>["'])(?P<quoted>[^\s"']+)(?P=quote)"""
    r"""|(?!(?:none|null|true|false)\b)(?:(?<==)(?P<direct>[^\s"',;&()]+)(?=[\s,;&)]|$)|(?P<line>[^\s"',;()]+)(?=[ \t]*[,;]?[ \t]*(?:[\r\n]|$))))"""
)
_WORD = re.compile(r"[^\W\d_]+")


def _kind(char: str) -> int:
    return 0 if char.isdigit() else 1 if char.islower() else 2 if char.isupper() else 3


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of each candidate in ``text``, in order."""
    long, unsplit = [], []
    for m in _CANDIDATE.finditer(text):
        name = _LEADING_NAME.match(m.group())
        if name and len(m.group()) - name.end() < SHORTEST:
            unsplit.append(m.span())
        else:
            long.append((m.start() + (name.end() if name else 0), m.end()))
    spans = list(long)
    for others in ([m.span(m.lastgroup) for m in _NAMED.finditer(text)], unsplit):
        taken = {k for start, end in spans for k in range(start, end)} if others else set()
        spans += [(start, end) for start, end in others if taken.isdisjoint(range(start, end))]
    return sorted(spans)


def candidate_features(candidate: str, words: set[str], path: str | None, before: str, after: str) -> list[float]:
    """What the forest sees of a candidate; ``words`` are the document's other words.

    A name such as "token" right before the candidate is left out, and so are quotes and "=".
    """
    n = len(candidate)
    kinds = [_kind(c) for c in candidate]
    moves = Counter(zip(kinds, kinds[1:]))
    parts = [w.lower() for w in _WORD.findall(candidate)]
    near = _WORD.findall(_ASSIGNED.sub("", before))[-2:] + _WORD.findall(after)[:2]
    cells = [0.0] * PATH_CELLS
    cells[zlib.crc32((path or "").encode("utf-8", "replace")) % PATH_CELLS] = 1.0
    return [
        float(n),
        -sum(c / n * math.log2(c / n) for c in Counter(candidate).values()),
        *(moves[a, b] / max(1, n - 1) for a in range(4) for b in range(4)),
        sum(len(w) for w in parts if len(w) > 1 and w in words) / n,
        float(max(map(len, parts), default=0)) / n,
        sum(map(len, near)) / max(1, len(near)),
        *cells,
    ]


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("place", pa.int64()), ("start", pa.int64()), ("candidate", pa.string()), ("assigned", pa.bool_()), ("features", pa.list_(pa.float64()))]
    )
    for batch in batches:
        rows = []
        for place, (text, path) in enumerate(zip(batch.column("text").to_pylist(), batch.column("path").to_pylist())):
            spans = candidate_spans(text or "")
            ends = [0, *(end for _, end in spans)]
            others = " ".join(text[end:start] for end, (start, _) in zip(ends, [*spans, (len(text), 0)])) if spans else ""
            words = {w.lower() for w in _WORD.findall(others)}
            for start, end in spans:
                before, after = text[max(0, start - 40) : start], text[end : end + 40]
                features = candidate_features(text[start:end], words, path, before, after)
                rows.append({"place": place, "start": start, "candidate": text[start:end], "assigned": bool(_ASSIGNED.search(before)), "features": features})
        table = pa.RecordBatch.from_pylist(rows, schema=schema)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(table.column("place")), *table.columns[1:]], names=["doc_id", *schema.names[1:]])


def secret_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """``doc_id, start, candidate, assigned, features`` for each candidate of every document.

    ``assigned`` tells whether the text names the candidate a token, key or password.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(path_col).cast("string").alias("path"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_candidates, f"doc_id {id_type}, start long, candidate string, assigned boolean, features array<double>")


def find_secrets(candidates: DataFrame, findings: DataFrame) -> DataFrame:
    """``doc_id, start, candidate, score`` of the candidates that look like known secrets.

    ``findings(features, secret)`` are candidates with ``secret`` true where they are known to be
    secrets; false and NULL both mean that nobody has said so. ``score`` is the chance of being
    labelled over the mean chance of known secrets, at most 1; candidates from 0.5 on are
    returned. Findings are split in halves by hash, and each half is judged by the forest trained
    on the other, so that no candidate is held to its own label; with fewer than ``FEWEST`` of a
    kind in a half, one forest judges all. Documents without candidates have no row, so have NULL
    and empty texts; repeated rows are judged alike, and a text's length does not matter. With
    findings of one kind only, that kind is the answer for all.
    """
    half = F.pmod(F.xxhash64("features"), F.lit(2)).cast("int")
    known = findings.select("features", F.coalesce(F.col("secret"), F.lit(False)).cast("double").alias("label"), half.alias("half"))
    sizes = {(r.half, r.label): r["count"] for r in known.groupBy("half", "label").count().collect()}
    true, other = (sum(n for (_, label), n in sizes.items() if label == kind) for kind in (1.0, 0.0))
    columns = ["doc_id", "start", "candidate"]
    if not (true and other):
        return candidates.where(F.lit(bool(true))).select(*columns, F.lit(1.0).alias("score"))
    taken, taken_others = min(1.0, TRAINING_FINDINGS / true), min(1.0, TRAINING_FINDINGS / other)
    luck = F.pmod(F.xxhash64("features", F.lit("training")), F.lit(1_000_000)) / 1e6
    sample = known.where(luck < F.when(F.col("label") == 1, taken).otherwise(taken_others)).withColumn("seen", array_to_vector("features"))
    split = all(sizes.get((h, label), 0) >= FEWEST for h in (0, 1) for label in (0.0, 1.0))
    grower = RandomForestClassifier(featuresCol="seen", labelCol="label", numTrees=40, maxDepth=8, seed=7)
    forests = [grower.fit(sample.where(F.col("half") != h) if split else sample) for h in ((0, 1) if split else (None,))]

    def chances(rows: DataFrame) -> DataFrame:
        """``rows`` with the chance of being labelled, freed of the sampling rates."""
        judged = None
        for h, forest in enumerate(forests):
            part = forest.transform((rows.where(half == h) if split else rows).withColumn("seen", array_to_vector("features")))
            judged = part if judged is None else judged.unionByName(part)
        said = vector_to_array("probability")[1]
        return judged.withColumn("chance", said * taken_others / (said * taken_others + (1 - said) * taken))

    long = F.when(F.col("features")[0] >= SHORTEST, F.col("chance"))
    usual = chances(known.where("label = 1").select("features")).agg(F.coalesce(F.avg(long), F.avg("chance"))).first()[0]
    score = F.least(F.lit(1.0), F.col("chance") / F.lit(max(usual, 1e-9)))
    return chances(candidates).withColumn("score", score).where("score >= 0.5").select(*columns, "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in ``documents``; candidates that the text itself names as secrets are the known ones.

    What names a candidate is hidden from the forest, which so learns the look of secrets and
    also finds those that nothing names.
    """
    candidates = RunFolder(spark, "secrets").write(secret_candidates(read_table(spark, folder, "documents")), "candidates")
    return find_secrets(candidates, candidates.withColumn("secret", F.col("assigned")))
