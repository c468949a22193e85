"""Secrets are found by their look, also where nothing names them."""

import base64
import hashlib
import random

from pyspark.sql import functions as F

from marketlake.llm import secrets


def passage(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(n))


def _key(k: int) -> str:
    """A key made up for the test."""
    digest = hashlib.sha256(f"made up {k}".encode()).digest()
    return hashlib.sha1(digest).hexdigest() if k % 2 else base64.b64encode(digest[:24]).decode()


def _found(spark, rows):
    candidates = secrets.secret_candidates(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    return secrets.find_secrets(candidates, candidates.withColumn("secret", F.col("assigned"))).collect()


def test_secrets_that_nothing_names_are_found_and_plain_runs_are_not(spark):
    named = [(k, f'{passage(k, 12)} token = "{_key(k)}" {passage(k + 1, 12)}', "a") for k in range(200)]
    unnamed = [(k, f"{passage(k, 12)} {_key(k)} {passage(k + 1, 12)}", "a") for k in range(1000, 1060)]
    plain = []
    for k in range(2000, 2200):
        first, second, third = passage(k, 3).split()
        runs = (f"{first}.{second}.{k}@mail.example.com", f"{first}_{second}_{third}_total_count", f"{k}{k * 7919:012d}{k}")
        plain.append((k, f"{passage(k, 12)} {runs[k % 3]} {passage(k + 1, 12)}", "a"))
    odd = [(9000, None, None), (9001, "", "a"), (9002, f"{passage(3, 30_000)} {_key(9002)}", None), *unnamed[:1]]
    found = _found(spark, named + unnamed + plain + odd)
    texts = {(r.doc_id, r.candidate) for r in found}
    assert sum((k, _key(k)) in texts for k in range(200)) >= 195
    assert sum((k, _key(k)) in texts for k in range(1000, 1060)) >= 57
    assert sum(r.doc_id in range(2000, 2200) for r in found) <= 4
    assert (9002, _key(9002)) in texts and all(0.5 <= r.score <= 1 for r in found)
    assert sum(r.doc_id == 1000 for r in found) in (0, 2)


def test_findings_of_one_kind_decide_for_all(spark):
    key = _key(1)
    assert [r.candidate for r in _found(spark, [(1, f"secret: {key}", "a"), (2, None, None)])] == [key]
    assert _found(spark, [(1, f"see {key} there", "a")]) == []
