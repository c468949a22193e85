"""Word targets of sources that are decided in one group and in several."""

import random

from pyspark.sql import functions as F

from marketlake.llm import mixing


def test_long_documents_are_balanced_in_small_and_large_sources(spark):
    draw = random.Random(4)
    rows = [(k, "w " * draw.randint(5, 300), "large") for k in range(2500)] + [(k, "w " * draw.randint(5, 300), "small") for k in range(3000, 3100)]
    rows += [(5000, "w " * 20_000, "large"), (5001, "w " * 20_000, "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    for seed in range(3):
        plan = mixing.plan_mix(docs, weights=(3, 0.2), seed=seed)
        sums = plan.groupBy("source_size").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
        assert len(sums) == 2 and all(abs(r.taken - r.target) <= 20 for r in sums), sums
