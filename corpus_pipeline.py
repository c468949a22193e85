"""From raw documents to training tokens: five stages over whole tables.

Each stage reads what its predecessor kept. Between stages the documents are stored as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm.decontamination import drop_leaks
from marketlake.llm.mixing import mix_documents
from marketlake.llm.near_duplicates import drop_near_duplicates
from marketlake.llm.staging import RunFolder, read_table
from marketlake.llm.token_tables import TOKENIZER_FILE, read_token_table, write_token_table
from marketlake.llm.toxicity import drop_toxic

#: Documents count as near copies from this similarity on, in percent.
NEAR_COPY_PERCENT = 80


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents not predicted toxic; ``labels`` teaches the classifier."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, percent=NEAR_COPY_PERCENT)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without questions of ``benchmark``, re-parameterised ones included."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target shares."""
    return mix_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, start, token_ids`` as read from the written token table."""
    path = f"{RunFolder(spark, 'pipeline-tokens').root}/documents"
    write_token_table(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_table(spark, path)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
    ("token output", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    folder = RunFolder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES[:-1], 1):
        docs = folder.write(stage(spark, docs, sf_dir), f"stage_{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
