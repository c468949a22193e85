"""Data-quality checks against independent DuckDB statements on the sample and odd tables."""

import pytest


def test_city_key_folds_case_accents_padding_and_suffix(spark):
    from marketlake.functions.text import city_key

    # Made-up city spellings: composed and decomposed accents, case, padding, state suffix.
    names = ["São Paulo", "São  Paulo ", "SAO PAULO", " sao paulo / sp", "sao paulo"]
    df = spark.createDataFrame([(n,) for n in names], "c string")
    assert {r[0] for r in df.select(city_key("c")).collect()} == {"sao paulo"}
