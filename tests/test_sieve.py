"""Test the Bloom filter used to pre-filter rows before a shuffle."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from farehouse.operators.scratch import Scratch
from farehouse.operators.sieve import Sieve


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark):
    bloom_filter = Sieve.of(spark.range(400_000))
    assert bloom_filter.bitmap.count() <= 400_000 / 16
    candidates_df, unmatched_df = bloom_filter.split(spark.range(800_000), "id")
    candidate_count = candidates_df.count()
    assert unmatched_df.agg(F.min("id") >= 400_000, count("*")).first() == (
        True,
        800_000 - candidate_count,
    )
    assert candidate_count < 400_000 * 1.03


def test_bloom_filter_matches_duplicate_null_nan_and_signed_zero_keys(spark):
    edge_cases_df = spark.createDataFrame(
        [(x,) for x in (None, None, 0.0, -0.0, float("nan"), -float("nan"))], "x double"
    )
    df = (
        spark.range(1, 150_000)
        .select(col("id").cast("double").alias("x"))
        .union(edge_cases_df)
    )
    with Scratch() as scratch:
        candidates_df, _ = Sieve.of_repeated(df, scratch).split(df, "x")
        assert sorted(str(x) for (x,) in candidates_df.collect()) == [
            "-0.0",
            "0.0",
            "None",
            "None",
            "nan",
            "nan",
        ]
