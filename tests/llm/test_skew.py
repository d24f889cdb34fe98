"""Tests for data skew, where duplicates of a single row dominate a table."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col

from farehouse.llm.frames import split_by_candidate_keys
from farehouse.llm.jaccard_join import drop_near_duplicates
from farehouse.llm.passages import remove_duplicate_passages
from tests.compare import get_physical_plan
from tests.llm.corpus import create_documents_df, generate_words

REPEATS = 500


def test_deduplicates_before_shuffle_and_keeps_blank_rows_with_same_id(spark):
    rng = random.Random(1)
    hot_text, null_id_text = (" ".join(generate_words(rng, 40)) for _ in range(2))
    blank_rows = [(1, None), (1, ""), (1, " \t\n\v\f\r"), (None, None)] * 3
    rows = [
        (1, hot_text),
        (2, hot_text),
        (None, null_id_text),
        (3, "\N{NO-BREAK SPACE}"),
    ] * REPEATS + blank_rows

    deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows))
    assert re.search(
        r"WindowGroupLimit .*Partial|row_number\(\), 1, Partial",
        get_physical_plan(deduplicated_df),
    )
    expected = [
        (1, hot_text),
        (None, null_id_text),
        (3, "\N{NO-BREAK SPACE}"),
        *blank_rows,
    ]
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected)


def test_removes_same_full_passage_from_every_duplicate_row(spark):
    rng = random.Random(2)
    passage = generate_words(rng, 70)
    before = generate_words(rng, 90)
    after = generate_words(rng, 90)
    original = " ".join(passage)
    text_with_quote = " ".join(before + passage + after)

    cleaned_df = remove_duplicate_passages(
        create_documents_df(spark, [(1, original)] + [(2, text_with_quote)] * REPEATS)
    )
    row_counts = Counter(
        (row.doc_id, row.text, row.n_removed_words) for row in cleaned_df.collect()
    )
    assert row_counts == {
        (1, original, 0): 1,
        (2, " ".join(before + after), 70): REPEATS,
    }


def test_split_by_candidate_keys_keeps_rows_with_false_or_null_condition(spark):
    df = spark.createDataFrame(
        [(1, True), (1, False), (1, None), (2, True)], "id long, wanted boolean"
    )
    candidates_df, remaining_df = split_by_candidate_keys(
        df, col("id"), df.where("id = 1").select("id"), only=col("wanted")
    )
    assert list(map(tuple, candidates_df.collect())) == [(1, True)]
    assert Counter(map(tuple, remaining_df.collect())) == Counter(
        [(1, False), (1, None), (2, True)]
    )
