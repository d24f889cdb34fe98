import random
from statistics import fmean

import pytest
from pyspark.sql.functions import lit

from farehouse.llm.fingerprints import Fingerprinter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    jaccard,
    generate_words,
    shingle_set,
)


@pytest.mark.parametrize(
    "prints",
    [
        Fingerprinter(),
        Fingerprinter(bins=1024, bits=1),
        Fingerprinter(bins=200, bits=8),
    ],
)
def test_similarity_is_unbiased_jaccard_estimate_for_short_and_long_texts(
    spark, prints
):
    rng, pairs = random.Random(3), []
    for length in (8, 20, 2000):
        for _ in range(60):
            words = generate_words(rng, length)
            prefix_length = rng.randint(0, length)
            pairs.append(
                (
                    length,
                    " ".join(words),
                    " ".join(
                        words[:prefix_length]
                        + generate_words(rng, length - prefix_length)
                    ),
                )
            )
    df = spark.createDataFrame(pairs, "length int, one string, other string")
    df = df.withColumns(
        {"a": prints.fingerprint("one"), "b": prints.fingerprint("other")}
    )
    errors_by_length = {}
    for row in df.withColumn("likeness", prints.likeness("a", "b")).collect():
        assert len(row.a) * 8 == prints.bins * prints.bits and 0 <= row.likeness <= 1
        errors_by_length.setdefault(row.length, []).append(
            row.likeness - jaccard(shingle_set(row.one), shingle_set(row.other))
        )
    for errors in errors_by_length.values():
        assert abs(fmean(errors)) < 0.025 and fmean(map(abs, errors)) < 0.04


def test_equal_shingle_sets_have_equal_fingerprints_in_any_batch(spark):
    texts = EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1] + ["word " * 200_000]
    fingerprinter = Fingerprinter()
    docs = create_documents_df(spark, [(None, text) for text in texts]).withColumn(
        "fingerprint", lit("mine")
    )
    rows = fingerprinter.with_fingerprints(docs).collect()
    result = [
        (frozenset(shingle_set(row.text)), bytes(row.fingerprint)) for row in rows
    ]
    assert len(result) == len(texts)
    assert len(set(result)) == len(dict(result)) == len(set(dict(result).values()))
    assert dict(result)[frozenset()] == b"\xff" * 128
    assert fingerprinter.with_fingerprints(docs.limit(0)).collect() == []


def test_similarity_is_one_for_equal_fingerprints_and_null_for_null_input(spark):
    all_ones, all_zeros = b"\xff" * 128, b"\x00" * 128
    df = spark.createDataFrame(
        [(all_ones, all_ones), (all_ones, all_zeros), (all_ones, None)],
        "a binary, b binary",
    )
    assert [
        value for (value,) in df.select(Fingerprinter().likeness("a", "b")).collect()
    ] == [1.0, 0.0, None]


def test_rejects_unsupported_bit_width():
    with pytest.raises(ValueError, match="bits"):
        Fingerprinter(bits=3)
