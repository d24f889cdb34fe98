import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from farehouse.llm import jobs
from farehouse.llm.languages import fit_language_model

# Synthetic languages. The first three share most of their syllables to simulate closely related languages.
NORDIC_SYLLABLES = "og det ik ke en at til er som".split()
SYLLABLES = {
    "da": [*NORDIC_SYLLABLES, "øj", "æg"],
    "no": [*NORDIC_SYLLABLES, "øy", "kj"],
    "sv": [*NORDIC_SYLLABLES, "och", "ä"],
    "it": "zio ne la di che gli tto".split(),
    "xx": "жу ка ло ми пр".split(),
}


def generate_labelled_texts(
    seed: int, texts_per_language: int
) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (
            " ".join(
                "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(40)
            ),
            language,
        )
        for language, syllables in SYLLABLES.items()
        for _ in range(texts_per_language)
    ]


@pytest.fixture(scope="module")
def training(spark):
    rows = generate_labelled_texts(5, 80)
    rows += [rows[0]] * 500 + [
        (None, "it"),
        ("123", "zz"),
        ("no label", None),
        (None, None),
    ]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, per_language=50)


def test_related_languages_get_dedicated_classifiers_that_generalize(spark, model):
    assert (
        model.families == [["da", "no", "sv"], ["it"], ["xx"]]
        and len(model.weights) == 3 + 3
    )
    predictions = model.with_languages(
        spark.createDataFrame(
            generate_labelled_texts(6, 40), "text string, lang string"
        )
    ).collect()
    assert sum(row.lang_pred == row.lang for row in predictions) >= 0.98 * len(
        predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_model_is_independent_of_row_order(training, model):
    assert np.array_equal(
        fit_language_model(training.repartition(3), per_language=50).weights,
        model.weights,
    )


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    long_text = "la di che " * 300 + "жука ломи " * 100_000
    docs = spark.createDataFrame(
        [(text,) for text in (None, "", " 12 ?! €", long_text, long_text)],
        "text string",
    )
    predictions = model.with_languages(
        docs.withColumns({"score": lit("mine"), "label": lit(7)})
    ).collect()
    assert [(row.lang_pred, row.label) for row in predictions] == [("und", 7)] * 3 + [
        ("xx", 7)
    ] * 2
    assert [row.score for row in predictions[:3]] == [0, 0, 0] and predictions[
        3
    ] == predictions[4]
    assert model.with_languages(docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0.0)), ([("ciao", "it")], ("it", 1.0))]
)
def test_fewer_than_two_labels_need_no_classifier(spark, rows, answer):
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert (
        tuple(
            model.with_languages(
                spark.createDataFrame([("hello",)], "text string")
            ).first()
        )[1:]
        == answer
    )


def test_job_is_accurate_on_holdout_set(spark, data_root):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist()
    }
    predictions = jobs.document_languages(spark, data_root / "sf0.01").collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
