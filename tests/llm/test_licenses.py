import random
import textwrap

import pytest
from pyspark.sql.functions import lit

from farehouse.llm import jobs
from farehouse.llm.license_texts import NAMES, TEMPLATES
from farehouse.llm.licenses import with_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    bare_words_of,
    create_documents_df,
    apply_random_edits,
    generate_words,
    ngram_set,
)


def expected_base_columns(text: str | None) -> tuple:
    words = bare_words_of(text)
    matches = [
        (start, label)
        for phrase, label in NAMES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def get_base_columns(row) -> tuple:
    return row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_template_detection_matches_brute_force(spark, threshold):
    rng, texts = random.Random(8), []
    for _ in range(150):
        notices = [bare_words_of(text) for _, text in rng.sample(TEMPLATES, 3)]
        blocks = [
            generate_words(rng, rng.randint(0, 9))
            + apply_random_edits(rng, words, rng.randint(0, 3))
            for words in notices
        ]
        texts.append("\n\n".join(" ".join(words) for words in blocks))
    templates = [
        (label, ngram_set(bare_words_of(text), 2)) for label, text in TEMPLATES
    ]
    for row in with_licenses(
        create_documents_df(spark, enumerate(texts)), threshold=threshold
    ).collect():
        expected, start = [], 0
        for words in map(bare_words_of, row.text.split("\n\n")):
            scores = [
                (label, len(bigrams & ngram_set(words, 2)) / len(bigrams))
                for label, bigrams in templates
            ]
            best_score = max(score for _, score in scores)
            expected += [
                (label, start, score, score == best_score)
                for label, score in scores
                if score >= threshold
            ]
            start += len(words)
        assert sorted(map(tuple, row.matches)) == sorted(expected)
        assert get_base_columns(row) == expected_base_columns(row.text)


def test_labels_and_scores_for_handcrafted_texts(spark):
    template_by_label = dict(reversed(TEMPLATES))
    cases = {
        "// "
        + "\n// ".join(textwrap.wrap(template_by_label["lgpl"], 40)): ("lgpl", 1.0),
        template_by_label["bsd"].replace("binary", "compiled"): ("bsd", 0.9),
        "Licensed under CC BY-NC 4.0.\nAll rights reserved. MIT-license": (
            "cc-by,cc-by-nc,mit,reserved",
            1.0,
        ),
        "all rights\n\nreserved": ("", 0.0),
        "the text ends in mit": ("", 0.0),
        "license begins the next; admit license, MİT license": ("", 0.0),
        "filler " * 100_000 + "cc by cc by": ("cc-by", 1.0),
    } | dict.fromkeys(EDGE_CASE_TEXTS, ("", 0.0))
    docs = create_documents_df(
        spark, [(None, text) for text in [*cases, *cases]]
    ).coalesce(1)
    result = with_licenses(
        docs.withColumns({"labels": lit(1), "held": lit(2)})
    ).collect()
    assert len(result) == 2 * len(cases)
    for row in result:
        assert (row.labels, row.score, row.held) == (
            *cases[row.text],
            2,
        ) and get_base_columns(row) == expected_base_columns(row.text)
    assert with_licenses(docs.limit(0)).collect() == []


def test_job_finds_all_license_names_in_corpus(spark, corpus_dir, corpus_texts):
    result = jobs.license_findings(spark, corpus_dir).collect()
    assert {row.doc_id: get_base_columns(row) for row in result} == {
        doc_id: expected_base_columns(text) for doc_id, text in corpus_texts.items()
    }
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in result
    )
