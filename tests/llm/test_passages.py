import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from farehouse.llm import jobs
from farehouse.llm.passages import (
    DeduplicationRules,
    tune_bands,
    remove_duplicate_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    create_documents_df,
    apply_random_edits,
    find_similar_neighbors,
    generate_words,
    ngram_set,
    shingle_set,
    words_of,
)

RULES = DeduplicationRules()


def text_of(*paragraphs: list[str]) -> str:
    return "\n".join(" ".join(words) for words in paragraphs)


def replace_every_nth_word(words: list[str], step: int, start: int) -> list[str]:
    return [
        f"{word}x" if index % step == start else word
        for index, word in enumerate(words)
    ]


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(2)
    paragraph, passage, boilerplate, intra_doc_repeat, cluster_base = (
        generate_words(rng, size) for size in (120, 50, 40, 60, 150)
    )
    # These edits leave no run of 41 words intact, so only paragraph-level similarity can match the copies.
    near_duplicate = replace_every_nth_word(paragraph, 40, 20)
    texts = {
        1: text_of(["Één"], paragraph),
        2: text_of(["Één", "first"], near_duplicate, ["last"]),
        3: text_of(["kept"], replace_every_nth_word(near_duplicate, 40, 39)),
        4: text_of(replace_every_nth_word(paragraph, 15, 7)),
        5: text_of(paragraph).upper(),
        6: text_of(boilerplate, intra_doc_repeat, intra_doc_repeat),
        7: text_of(boilerplate, generate_words(rng, 5)),
        8: text_of(generate_words(rng, 20_000) + passage),
        9: text_of(["before"], passage[:20], passage[20:35], passage[35:], ["after"]),
    }
    texts |= {
        doc_id: text_of(generate_words(rng, doc_id) + passage + generate_words(rng, 70))
        for doc_id in range(100, 130)
    }
    texts |= {
        doc_id: text_of(apply_random_edits(rng, cluster_base, 2))
        for doc_id in range(201, 260)
    } | {200: text_of(cluster_base)}
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 300))
    rows = [*texts.items(), (1, texts[1]), (2, texts[2]), (None, texts[1])]
    docs_df = create_documents_df(spark, rows).withColumns(
        {name: lit("mine") for name in ("id", "lost", "has_repeats")}
    )
    result = remove_duplicate_passages(docs_df, block_tokens=2000).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert len({repr(row) for row in result}) == len(texts) + 1
    return texts | {None: texts[1]}, {row.doc_id: row for row in result}, set(passage)


def test_near_duplicate_paragraphs_are_kept_only_in_first_document(planted):
    texts, rows_by_id, _ = planted
    assert (
        rows_by_id[1].text,
        rows_by_id[1].has_repeats,
        rows_by_id[1].n_removed_words,
    ) == (texts[1], True, 0)
    assert [rows_by_id[doc_id].text for doc_id in (2, 3, 5)] == [
        "Één first\nlast",
        "kept",
        "",
    ]
    assert [doc_id for doc_id in range(200, 260) if rows_by_id[doc_id].text] == [200]


def test_removes_exact_duplicate_passage_within_and_across_paragraphs(planted):
    texts, rows_by_id, passage = planted
    assert rows_by_id[8].text == texts[8]
    for doc_id in (9, *range(100, 130)):
        removed_words = Counter(words_of(texts[doc_id])) - Counter(
            words_of(rows_by_id[doc_id].text)
        )
        assert removed_words.keys() == passage
        assert (
            removed_words.total()
            == rows_by_id[doc_id].n_removed_words
            == RULES.min_words
        )
    assert rows_by_id[9].text == "before\nafter"


def test_removes_nested_and_overlapping_quotations_in_full(spark):
    rng = random.Random(5)
    source = [f"quoted{index}" for index in range(1500)]
    texts = []
    for doc_id in range(80):
        start = rng.randrange(1400)
        unique_words = [
            f"own{doc_id}x{index}" for index in range(rng.choice([0, 3, 40]))
        ]
        texts.append(
            unique_words[::2]
            + source[start : start + rng.randint(30, 130)]
            + unique_words[1::2]
        )
    # Use short lines so that paragraph-level matching does not apply.
    rows = [
        text_of(*(words[offset : offset + 20] for offset in range(0, len(words), 20)))
        for words in texts
    ]

    def find_duplicated_words(doc_id: int, length: int) -> set[str]:
        earlier_ngrams = set().union(
            *(ngram_set(words, length) for words in texts[:doc_id])
        )
        return {
            word
            for ngram in ngram_set(texts[doc_id], length) & earlier_ngrams
            for word in ngram
        }

    for row in remove_duplicate_passages(
        create_documents_df(spark, enumerate(rows))
    ).collect():
        removed_words = set(texts[row.doc_id]) - set(words_of(row.text))
        assert (
            find_duplicated_words(row.doc_id, RULES.min_words)
            <= removed_words
            <= find_duplicated_words(row.doc_id, RULES.window_words)
        )


def chunk_words(words: list[str], length: int) -> list[list[str]]:
    return [words[offset : offset + length] for offset in range(0, len(words), length)]


def test_removes_near_duplicate_passage_in_full_regardless_of_line_breaks(spark):
    rng, cases = random.Random(6), []
    for index, (original_line_length, copy_line_length) in enumerate(
        [(40, 40), (11, 11), (3, 3), (120, 40), (9, 120), (13, 8)]
    ):
        passage = generate_words(rng, 120)
        original = text_of(
            generate_words(rng, 30),
            *chunk_words(passage, original_line_length),
            generate_words(rng, 30),
        )
        near_duplicate, dissimilar = (
            chunk_words(
                replace_every_nth_word(passage, step, step // 2), copy_line_length
            )
            for step in (40, 15)
        )
        short_excerpt_text = text_of(
            generate_words(rng, 30), passage[40:80], generate_words(rng, 30)
        )
        cases += [
            (10 * index, short_excerpt_text, short_excerpt_text, False),
            (10 * index + 1, original, original, True),
        ]
        cases += [
            (
                10 * index + 2,
                text_of(["Één"], *near_duplicate, ["last"]),
                "Één\nlast",
                True,
            )
        ]
        cases += [(10 * index + 3, text_of(*dissimilar), text_of(*dissimilar), False)]
    passage, inserted_words, unrelated_text = (
        generate_words(rng, 160),
        generate_words(rng, 6),
        text_of(generate_words(rng, 200)),
    )
    lines = chunk_words(passage, 40)
    cases += [
        (100, text_of(*lines), text_of(*lines), True),
        (101, text_of(*reversed(lines)), "", True),
    ]
    cases += [
        (
            102,
            text_of(lines[0], inserted_words, lines[1]),
            text_of(inserted_words),
            True,
        ),
        (102, unrelated_text, unrelated_text, False),
    ]
    cases += [
        (
            103,
            text_of(*chunk_words(replace_every_nth_word(passage, 40, 2), 10)),
            "",
            True,
        )
    ]

    result = remove_duplicate_passages(
        create_documents_df(spark, [case[:2] for case in cases]), block_tokens=2000
    ).collect()
    expected = [(doc_id, text, has_repeats) for doc_id, _, text, has_repeats in cases]
    assert sorted((row.doc_id, row.text, row.has_repeats) for row in result) == sorted(
        expected
    )


def test_preserves_dissimilar_paragraphs_short_or_intra_document_repeats_and_edge_cases(
    planted,
):
    texts, rows_by_id, _ = planted
    for doc_id in (4, 6, 7, None, *range(300, 300 + len(EDGE_CASE_TEXTS))):
        row = rows_by_id[doc_id]
        assert (row.text, row.has_repeats, row.removed_spans) == (
            texts[doc_id],
            False,
            [],
        )


def test_removed_spans_match_removed_text_and_other_columns_are_preserved(planted):
    texts, rows_by_id, _ = planted
    for doc_id, row in rows_by_id.items():
        text = texts[doc_id]
        for span in reversed(row.removed_spans):
            text = text[: span.start] + text[span.end :]
        assert (row.text, row.id, row.lost) == (text, "mine", "mine")


def test_job_removes_all_long_repeats_and_duplicate_paragraphs_found_by_brute_force(
    spark, corpus_dir, corpus_texts
):
    rows_by_id = {
        row.doc_id: row for row in jobs.repeated_passages(spark, corpus_dir).collect()
    }
    ngram_counts = Counter(
        ngram
        for row in rows_by_id.values()
        for ngram in ngram_set(words_of(row.text), RULES.min_words)
    )
    assert max(ngram_counts.values()) == 1

    lines = [
        (doc_id, line)
        for doc_id, text in corpus_texts.items()
        for line in text.split("\n")
    ]
    lines = [
        (doc_id, line)
        for doc_id, line in lines
        if len(words_of(line)) >= RULES.min_words
    ]
    groups = components(
        find_similar_neighbors([shingle_set(line) for _, line in lines], 0.75)
    )
    duplicate_lines = [
        (doc_id, line)
        for (doc_id, line), group in zip(lines, groups)
        if doc_id > min(lines[j][0] for j in group)
    ]
    assert duplicate_lines and not any(
        line in rows_by_id[doc_id].text for doc_id, line in duplicate_lines
    )

    seen = set()
    for doc_id, text in sorted(corpus_texts.items()):
        doc_ngrams = ngram_set(words_of(text), 20)
        assert rows_by_id[doc_id].text == text or doc_ngrams & seen
        seen |= doc_ngrams


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.75, 0.99), (0.9, 0.999), (0.5, 0.95), (1.0, 1.0)]
)
def test_tune_bands_uses_minimum_bands_for_target_recall(threshold, recall):
    bands, rows = tune_bands(threshold, recall)
    assert (
        1 - (1 - threshold**rows) ** bands
        >= recall
        > 1 - (1 - threshold**rows) ** (bands - 1)
    )


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="recall"):
        tune_bands(0.01, 0.99)
    with pytest.raises(ValueError, match="min_words"):
        DeduplicationRules(min_words=6)
