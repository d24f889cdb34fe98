import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from farehouse.llm import jobs
from farehouse.llm.contamination import BLOCK_BYTES, with_contamination
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    bare_words_of,
    create_documents_df,
    apply_random_edits,
    generate_words,
    ngram_set,
)


def brute_force_contamination(text: str | None, items: list[tuple]) -> set[tuple]:
    doc_ngrams = ngram_set(bare_words_of((text or "").lower()), 5)
    item_ngrams = (
        (item_id, ngram_set(bare_words_of((item or "").lower()), 5))
        for item_id, item in items
    )
    scores = (
        (item_id, len(ngrams & doc_ngrams) / len(ngrams))
        for item_id, ngrams in item_ngrams
        if ngrams
    )
    return {
        (item_id, containment) for item_id, containment in scores if containment >= 0.75
    }


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 8000])
def test_contamination_matches_brute_force_across_item_and_block_sizes(
    spark, block_bytes
):
    rng = random.Random(4)
    item_words = [
        generate_words(rng, size)
        for size in (5, 6, 12, 20, 21, 36, 37, 70, 140, 600)
        for _ in range(2)
    ]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(item_words)]
    items += [
        items[3],
        (None, "Ça va très bien aujourd'hui"),
        (90, None),
        (91, ""),
        (92, "two words"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "... ÇA VA, TRÈS BIEN; AUJOURD'HUI!",
        " ".join(generate_words(rng, 30_000) + item_words[4] + item_words[9]),
    ]
    for words in item_words:
        half = len(words) // 2
        variants = [
            words,
            apply_random_edits(rng, words, 1),
            words[:half],
            words[:half] + generate_words(rng, 200) + words[half:],
        ]
        texts += [
            " ".join(
                generate_words(rng, rng.randint(0, 300))
                + variant
                + generate_words(rng, rng.randint(0, 300))
            )
            for variant in variants
        ]
    docs = create_documents_df(spark, [(None, text) for text in texts * 2]).withColumns(
        {"leaks": lit(1), "item_id": lit(2)}
    )
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    result = with_contamination(docs, benchmark, block_bytes=block_bytes).collect()
    assert len(result) == 2 * len(texts)
    for row in result:
        expected = brute_force_contamination(row.text, items)
        assert (
            len(row.leaks) == len(expected) and set(map(tuple, row.leaks)) == expected
        )
        assert row.containment == max(
            (containment for _, containment in expected), default=0
        )
        assert (row.contaminated, row.item_id) == (bool(expected), 2)


def test_job_matches_brute_force_without_shuffle(spark, corpus_dir, corpus_texts):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    ]
    result_df = jobs.benchmark_leaks(spark, corpus_dir)
    leaks = {row.doc_id: set(map(tuple, row.leaks)) for row in result_df.collect()}
    assert any(leaks.values()) and leaks == {
        doc_id: brute_force_contamination(text, items)
        for doc_id, text in corpus_texts.items()
    }
    assert "Exchange" not in get_physical_plan(result_df)


def test_short_items_and_unspaced_scripts_use_exact_matching(spark):
    # The questions and texts are synthetic.
    items = [
        "Define photosynthetic efficiency.",
        "哪一条河流经过的国家最多",
        "yes or no",
        "甲有 3 个苹果和 4 个梨",
    ]
    item_ids_by_text = {
        "Task: DEFINE  photosynthetic\nefficiency!": [0],
        "“define photosynthetic efficiency”": [0],
        "redefine photosynthetic efficiency": [],
        "请问哪一条河流经过的国家最多呢？已知甲有 3 个苹果和 4 个梨子。": [1, 3],
        "哪一条河流经过的国家最少": [],
        "yes or no": [],
    }
    benchmark = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    result = with_contamination(
        create_documents_df(spark, enumerate(item_ids_by_text)), benchmark
    ).collect()
    expected = {
        text: [(item_id, 1.0) for item_id in item_ids]
        for text, item_ids in item_ids_by_text.items()
    }
    assert {row.text: list(map(tuple, row.leaks)) for row in result} == expected


def test_handles_empty_documents_or_benchmark(spark):
    benchmark = spark.createDataFrame(
        [("q1", "a b c d e")], "item_id string, text string"
    )
    docs = create_documents_df(spark, [(1, "a b c d e")])
    assert with_contamination(docs, benchmark).first().leaks[0].item_id == "q1"
    assert not with_contamination(docs, benchmark.limit(0)).first().contaminated
    assert with_contamination(docs.limit(0), benchmark).collect() == []
