import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from farehouse.llm import jaccard_join, jobs
from farehouse.llm.arrays import Ragged, sizes_to_offsets
from farehouse.llm.jaccard_join import find_similar_documents, drop_near_duplicates
from farehouse.llm.linking import Candidates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    create_documents_df,
    apply_random_edits,
    find_similar_neighbors,
    generate_words,
    shingle_set,
)


def brute_force_jaccard_join(
    rows: list[tuple], threshold: float, width: int
) -> Counter:
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    adjacency = find_similar_neighbors(shingle_sets, threshold)
    expected = Counter()
    for (doc_id, _), shingles, neighbors, component in zip(
        rows, shingle_sets, adjacency, components(adjacency)
    ):
        min_doc_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        expected[doc_id, len(shingles), min_doc_id, len(neighbors), len(component)] += 1
    return expected


def generate_near_duplicate_rows() -> list[tuple]:
    rng = random.Random(1)
    base = generate_words(rng, 120)
    prefix = generate_words(rng, 12)
    chain = generate_words(rng, 300)
    texts = [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(90)]
    texts += [chain[start : start + 60] for start in range(0, 240, 6)]
    texts += [prefix + generate_words(rng, rng.randint(0, 4)) for _ in range(40)]
    texts += [generate_words(rng, rng.randint(1, 80)) for _ in range(30)]
    texts += [rng.choices("abc", k=rng.randint(1, 25)) for _ in range(60)]
    texts += [
        long_doc := generate_words(rng, 20_000),
        apply_random_edits(rng, long_doc, 100),
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    return [
        *rows,
        rows[0],
        rows[0],
        (None, texts[1]),
        (None, "only here"),
        (None, None),
        (rows[2][0], texts[100]),
    ]


@pytest.mark.parametrize(
    ("threshold", "width", "block_tokens"), [(0.75, 5, 1500), (0.5, 2, 2**17)]
)
def test_links_and_components_match_brute_force_across_block_sizes(
    spark, threshold, width, block_tokens
):
    rows = generate_near_duplicate_rows()
    docs = create_documents_df(spark, rows).withColumns(
        {name: lit("mine") for name in ("id", "digest", "size", "n_links")}
    )
    result_df = find_similar_documents(
        docs, threshold, width, block_tokens=block_tokens
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_jaccard_join(
        rows, threshold, width
    )


def test_job_matches_brute_force_on_corpus(spark, corpus_dir, corpus_texts):
    result_df = jobs.near_duplicate_components(spark, corpus_dir)
    assert Counter(map(tuple, result_df.collect())) == brute_force_jaccard_join(
        list(corpus_texts.items()), 0.75, 5
    )


def test_deduplication_keeps_one_full_row_per_component_with_inclusive_threshold(spark):
    # Documents 1 and 2 share three of four shingles; documents 3 and 4 share two of three.
    rows = [(2, "a b c d e f g h"), (1, "a b c d e f g"), (1, "a b c d e f g")]
    rows += [(3, "p q r s t u"), (4, "p q r s t u v"), (5, None), (6, ""), (7, "")]
    rows += [
        (None, "A B C D E F G"),
        (None, "twice"),
        (None, "twice"),
        (2, "other text"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows).withColumn("digest", lit("mine"))
    )
    expected = [(1, "a b c d e f g"), *rows[3:8], (None, "twice"), (2, "other text")]
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        (*row, "mine") for row in expected
    )


def test_counts_duplicates_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rows = [
        (doc_id, "a b c d e f g" + " h" * (doc_id % 3 == 0)) for doc_id in range(100)
    ]
    result_df = find_similar_documents(create_documents_df(session, rows).coalesce(2))
    assert Counter(map(tuple, result_df.collect())) == brute_force_jaccard_join(
        rows, 0.75, 5
    )


def test_positional_and_suffix_filters_prune_candidates_below_min_overlap():
    rows = [range(0, 16), range(0, 16), [0, *range(20, 35)], range(12, 28)]
    token_sets = Ragged(
        np.concatenate(rows), sizes_to_offsets([len(row) for row in rows])
    )
    candidates = Candidates(
        0, np.array([1, 2, 3]), np.array([0, 0, 12]), np.zeros(3, int), np.full(3, 14)
    )
    assert jaccard_join._positional_filter(token_sets)(candidates).tolist() == [
        True,
        True,
        False,
    ]
    assert jaccard_join._suffix_filter(token_sets)(candidates).tolist() == [
        True,
        False,
        False,
    ]


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_documents(create_documents_df(spark, []), threshold=0)
