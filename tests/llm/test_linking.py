"""Test connected components without edge counts against a brute-force reference. All sets and texts are synthetic."""

import random
from collections import defaultdict
from fractions import Fraction

from farehouse.llm.jaccard_join import drop_near_duplicates
from farehouse.llm.linking import SetSimilarityJoin
from farehouse.operators.scratch import Scratch
from tests.llm.corpus import (
    components,
    create_documents_df,
    apply_random_edits,
    find_similar_neighbors,
    generate_words,
    shingle_set,
)

SETS_SCHEMA = "node long, tokens array<long>, keys array<long>"


def create_sets_df(spark, sets: list[set[int]]):
    """Create a DataFrame of sets keyed by their six smallest tokens, enough for 0.75 similarity at up to 23 tokens."""
    df = spark.createDataFrame(
        [
            (node, sorted(tokens), sorted(tokens)[:6])
            for node, tokens in enumerate(sets)
        ],
        SETS_SCHEMA,
    )
    metadata_exprs = (
        "1 AS copies",
        "CAST(size(tokens) AS long) AS size",
        "6 AS n_indexed",
    )
    return df.selectExpr("*", *metadata_exprs, "keys[0] AS anchor", "keys[0] AS hub")


def test_dense_cluster_is_connected_without_cross_block_comparisons(spark, monkeypatch):
    visit_counts = []
    original_visits = SetSimilarityJoin._visits

    def visits_spy(join, assigned_df):
        visits_df = original_visits(join, assigned_df)
        visit_counts.append(visits_df.count())
        return visits_df

    monkeypatch.setattr(SetSimilarityJoin, "_visits", visits_spy)
    sets_df = create_sets_df(spark, [{*range(20), 100 + node} for node in range(2000)])
    with Scratch() as scratch:
        result = (
            SetSimilarityJoin(Fraction(3, 4), scratch, block_tokens=10_000)
            .components(sets_df)
            .collect()
        )
    assert sorted(row.node for row in result) == list(range(2000))
    assert len({row.label for row in result}) == 1 and visit_counts == [0]


def test_cores_with_shared_keys_merge_only_when_linked_by_a_set(spark):
    bases = [set(range(20)), {*range(16), 30, 31, 32, 33}, {*range(6), *range(40, 54)}]
    sets = [
        base | {1000 * group + 100 + member}
        for group, base in enumerate(bases)
        for member in range(120)
    ]
    # The set linking the first two groups belongs to no core because its smallest token is a separate hub.
    sets += [
        {*range(1, 19), 30, 31, 32},
        {*range(3), *range(60, 78)},
        set(range(80, 99)),
        set(range(80, 98)),
    ]
    with Scratch() as scratch:
        result = (
            SetSimilarityJoin(Fraction(3, 4), scratch, block_tokens=6000)
            .components(create_sets_df(spark, sets))
            .collect()
        )
    nodes_by_label = defaultdict(list)
    for row in result:
        nodes_by_label[row.label].append(row.node)
    expected = {
        tuple(sorted(group))
        for group in components(find_similar_neighbors(sets, 0.75))
        if len(group) > 1
    }
    assert sorted(map(len, expected)) == [2, 120, 241]
    assert {tuple(sorted(group)) for group in nodes_by_label.values()} == expected


def test_dense_clusters_with_outliers_and_chains_keep_one_document_per_component(spark):
    rng, texts = random.Random(3), []
    for base in (generate_words(rng, 90), generate_words(rng, 60)):
        texts += [
            apply_random_edits(rng, base, rng.choice([1, 1, 1, 2, 3, 5]))
            for _ in range(200)
        ]
        for _ in range(12):
            texts.append(base := apply_random_edits(rng, base, 1))
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]
    result = drop_near_duplicates(
        create_documents_df(spark, enumerate(texts)), block_tokens=2500
    ).collect()
    groups = components(
        find_similar_neighbors([shingle_set(text) for text in texts], 0.75)
    )
    assert sorted(row.doc_id for row in result) == sorted(
        {min(group) for group in groups}
    )
