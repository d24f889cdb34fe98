import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from farehouse.llm import holders
from farehouse.operators.scratch import Scratch


@pytest.mark.parametrize(
    ("named", "kind", "only_later"), [(int, "long", True), (str, "string", False)]
)
def test_rare_and_hot_hashes_map_to_min_doc_id(
    spark, monkeypatch, named, kind, only_later
):
    monkeypatch.setattr(holders, "BUCKET_HASHES", 300)
    rng = random.Random(1)
    doc_hashes = [
        (raw_id, [7, *(rng.randrange(-2000, 2000) for _ in range(raw_id % 9))])
        for raw_id in range(2, 600)
    ]
    doc_hashes += [
        (600, []),
        (601, [5000] * 400),
        (602, [6000] * 400),
        (1, [6000]),
        doc_hashes[5],
    ]
    rows = [
        (named(raw_id), keys, list(range(len(keys)))) for raw_id, keys in doc_hashes
    ]
    ids_by_key = defaultdict(set)
    for doc_id, keys, _ in rows:
        for key in keys:
            ids_by_key[key].add(doc_id)
    entries = [
        (doc_id, key, position, min(ids_by_key[key]))
        for doc_id, keys, _ in rows
        for position, key in enumerate(keys)
    ]
    expected = [
        entry
        for entry in entries
        if (entry[0] > entry[3] if only_later else len(ids_by_key[entry[1]]) > 1)
    ]

    with Scratch() as scratch:
        df = spark.createDataFrame(
            rows, f"id {kind}, key array<long>, place array<int>"
        )
        result_df = holders.find_shared_hashes(
            df, "key", "id", scratch, only_later
        ).select("id", "key", "place", "first")
        assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_partition_chunk_emits_one_row_per_bucket_and_spreads_hot_key():
    chunk = pa.table(
        {"id": np.arange(10_000), "key": np.append(np.arange(5_000), np.full(5_000, 3))}
    )
    bucket_sizes = (
        holders._partition_chunk(chunk, "key", "id", buckets=10)["key"]
        .value_lengths()
        .to_pylist()
    )
    assert (
        len(bucket_sizes) == 10
        and sum(bucket_sizes) == 10_000
        and max(bucket_sizes) < 1_010
    )
