"""Test encoding, decoding and prefix token counts against the `tokenizers` library."""

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from farehouse.llm import bpe, jobs
from farehouse.llm.token_counts import (
    NO_CUT,
    PrefixCounter,
    chars_within_budget,
    tokens_in_prefix,
    with_token_counts,
)
from farehouse.llm.vocabulary import Vocabulary
from tests.compare import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df

# Synthetic fragments covering edge cases in normalisation and pre-tokenization.
FRAGMENTS = [
    *"a a e in the ing s t r v l 1 23 ' 're 've 'll 'S ! ... - é É ß µ ² ½ × \xad \xa0 \x85 \x1c \x00".split(
        " "
    ),
    *" \n\t\u2003\u3000\u200b\u2028",
    *"e\u0301 \u0301 \u0323\u0307 İ ΟΔΟΣ ǅ ẞ Å \u1112\u1161\u11ab".split(),
    *"日本 。 ไม่ क़ 😀 👩\u200d🔬 \U0001e4d0 \u0338 \u0600".split(),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|", "</w>"),
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(7)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(count)
    ]
    texts += [
        "".join(rng.choices(letters, k=rng.randint(1, 40)))
        for letters in ("a", "ah", "!.", "ol", "etins") * 40
    ]
    return texts + [
        "".join(chr(rng.randrange(0xD800)) for _ in range(8)) for _ in range(count // 4)
    ]


def encode_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encodings_match_reference_across_batches(vocabulary, library):
    encoder = bpe.TrieEncoder(vocabulary)
    texts = generate_edge_case_texts(4000)
    texts += [token.removesuffix("</w>") * 2 for token in vocabulary.tokens[::7]]
    for batch in (texts[:2500], texts[2000:]):
        assert encoder(pa.array(batch)).to_pylist() == [
            encode_token_ids(library, text) for text in batch
        ]


def test_prefix_counts_match_reference(vocabulary, library):
    texts = generate_edge_case_texts(1500)
    prefix_counts = PrefixCounter(vocabulary).tables(pa.array(texts))
    for row, text in enumerate(texts):
        assert (
            len(prefix_counts[row]) == len(text) + 1
            and prefix_counts[row][-1] != NO_CUT
        )
        assert (
            NO_CUT not in prefix_counts[row] or not text.isascii() or "text|>" in text
        )
        for end, count in enumerate(prefix_counts[row]):
            assert count in (NO_CUT, len(encode_token_ids(library, text[:end]))), ascii(
                (text, end)
            )


def test_cache_eviction_does_not_change_results(vocabulary, library, monkeypatch):
    monkeypatch.setattr("farehouse.llm.vocabulary._MOST_REMEMBERED", 3)
    encoder = bpe.TrieEncoder(vocabulary)
    for text in ("one two three four five", "five six one", "one"):
        assert encoder(pa.array([text])).to_pylist() == [
            encode_token_ids(library, text)
        ]


def test_edge_case_rows_are_encoded_decoded_and_counted(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b",
        "lorem ipsum " * 50_000,
        "ha" * 20_000,
    ]
    docs_df = create_documents_df(spark, [(None, text) for text in texts]).withColumns(
        {"ids": lit(0), "n_tokens": lit("mine")}
    )
    encoded_rows = (
        bpe.with_token_ids(docs_df, vocabulary)
        .withColumn("decoded", bpe.decode("ids", vocabulary))
        .collect()
    )
    count_rows = with_token_counts(docs_df, vocabulary).collect()
    assert (
        [row.text for row in encoded_rows] == [row.text for row in count_rows] == texts
    )
    for row, counts in zip(encoded_rows, count_rows):
        ids = encode_token_ids(library, row.text)
        assert (row.ids, row.decoded) == (
            ids,
            library.decode(ids, skip_special_tokens=False),
        )
        assert (row.n_tokens, counts.n_tokens, counts.over_limit) == (
            len(ids),
            len(ids),
            len(ids) > 2048,
        )
    assert bpe.with_token_ids(docs_df.limit(0), vocabulary).collect() == []
    assert with_token_counts(docs_df.limit(0), vocabulary).collect() == []


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary):
    df = spark.createDataFrame(
        [([320, None, -1, 10**6, 49407],), (None,)], "ids array<int>"
    )
    assert [text for (text,) in df.select(bpe.decode("ids", vocabulary)).collect()] == [
        "a</w> <|endoftext|>",
        None,
    ]


def test_token_budget_lookups_use_stored_prefix_counts(spark, vocabulary, library):
    text = "They're uncharacteristically quiet today, aren't they? "
    counts = [
        len(encode_token_ids(library, text[:end])) for end in range(len(text) + 1)
    ]
    prefix_counts_df = with_token_counts(
        create_documents_df(spark, [(1, text)]), vocabulary, limit=4, keep_prefixes=True
    )
    lookups_df = prefix_counts_df.select(
        "*", explode(sequence(lit(0), lit(len(text) + 2))).alias("n")
    )
    lookups_df = lookups_df.withColumn(
        "tokens", tokens_in_prefix("prefix_tokens", col("n"))
    )
    for row in lookups_df.withColumn(
        "chars", chars_within_budget("prefix_tokens", col("n"))
    ).collect():
        assert row.tokens == counts[min(row.n, len(text))]
        assert row.chars == max(
            end for end, count in enumerate(counts) if count <= row.n
        )
        assert row.fitting_chars == max(
            end for end, count in enumerate(counts) if count <= 4
        )


def test_jobs_match_reference_without_shuffling(
    spark, corpus_dir, corpus_texts, library
):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    digests_df = jobs.encoding_digests(spark, corpus_dir)
    counts_df = jobs.token_counts(spark, corpus_dir)
    token_ids_by_doc = {
        doc_id: encode_token_ids(library, text) for doc_id, text in corpus_texts.items()
    }
    assert {row.doc_id: tuple(row)[1:] for row in digests_df.collect()} == {
        doc_id: (
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(library.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in token_ids_by_doc.items()
    }
    assert {row.doc_id: tuple(row)[1:4] for row in counts_df.collect()} == {
        doc_id: (len(corpus_texts[doc_id].encode()), len(ids), len(ids) > 2048)
        for doc_id, ids in token_ids_by_doc.items()
    }
    assert ") Exchange" not in get_physical_plan(digests_df) + get_physical_plan(
        counts_df
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.load(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
