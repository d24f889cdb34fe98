"""Predefined corpus jobs. Each takes a SparkSession and a data directory, and applies one operator to a whole table.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html) and `benchmark`
(item_id, text), each stored as `<name>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
)

from farehouse.llm import bpe
from farehouse.llm.contamination import with_contamination
from farehouse.llm.jaccard_join import find_similar_documents
from farehouse.llm.languages import fit_language_model
from farehouse.llm.licenses import with_licenses
from farehouse.llm.memory import in_small_batches
from farehouse.llm.passages import remove_duplicate_passages
from farehouse.llm.token_counts import with_token_counts
from farehouse.llm.urls import ALLOW, BLOCK, Rule, with_url_verdicts
from farehouse.llm.vocabulary import Vocabulary
from farehouse.llm.wrappers import main_texts

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Words that flag a URL as likely spam. A flag alone blocks nothing; a template is blocked only if spam URLs dominate.
SPAM_WORDS = ("ads", "casino", "loans", "pills", "porn", "spam", "viagra")
_NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


@in_small_batches
def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the URL rules, falling back to its host's path template."""
    is_likely_spam = col("url").rlike(
        rf"(?i)(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])"
    )
    verdicts_df = with_url_verdicts(
        read_table(spark, data_dir, "pages"), URL_RULES, is_likely_spam
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


@in_small_batches
def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its host's boilerplate."""
    return main_texts(read_table(spark, data_dir, "pages"))


@in_small_batches
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fold in five is marked `held_out` and excluded from training."""
    is_held_out = coalesce(
        crc32(col("doc_id").cast("string")) % _NUM_FOLDS == 0, lit(False)
    )
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = fit_language_model(docs_df.where("doc_id IS NOT NULL AND NOT held_out"))
    return model.with_languages(docs_df).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


@in_small_batches
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, returning the cleaned text and the removed spans."""
    deduplicated_df = remove_duplicate_passages(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "has_repeats", "n_removed_words", "removed_spans", "text"
    )


@in_small_batches
def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the leaked items."""
    checked_df = with_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return checked_df.select("doc_id", "contaminated", "containment", "leaks")


@in_small_batches
def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and the characters that fit in a 2,048-token context window."""
    counts_df = with_token_counts(
        read_table(spark, data_dir, "documents"), Vocabulary.load(), limit=2048
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id", n_bytes, "n_tokens", "over_limit", "fitting_chars"
    )


@in_small_batches
def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license names and license notices in each document."""
    columns = (
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
        "matches",
    )
    return with_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", *columns
    )


@in_small_batches
def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's links and connected component at Jaccard similarity >= 0.75 over five-word shingles."""
    return find_similar_documents(
        read_table(spark, data_dir, "documents"), threshold=0.75, width=5
    )


@in_small_batches
def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests for comparing runs or tokenizers."""
    vocabulary = Vocabulary.load()
    return bpe.with_token_ids(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )
