"""Small test corpora and pure-Python reference implementations of the operators. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "ONE",
    "Two words",
    "exactly five words stand here",
    "nul\x00inside and no\u00a0break and ÀÉÎ stay",
    "日本語のテキスト。空白なし。",
    "x" * 3000,
    "again " * 400,
]


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 11)))
        for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_words(rng, 1)[0]
    return words


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def bare_words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def ngram_set(words: list[str], width: int) -> set[tuple]:
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    words = words_of(text)
    return ngram_set(words, min(width, len(words))) if words else set()


def jaccard(left: set, right: set) -> float:
    overlap = len(left & right)
    return overlap and overlap / (len(left) + len(right) - overlap)


def find_similar_neighbors(sets: list[set], threshold: float) -> list[set[int]]:
    return [
        {
            index
            for index, right in enumerate(sets)
            if right is not left and jaccard(left, right) >= threshold
        }
        for left in sets
    ]


def components(adjacency: list[set[int]]) -> list[set[int]]:
    """Return the connected component of each node, including the node itself."""
    component_by_node = [{node} for node in range(len(adjacency))]
    for node, neighbors in enumerate(adjacency):
        merged = component_by_node[node].union(
            *(component_by_node[neighbor] for neighbor in neighbors)
        )
        for member in merged:
            component_by_node[member] = merged
    return component_by_node
