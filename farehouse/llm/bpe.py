"""Byte-pair encoding (BPE) and decoding. The encoder uses a trie of distinct words."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, get, lit, size, split, transform

from farehouse.llm.frames import per_text
from farehouse.llm.vocabulary import (
    TOKENIZER_SLICE_BYTES,
    BpeMerger,
    RunCache,
    PreTokenizer,
    Vocabulary,
)

# A word's last byte uses separate end-of-word tokens, so its trie key is the byte value plus this offset.
_END_OF_WORD = 256


class TrieEncoder:
    """Encodes batches of texts, using a trie so that common word prefixes are processed only once."""

    def __init__(self, vocabulary: Vocabulary):
        self._specials = vocabulary.specials
        self._splitter = PreTokenizer(vocabulary)
        self._merger = BpeMerger(vocabulary)
        self._memory = RunCache()

    def __call__(self, texts: pa.Array) -> pa.Array:
        return self._memory.per_text(texts, self._encode_runs).to_lists()

    @staticmethod
    def _insert(trie: dict, word: bytes) -> list[int]:
        """Insert a word and return its leaf, a list that `_traverse` fills with the word's token ids."""
        node = trie
        for byte in word[:-1]:
            node = node.get(byte) or node.setdefault(byte, {})
        return node.setdefault(word[-1] + _END_OF_WORD, [])

    def _traverse(self, trie: dict) -> None:
        """Traverse the trie depth-first, tracking each prefix's last token, and backtrack to get each word's ids."""
        merger = self._merger
        path = []
        stack = [iter(trie.items())]
        while stack:
            for edge, child in stack[-1]:
                if edge < _END_OF_WORD:
                    path.append(merger.last_token(path, merger.inner[edge]))
                    stack.append(iter(child.items()))
                    break
                child.append(merger.last_token(path, merger.final[edge - _END_OF_WORD]))
                position = len(path)
                while (position := position - merger.lengths[child[-1]]) >= 0:
                    child.append(path[position])
                child.reverse()
            else:
                stack.pop()
                del path[-1:]

    def _leaves(self, trie: dict, run: str) -> list[list[int]]:
        leaves = []
        for part in self._splitter.around_specials(run):
            if part in self._specials:
                leaves.append([self._specials[part]])
            else:
                words = self._splitter.words(self._splitter.normalized(part))
                leaves += [self._insert(trie, word.encode()) for word in words]
        return leaves

    def _encode_runs(self, runs: list[str]) -> list[list[int]]:
        trie = {}
        run_leaves = [self._leaves(trie, run) for run in runs]
        self._traverse(trie)
        return [
            (
                leaves[0]
                if len(leaves) == 1
                else [token for leaf in leaves for token in leaf]
            )
            for leaves in run_leaves
        ]


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text as token ids, matching the `tokenizers` library with `add_special_tokens=False`.

    Null, empty or blank text produces no tokens. A special token inside the text is encoded as its own id.
    """
    return per_text(
        text, "array<int>", lambda: TrieEncoder(vocabulary), TOKENIZER_SLICE_BYTES
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode ids to space-separated tokens, matching the behavior of a tokenizer file with no decoder.

    Special tokens are kept, null and unknown ids are skipped, and a null array returns null. No Python UDF is used.
    """
    tokens = split(lit(" ".join(vocabulary.tokens)), " ")
    return array_join(transform(ids, lambda token_id: get(tokens, token_id)), " ")


def with_token_ids(
    docs_df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add the token `ids` from `encode` and their count `n_tokens` to every row, including duplicates. No shuffle."""
    return docs_df.withColumn("ids", encode(text_col, vocabulary)).withColumn(
        "n_tokens", size("ids").cast("long")
    )
