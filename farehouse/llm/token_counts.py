"""Exact token counts for every prefix of a text, so token budget queries do not require re-encoding.

Counts within a word are computed by dynamic programming: a prefix has one more token than the prefix preceding its last
token. Word-final tokens differ from word-internal ones, so each prefix has a count for both cases.
"""

from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, get, lit, nullif, size, transform, when

from farehouse.llm.arrays import Ragged, make_struct_array
from farehouse.llm.frames import per_text, with_struct_fields
from farehouse.llm.vocabulary import (
    TOKENIZER_SLICE_BYTES,
    BpeMerger,
    RunCache,
    PreTokenizer,
    Vocabulary,
)
from farehouse.llm.words import WHITE_SPACE, text_bytes

# Sentinel count for a prefix that would split a special token, or separate a letter from a mark it composes with.
NO_CUT = -1
_NO_CUT_STEP = -(2**31)
# No eviction is needed: the first words a task sees include the most frequent ones.
_WORD_CACHE_SIZE = 2**16
_COUNTS_SCHEMA = "n_tokens long, over_limit boolean, fitting_chars long"


class PrefixCounter:
    """Builds prefix token count tables for batches of texts. Counts are stored as per-character deltas (steps)."""

    def __init__(self, vocabulary: Vocabulary):
        self._specials = vocabulary.specials
        self._splitter = PreTokenizer(vocabulary)
        self._merger = BpeMerger(vocabulary)
        self._word = b""
        self._last_tokens = []
        self._going_on = [0]
        self._cut_short = [0]
        self._known_words: dict[str, list[int]] = {}
        self._memory = RunCache()

    def _byte_counts(self, word: bytes) -> list[int]:
        """Count the tokens of each byte prefix as a standalone word, reusing entries shared with the previous word."""
        merger = self._merger
        last_tokens = self._last_tokens
        inner_counts = self._going_on
        final_counts = self._cut_short
        common_length = 0
        for old, new in zip(self._word, word):
            if old != new:
                break
            common_length += 1
        del (
            last_tokens[common_length:],
            inner_counts[common_length + 1 :],
            final_counts[common_length + 1 :],
        )
        for end, byte in enumerate(word[common_length:], common_length + 1):
            final_counts.append(
                inner_counts[
                    end
                    - merger.lengths[merger.last_token(last_tokens, merger.final[byte])]
                ]
                + 1
            )
            last_tokens.append(merger.last_token(last_tokens, merger.inner[byte]))
            inner_counts.append(inner_counts[end - merger.lengths[last_tokens[-1]]] + 1)
        self._word = word
        return final_counts

    def _word_steps(self, word: str) -> list[int]:
        if deltas := self._known_words.get(word):
            return deltas
        encoded = word.encode()
        counts = self._byte_counts(encoded)
        if len(encoded) > len(word):
            counts = [
                count
                for count, next_byte in zip(counts, encoded + b" ")
                if next_byte & 0xC0 != 0x80
            ]
        elif word in ("'re", "'ve", "'ll"):
            # Without its last letter, the contraction is pre-tokenized as two single-byte words.
            counts = [0, 1, 2, counts[3]]
        deltas = list(map(sub, counts[1:], counts))
        if len(self._known_words) < _WORD_CACHE_SIZE:
            self._known_words[word] = deltas
        return deltas

    def _normalized_steps(self, text: str) -> list[int]:
        words, deltas = self._splitter.words(text), []
        if words == [text]:
            return self._word_steps(text)
        for word in words:
            deltas += [0] * (text.index(word, len(deltas)) - len(deltas))
            deltas += self._word_steps(word)
        return deltas + [0] * (len(text) - len(deltas))

    def _part_steps(self, part: str) -> list[int]:
        if part in self._specials:
            return [_NO_CUT_STEP] * (len(part) - 1) + [1]
        normalize = self._splitter.normalized
        normalized = normalize(part)
        deltas = self._normalized_steps(normalized)
        if len(normalized) == len(part) and normalized == part.lower():
            return deltas
        aligned_deltas, offset = [], 0
        for cluster in regex.findall(r"\X", part):
            normalized_cluster = normalize(cluster)
            cluster_deltas = deltas[offset : offset + len(normalized_cluster)]
            offset = offset + len(normalized_cluster)
            one_to_one = list(normalized_cluster) == [
                normalize(character) for character in cluster
            ]
            aligned_deltas += (
                cluster_deltas
                if one_to_one
                else [_NO_CUT_STEP] * (len(cluster) - 1) + [sum(cluster_deltas)]
            )
        return aligned_deltas

    def _steps_of_runs(self, runs: list[str]) -> list[list[int]]:
        deltas = {run: [] for run in runs}
        for run in sorted(runs, key=str.lower):
            for part in self._splitter.around_specials(run):
                deltas[run] += self._part_steps(part)
        return list(deltas.values())

    def tables(self, texts: pa.Array) -> Ragged:
        """Return the n + 1 prefix token counts for each text of n characters, starting with the empty prefix."""
        data = text_bytes(texts)
        characters = data.where(data.values & 0xC0 != 0x80)
        in_run = ~np.isin(np.arange(256), list(WHITE_SPACE))[characters.values]
        deltas = np.zeros(len(in_run), np.int32)
        deltas[1:][in_run[:-1]] = self._memory.per_text(
            texts, self._steps_of_runs
        ).values
        no_cut_mask = deltas == _NO_CUT_STEP
        deltas[no_cut_mask] = 0
        counts = np.cumsum(deltas, dtype=np.int32)
        counts -= np.repeat(counts[characters.offsets[:-1]], characters.sizes)
        counts[no_cut_mask] = NO_CUT
        return Ragged(counts, characters.offsets)

    def summaries(self, texts: pa.Array, limit: int, keep_prefixes: bool) -> pa.Array:
        tables = self.tables(texts)
        totals = tables.values[tables.offsets[1:] - 1].astype(np.int64)
        fitting_chars = tables.sizes - 1
        for row in np.flatnonzero(totals > limit):
            fitting_chars[row] = np.flatnonzero(
                (tables[row] != NO_CUT) & (tables[row] <= limit)
            )[-1]
        extra_fields = {"prefix_tokens": tables.to_lists()} if keep_prefixes else {}
        return make_struct_array(
            n_tokens=totals,
            over_limit=totals > limit,
            fitting_chars=fitting_chars,
            **extra_fields,
        )


def with_token_counts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    limit: int = 2048,
    text: str = "text",
    keep_prefixes: bool = False,
) -> DataFrame:
    """Add `n_tokens`, `over_limit`, and `fitting_chars`, the length of the longest prefix within `limit` tokens.

    `keep_prefixes` also adds the count table as `prefix_tokens`, for `tokens_in_prefix` and `chars_within_budget`.
    Entry i is the count the `tokenizers` library would return for the first i code points, or NO_CUT.

    Null, empty and blank texts have zero tokens, and long texts are not truncated. Duplicate rows each get their counts,
    and empty input produces empty output. No shuffle is required.
    """
    if limit < 0:
        raise ValueError("the limit must not be negative")

    def make_batch_counter():
        counter = PrefixCounter(vocabulary)
        return lambda texts: counter.summaries(texts, limit, keep_prefixes)

    schema = (
        f"{_COUNTS_SCHEMA}, prefix_tokens array<int>"
        if keep_prefixes
        else _COUNTS_SCHEMA
    )
    return with_struct_fields(
        docs, per_text(text, schema, make_batch_counter, TOKENIZER_SLICE_BYTES)
    )


def tokens_in_prefix(prefix_tokens: Column | str, chars: Column | int) -> Column:
    """Count the tokens in the first `chars` code points, capped at the text length. Null at an invalid cut point."""
    length = lit(chars)
    capped_length = when(
        length >= size(prefix_tokens), size(prefix_tokens) - 1
    ).otherwise(length)
    return nullif(get(prefix_tokens, capped_length.cast("int")), lit(NO_CUT))


def chars_within_budget(prefix_tokens: Column | str, budget: Column | int) -> Column:
    """Return the code point length of the longest prefix within `budget` tokens. Null for a null or negative budget."""
    return array_max(
        transform(
            prefix_tokens, lambda tokens, chars: when(tokens.between(0, budget), chars)
        )
    )
