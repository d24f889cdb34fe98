"""Detect licenses in documents by exact name matching and by matching text blocks against notice templates.

Template matching is an exact set-similarity join between corpus blocks and templates. Tokens are word bigrams, ordered
by the number of corpus blocks that contain them. A block can only reach the containment threshold if it has one of the
template's rarest tokens (prefix filter), enough tokens in total (length filter), and enough tokens remaining after the
first shared one (positional filter). The remaining candidates are verified by computing their exact overlap.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from farehouse.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    lookup_indices,
    make_struct_array,
)
from farehouse.llm.frames import per_text, temp_column_name, with_struct_fields
from farehouse.llm.license_texts import NAMES, TEMPLATES
from farehouse.llm.linking import as_fraction
from farehouse.llm.words import NOT_ALPHANUMERIC, Words, ngrams

_TOKEN_WORDS = 2
# Longer lines are assumed not to be hard-wrapped, so their line break ends a paragraph.
_WRAPPED_LINE_BYTES = 120
_FINDINGS_SCHEMA = (
    "n_words long, named array<struct<label: string, word: long>>, "
    "matches array<struct<label: string, word: long, containment: double, best: boolean>>"
)


def _blocks(words: Words) -> Ragged:
    """Split words into blocks at blank lines and after long lines, keeping a hard-wrapped notice in one block."""
    line_ends = words.line_ends()
    is_blank = np.diff(np.searchsorted(words.starts, line_ends), prepend=0) == 0
    return words.split_at(
        line_ends[is_blank | (np.diff(line_ends, prepend=-1) > _WRAPPED_LINE_BYTES)]
    )


def _encode_token_sets(blocks: Ragged, tokens: np.ndarray) -> Ragged:
    """Encode each block as a sorted set of indices into `tokens`. Drop other tokens, which cannot affect a match."""
    bigrams = ngrams(blocks, _TOKEN_WORDS)
    token_ids = lookup_indices(bigrams.values, tokens)
    return Ragged(token_ids, bigrams.offsets).where(token_ids >= 0).as_sets()


def _split_words(texts: Sequence[str]) -> Words:
    return Words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)


def _sort_tokens_by_frequency(
    df: DataFrame, text_col: str, tokens: np.ndarray
) -> np.ndarray:
    """Sort template tokens by corpus block frequency, rarest first. Collects one count per token to the driver."""

    def extract_token_ids(texts: pa.Array) -> pa.Array:
        words = Words(texts, NOT_ALPHANUMERIC)
        blocks = _blocks(words)
        sets = _encode_token_sets(blocks, tokens)
        return Ragged(
            sets.values, sets.offsets[np.searchsorted(blocks.offsets, words.offsets)]
        ).to_lists()

    token_ids_df = df.select(
        per_text(text_col, "array<int>", lambda: extract_token_ids).alias("held")
    )
    counts = dict(
        token_ids_df.select(explode("held").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    return tokens[
        sorted(range(len(tokens)), key=lambda token_id: counts.get(token_id, 0))
    ]


def _group_findings_by_text(
    words: Words, positions: np.ndarray, labels: pa.Array, **fields: np.ndarray
) -> pa.Array:
    """Group findings into one list per text, converting word positions from batch-relative to text-relative."""
    order = np.argsort(positions, kind="stable")
    text_ids = words.text_of(positions)
    findings = make_struct_array(
        label=labels, word=positions - words.offsets[text_ids], **fields
    ).take(order)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(text_ids, minlength=len(words))), findings
    )


class _LicenseScanner:
    def __init__(
        self,
        names: Mapping[str, str],
        templates: Sequence[tuple[str, str]],
        tokens: np.ndarray,
        threshold: Fraction,
    ):
        self._names = _split_words(list(names))
        self._name_labels = pa.array(names.values(), pa.string())
        self._tokens = tokens
        self._labels = pa.array([label for label, _ in templates], pa.string())
        self._templates = _encode_token_sets(
            _split_words([text for _, text in templates]), tokens
        )
        if not (self._names.sizes.all() and self._templates.sizes.all()):
            raise ValueError(f"a name needs a word and a template {_TOKEN_WORDS}")
        sizes = self._templates.sizes
        template_ids = self._templates.owners
        self._needed = -(-sizes * threshold.numerator // threshold.denominator)
        in_prefix = (
            self._templates.offsets[1:][template_ids] - np.arange(len(template_ids))
            >= self._needed[template_ids]
        )
        prefix_tokens = self._templates.values[in_prefix]
        counts = np.bincount(prefix_tokens, minlength=len(tokens))
        self._by_prefix_token = Ragged(
            template_ids[in_prefix][np.argsort(prefix_tokens)], sizes_to_offsets(counts)
        )

    def _named(self, words: Words) -> pa.Array:
        positions = [np.zeros(0, np.int64)]
        for name_id in range(len(self._names)):
            name = self._names[name_id]
            starts = np.flatnonzero(words.values == name[0])
            starts = starts[
                starts + len(name) <= words.offsets[words.text_of(starts) + 1]
            ]
            positions.append(
                starts[
                    (words.values[starts[:, None] + np.arange(len(name))] == name).all(
                        axis=1
                    )
                ]
            )
        name_ids = np.repeat(
            np.arange(len(self._names)), [len(starts) for starts in positions[1:]]
        )
        return _group_findings_by_text(
            words, np.concatenate(positions), self._name_labels.take(name_ids)
        )

    def _candidates(self, sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (block, template) pairs that pass the prefix, length and positional filters."""
        hits = self._by_prefix_token.take(sets.values)
        block_ids = sets.owners[hits.owners]
        template_ids = hits.values
        length_mask = sets.sizes[block_ids] >= self._needed[template_ids]
        position_mask = (
            sets.offsets[block_ids + 1] - hits.owners >= self._needed[template_ids]
        )
        pairs = np.unique((block_ids << 32 | template_ids)[length_mask & position_mask])
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _matches(self, words: Words) -> pa.Array:
        blocks = _blocks(words)
        sets = _encode_token_sets(blocks, self._tokens)
        block_ids, template_ids = self._candidates(sets)
        tokens = self._templates.take(template_ids)
        in_block = (
            lookup_indices(
                block_ids[tokens.owners] << 32 | tokens.values,
                sets.owners << 32 | sets.values,
            )
            >= 0
        )
        overlap = tokens.where(in_block).sizes
        mask = overlap >= self._needed[template_ids]
        block_ids = block_ids[mask]
        template_ids = template_ids[mask]
        containment = (overlap / tokens.sizes)[mask]
        max_containment = np.zeros(len(blocks))
        np.maximum.at(max_containment, block_ids, containment)
        labels = self._labels.take(template_ids)
        is_best = containment == max_containment[block_ids]
        return _group_findings_by_text(
            words,
            blocks.offsets[block_ids],
            labels,
            containment=containment,
            best=is_best,
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words(texts, NOT_ALPHANUMERIC)
        return make_struct_array(
            n_words=words.sizes, named=self._named(words), matches=self._matches(words)
        )


def _concat_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def with_licenses(
    df: DataFrame,
    names: Mapping[str, str] = NAMES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Add the license findings for each row's full text. The texts are scanned twice and never shuffled.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z case-folded. Positions are zero-based.

    - `n_words`: the word count. `n_base`: the number of occurrences of `names` (phrase: label). `first_word` and
      `last_word`: the start positions of the first and last occurrence, or null. `base_labels`: the names' labels.
    - `matches`: each block containing at least a `threshold` fraction of the tokens of one of `templates` (label,
      text), with the label, the block's start position, the containment, and whether it is the block's best match.
    - `labels`: the base labels plus those of the best matches. Labels are deduplicated, sorted and comma-separated.
    - `score`: 1 if the text contains a license name, otherwise the maximum containment, or 0 if nothing matches.

    A null or empty text has no words or labels. Duplicate rows are kept, and empty input returns an empty DataFrame.
    """
    tokens = np.unique(
        ngrams(_split_words([text for _, text in templates]), _TOKEN_WORDS).values
    )
    scanner = _LicenseScanner(
        names,
        templates,
        _sort_tokens_by_frequency(df, text_col, tokens),
        as_fraction(threshold),
    )
    temp_col = temp_column_name()
    mentions = col(temp_col)["named"]
    matches = col(temp_col)["matches"]
    best_matches = F.filter(matches, lambda match: match["best"])
    summary = struct(
        col(temp_col)["n_words"].alias("n_words"),
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["word"]).alias("first_word"),
        array_max(mentions["word"]).alias("last_word"),
        _concat_labels(mentions["label"]).alias("base_labels"),
        _concat_labels(concat(mentions["label"], best_matches["label"])).alias(
            "labels"
        ),
        coalesce(
            when(size(mentions) > 0, 1.0), array_max(matches["containment"]), lit(0.0)
        ).alias("score"),
        matches.alias("matches"),
    )
    return with_struct_fields(
        df.withColumn(temp_col, per_text(text_col, _FINDINGS_SCHEMA, lambda: scanner)),
        summary,
    ).drop(temp_col)
