"""A byte-pair encoding (BPE) vocabulary with end-of-word suffixes, and the merge step used to encode and count tokens.

The merge step relies on a property of BPE: dropping the last token of an encoding leaves the encoding of the remaining
prefix. The last token of every prefix of a word therefore determines the full encoding, and the last token of a longer
prefix can be computed incrementally from those of the shorter ones.
"""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from farehouse.llm.arrays import Ragged

DEFAULT_FILE = "word_bpe_49k.json"
# Tokenization uses larger slices than the default because its cost scales with the number of distinct words.
TOKENIZER_SLICE_BYTES = 3 * 2**19

_MOST_REMEMBERED = 2**20
_MAX_CROSSINGS = 2**18
# The only supported preprocessing: NFC, whitespace collapsing, lowercasing, and the split pattern below.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def _build_byte_alphabet() -> str:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    fallback = iter(range(256, 512))
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != 32 else next(fallback))
        for byte in range(256)
    )


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Tokens indexed by id, merges as (left id, right id, merged id) rows in rank order, and special tokens."""

    tokens: list[str]
    merges: np.ndarray
    specials: dict[str, int]
    word_end: str

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Vocabulary":
        """Load a `tokenizers` JSON file, by default from TOKENIZER_DIR. Raise ValueError if it is unsupported."""
        path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE
        config = json.loads(path.read_text(encoding="utf-8"))
        model = config["model"]
        added = config["added_tokens"]
        is_supported = (
            model.get("end_of_word_suffix")
            and not any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            and not any(
                token[flag]
                for token in added
                for flag in ("single_word", "lstrip", "rstrip", "normalized")
            )
            and config["normalizer"]
            == {"type": "Sequence", "normalizers": _NORMALIZERS}
            and config["pre_tokenizer"]
            == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
            and config["decoder"] is None
        )
        if not is_supported:
            raise ValueError(
                f"{path} is not a lower-casing byte-pair tokenizer with word ends"
            )
        special_tokens = {token["content"]: token["id"] for token in added}
        ids = model["vocab"] | special_tokens
        merges = np.array(
            [
                (ids[left], ids[right], ids[left + right])
                for left, right in model["merges"]
            ],
            np.int32,
        )
        if (np.diff(merges[:, 2]) <= 0).any() or (merges[:, :2] >= merges[:, 2:]).any():
            raise ValueError(f"the ids in {path} do not follow the order of its merges")
        return cls(
            sorted(ids, key=ids.get),
            merges,
            special_tokens,
            model["end_of_word_suffix"],
        )


class PreTokenizer:
    """Splits a run of text that contains no ASCII whitespace into words, which are encoded independently."""

    def __init__(self, vocabulary: Vocabulary):
        # Skip whitespace collapsing, since the split drops whitespace anyway. This preserves character offsets.
        config = {
            "normalizer": {
                "type": "Sequence",
                "normalizers": [{"type": "NFC"}, {"type": "Lowercase"}],
            },
            "pre_tokenizer": _PRE_TOKENIZERS[0],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        # Unicode versions disagree on what counts as a letter outside Latin-1, so defer to `tokenizers` there.
        self._unicode = Tokenizer.from_str(json.dumps(config))
        self._is_latin = re.compile("[!-~\xa1-\xff]*").fullmatch
        self._latin_words = regex.compile(_WORD_PATTERN).findall
        special_tokens = sorted(vocabulary.specials, key=len, reverse=True)
        self.around_specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        ).split

    def normalized(self, text: str) -> str:
        return (
            text.lower()
            if self._is_latin(text)
            else self._unicode.normalizer.normalize_str(text)
        )

    def words(self, normalized: str) -> list[str]:
        if not self._is_latin(normalized):
            return [
                word
                for word, _ in self._unicode.pre_tokenizer.pre_tokenize_str(normalized)
            ]
        return [normalized] if normalized.isalpha() else self._latin_words(normalized)


class BpeMerger:
    """Computes the last token of a word prefix from the last tokens of all shorter prefixes."""

    def __init__(self, vocabulary: Vocabulary):
        ids = {token: token_id for token_id, token in enumerate(vocabulary.tokens)}
        self.inner = [ids[char] for char in _build_byte_alphabet()]
        self.final = [
            ids[char + vocabulary.word_end] for char in _build_byte_alphabet()
        ]
        self.lengths = [1] * len(ids)
        self._right_part = [-1] * len(ids)
        self._merged: dict[int, int] = {}
        self._crossings: dict[int, int] = {}
        for left, right, merged in vocabulary.merges.tolist():
            self.lengths[merged] = self.lengths[left] + self.lengths[right]
            self._right_part[merged] = right
            self._merged[left << 32 | right] = merged

    def _crossing(self, prev_token: int, token: int) -> int:
        """Return the id that `token` first merges into after a prefix ending in `prev_token`, or -1 if there is none.

        Each nested right child of `prev_token` was the prefix's last token at some stage of merging. It merges with
        `token` if that merge ranks ahead of the merge with its left neighbour.
        """
        suffix = prev_token
        parent = len(self.lengths)
        first_merge = -1
        while suffix >= 0:
            merged = self._merged.get(suffix << 32 | token, parent)
            if merged < parent:
                first_merge = merged
            suffix, parent = self._right_part[suffix], suffix
        if len(self._crossings) >= _MAX_CROSSINGS:
            self._crossings.clear()
        self._crossings[prev_token << 32 | token] = first_merge
        return first_merge

    def last_token(self, last_tokens: list[int], token: int) -> int:
        """Return the last token after appending the single-byte `token` to a prefix.

        `last_tokens[i]` is the last token of the first i + 1 bytes.
        """
        end = len(last_tokens)
        pos = end - 1
        while pos >= 0:
            merged = self._crossings.get(
                last_tokens[pos] << 32 | token
            ) or self._crossing(last_tokens[pos], token)
            if merged < 0:
                break
            token, pos = merged, end - self.lengths[merged]
        return token


class RunCache:
    """Per-task cache of integer results for each run of text between ASCII whitespace. Tokens never span runs."""

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        self._runs, self._values = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def per_text(
        self, texts: pa.Array, compute: Callable[[list[str]], list[list[int]]]
    ) -> Ragged:
        """Return the concatenated values of each text's runs. `compute` is called with the cache misses."""
        if (
            len(self._runs) > _MOST_REMEMBERED
            or len(self._values.values) > 8 * _MOST_REMEMBERED
        ):
            self._forget()
        split_texts = pc.ascii_split_whitespace(texts)
        runs = split_texts.flatten().dictionary_encode()
        batch_indices = (
            pc.index_in(self._runs, value_set=runs.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(runs.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = runs.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._runs) + np.arange(len(misses))
        self._runs = pa.concat_arrays([self._runs, misses])
        self._values = pa.concat_arrays(
            [self._values, pa.array(compute(misses.to_pylist()), self._values.type)]
        )
        run_values = Ragged.from_lists(
            self._values.take(cache_indices[runs.indices.to_numpy()])
        )
        return Ragged(
            run_values.values, run_values.offsets[split_texts.offsets.to_numpy()]
        )
