"""Word-level alignment of excerpts against a source text to find near-duplicate passages, regardless of line breaks."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from farehouse.llm.words import Words, ngrams


class ExcerptBatch:
    """A batch of texts, tokenized together into words and shingles."""

    def __init__(self, texts: pa.Array, width: int):
        self._words = Words(texts)
        self._grams = ngrams(self._words, width)
        self._is_break = np.zeros(len(self._words.values) + 1, bool)
        self._is_break[self._words.split_at(self._words.line_ends()).offsets] = True

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a text's words, shingles and line break flags (one before each word and one after the last)."""
        offsets = self._words.offsets
        return (
            self._words[row],
            self._grams[row],
            self._is_break[offsets[row] : offsets[row + 1] + 1],
        )


class SourceIndex:
    """An inverted shingle index of a source text, used to find copied passages of at least `min_words` words."""

    def __init__(
        self,
        words: np.ndarray,
        shingles: np.ndarray,
        width: int,
        min_words: int,
        threshold: Fraction,
    ):
        self._words = words
        self._grams = shingles
        self._width = width
        self._min_words = min_words
        self._top, self._bottom = threshold.as_integer_ratio()
        order = shingles.argsort()
        is_last = np.ones(len(shingles), bool)
        is_last[:-1] = shingles[order[1:]] != shingles[order[:-1]]
        ranks, (self._last,) = is_last.cumsum() - is_last, is_last.nonzero()
        self._distinct = shingles[order[self._last]]
        self._counts = np.bincount(ranks)
        self._postings = np.sort(ranks << 32 | order)

    def copied(
        self, words: np.ndarray, shingles: np.ndarray, is_break: np.ndarray
    ) -> list[list[int]]:
        """Return the [start, end) word spans of an excerpt's near-duplicate passages, excluding entirely new lines."""
        ranks = self._distinct[:-1].searchsorted(shingles)
        (hits,) = (self._distinct[ranks] == shingles).nonzero()
        if len(hits) * self._bottom < (self._min_words - self._width + 1) * self._top:
            return []
        src_hits = self._places(hits, ranks[hits])
        padded_mask = np.zeros(len(words) + 2, bool)
        is_duplicate = padded_mask[1:-1]
        # A gap of at least `min_words` unmatched words separates two passages instead of counting as an edit.
        (gaps,) = (hits[1:] - hits[:-1] >= self._min_words + self._width).nonzero()
        for first, stop in pairwise([0, *(gaps + 1).tolist(), len(hits)]):
            for start, end in self._passages(
                words, shingles, is_break, hits[first:stop], src_hits[first:stop]
            ):
                is_duplicate[start:end] = True
        line_ids = is_break[:-1].cumsum()
        is_unmatched_line = np.bincount(line_ids) >= self._width
        is_unmatched_line[line_ids[hits]] = is_unmatched_line[
            line_ids[hits + self._width - 1]
        ] = False
        is_duplicate &= ~is_unmatched_line[line_ids]
        return (
            (padded_mask[1:] != padded_mask[:-1]).nonzero()[0].reshape(-1, 2).tolist()
        )

    def _places(self, hits: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return each matched shingle's source position, anchoring ambiguous matches on the nearest rarest shingle."""
        counts = self._counts[ranks]
        last = self._last[ranks]
        if counts.max() == 1:
            return self._postings[last] & 0xFFFFFFFF
        first = last - counts + 1
        rarest = np.flatnonzero(counts == counts.min())
        anchors = rarest[
            np.searchsorted((hits[rarest][:-1] + hits[rarest][1:]) // 2, hits)
        ]
        expected = (
            (ranks << 32)
            + (self._postings[first[anchors]] & 0xFFFFFFFF)
            + hits
            - hits[anchors]
        )
        insertion_points = np.searchsorted(self._postings, expected)
        below, above = (
            self._postings[np.clip(insertion_points - step, first, last)]
            for step in (1, 0)
        )
        return (
            np.where(abs(expected - below) <= abs(above - expected), below, above)
            & 0xFFFFFFFF
        )

    def _passages(
        self,
        words: np.ndarray,
        shingles: np.ndarray,
        is_break: np.ndarray,
        hits: np.ndarray,
        src_hits: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield the longest near-duplicate passage that starts at each run of shared shingles and ends with such a run.

        The source span extends from the position of the passage's first shingle to that of its last or, if runs were
        reordered, covers all of its matched shingles.
        """
        min_span = max(self._min_words - 3 * self._width, 0)
        if hits[-1] - hits[0] < min_span:
            return
        (run_breaks,) = (
            (hits[1:] - hits[:-1] != 1) | (src_hits[1:] - src_hits[:-1] != 1)
        ).nonzero()
        if not len(run_breaks):
            bounds = (
                hits[0],
                hits[-1] + self._width,
                src_hits[0],
                src_hits[-1] + self._width,
            )
            if passage := self._verified(words, shingles, is_break, *map(int, bounds)):
                yield passage
            return
        run_ends = np.append(run_breaks, len(hits) - 1)
        prev_positions = (
            _find_previous_occurrences(shingles[hits[0] : hits[-1] + 1]) + hits[0]
        )
        last_covered = -1
        run_starts = np.append(0, run_ends[:-1] + 1)
        min_ends = np.searchsorted(hits, hits[run_starts] + min_span)
        scores = self._surplus(hits - hits[0], prev_positions < hits[0])
        score_upper_bounds = (
            np.maximum.accumulate(scores[::-1])[::-1] + self._bottom - self._top
        )
        for first, min_end in zip(run_starts.tolist(), min_ends.tolist()):
            min_end = max(min_end, last_covered + 1)
            if min_end == len(hits) or score_upper_bounds[min_end] < scores[first]:
                continue
            ends = run_ends[run_ends >= min_end]
            start = hits[first]
            is_first = prev_positions[start - hits[0] :] < start
            sizes = is_first.cumsum()[hits[ends] - start]
            overlaps = is_first[hits[first:] - start].cumsum()[ends - first]
            if not (overlaps * self._bottom >= sizes * self._top).any():
                continue
            lows = np.array(
                [
                    src_hits[first].repeat(len(ends)),
                    np.minimum.accumulate(src_hits[first:])[ends - first],
                ]
            )
            highs = np.array(
                [src_hits[ends], np.maximum.accumulate(src_hits[first:])[ends - first]]
            )
            union_sizes = sizes + np.maximum(highs - lows - (ends - first), 0)
            is_candidate = (
                np.minimum(overlaps, highs - lows + 1) * self._bottom
                >= union_sizes * self._top
            )
            for end, variant in zip(
                *(axis[::-1].tolist() for axis in is_candidate.T.nonzero())
            ):
                bounds = (
                    start,
                    hits[ends[end]] + self._width,
                    lows[variant, end],
                    highs[variant, end] + self._width,
                )
                if passage := self._verified(
                    words, shingles, is_break, *map(int, bounds)
                ):
                    last_covered = ends[end]
                    yield passage
                    break

    def _surplus(self, hits: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return a cumulative score of matched vs. unmatched shingles. Spans with a net decrease miss the threshold."""
        unmatched_counts = np.cumsum(is_first)[hits] - np.cumsum(is_first[hits])
        return (self._bottom - self._top) * np.arange(
            len(hits)
        ) - self._top * unmatched_counts

    def _verified(
        self,
        words: np.ndarray,
        shingles: np.ndarray,
        is_break: np.ndarray,
        start: int,
        end: int,
        low: int,
        high: int,
    ) -> tuple[int, int] | None:
        """Return the span [start, end) if its exact Jaccard similarity to source span [low, high) meets the threshold.

        An edit near a line boundary may leave too few words to form a shingle. The span is extended to include them
        if the boundary word matches the source.
        """
        before = range(1, min(self._width, start, low) + 1)
        after = range(
            1, min(self._width, len(words) - end, len(self._words) - high) + 1
        )
        prefix = max(
            (
                n
                for n in before
                if is_break[start - n] and words[start - n] == self._words[low - n]
            ),
            default=0,
        )
        suffixes = (
            n
            for n in after
            if is_break[end + n] and words[end + n - 1] == self._words[high + n - 1]
        )
        suffix = max(suffixes, default=0)
        for left, right in dict.fromkeys(
            [(prefix, suffix), (prefix, 0), (0, suffix), (0, 0)]
        ):
            if end + right - (start - left) < self._min_words:
                continue
            excerpt_shingles = shingles[start - left : end + right - self._width + 1]
            if self._are_similar(
                excerpt_shingles,
                self._grams[low - left : high + right - self._width + 1],
            ):
                return start - left, end + right
        return None

    def _are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        if left.tobytes() == right.tobytes():
            return True
        union_size = _count_distinct(np.concatenate([left, right]))
        return (
            _count_distinct(left) + _count_distinct(right) - union_size
        ) * self._bottom >= union_size * self._top


def _count_distinct(values: np.ndarray) -> int:
    sorted_values = np.sort(values)
    return len(values) - np.count_nonzero(sorted_values[1:] == sorted_values[:-1])


def _find_previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    prev_positions = np.full(len(values), -1)
    duplicate_indices = np.flatnonzero(values[order[1:]] == values[order[:-1]])
    prev_positions[order[duplicate_indices + 1]] = order[duplicate_indices]
    return prev_positions
