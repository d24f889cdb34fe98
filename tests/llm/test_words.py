import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm.words import (
    NOT_ALPHANUMERIC,
    WHITE_SPACE,
    Words,
    shingle_sets,
    slice_bounds,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, bare_words_of, shingle_set, words_of

TEXTS = st.lists(
    st.none() | st.text("abAB \n\t.-é\x00", max_size=60), min_size=1, max_size=6
)


@pytest.mark.parametrize(
    ("separators", "split"),
    [(WHITE_SPACE, words_of), (NOT_ALPHANUMERIC, bare_words_of)],
)
@given(texts=TEXTS)
@settings(deadline=None, database=None, derandomize=True)
def test_hashes_match_if_and_only_if_words_match(separators, split, texts):
    hashed = Words(pa.array(texts, pa.string()), separators)
    expected = [split(text) for text in texts]
    assert hashed.sizes.tolist() == [len(words) for words in expected]
    all_words = [word for words in expected for word in words]
    assert (
        len(set(zip(all_words, hashed.values)))
        == len(set(all_words))
        == len(set(hashed.values))
    )


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    words = ["a" * index + "b" + "a" * (39 - index) for index in range(40)]
    words += [
        "0" * 8 + "1" * 8 + "2" * 8,
        "0" * 8 + "2" * 8 + "1" * 8,
        "a" * 8,
        "a" * 8 + "\x00",
    ]
    assert len(set(Words(pa.array([" ".join(words)])).values)) == len(words)


@given(texts=TEXTS)
@settings(deadline=None, database=None, derandomize=True)
def test_hashing_preserves_shingle_set_overlap(texts):
    texts += EDGE_CASE_TEXTS
    hashed = shingle_sets(pa.array(texts, pa.string()), 3)
    expected = [shingle_set(text, 3) for text in texts]
    assert hashed.sizes.tolist() == [len(shingles) for shingles in expected]
    for row in range(1, len(texts)):
        assert len(set(hashed[row]) & set(hashed[row - 1])) == len(
            expected[row] & expected[row - 1]
        )


def test_slice_bounds_cover_all_rows_and_isolate_long_texts():
    texts = pa.array(["ab", None, "cd", "long enough", "e"])
    assert list(slice_bounds(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]
