import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from seamark.llm.words import Words, iter_chunks
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.none()
    | st.text("aAé \n\x00", max_size=12)
    | st.text("ab", min_size=30, max_size=35),
    max_size=6,
)


@pytest.fixture(scope="module", autouse=True)
def loaded_arrow():
    """Warm up Arrow: building its first array imports pandas, which would count towards the Hypothesis deadline."""
    pa.array([], pa.string())


@given(TEXTS, st.booleans())
def test_tokenisation_matches_split_and_hashes_match_only_for_equal_words(texts, lower):
    words = Words.of(pa.array(["left out", *texts], pa.string())[1:], lower=lower)
    expected = [word for text in texts for word in words_of(text, lower)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.spaced()[0].tobytes() == b"".join(word + b" " for word in expected)
    assert (
        len(set(zip(expected, words.hashes.tolist())))
        == len(set(expected))
        == len(set(words.hashes.tolist()))
    )


@given(TEXTS, st.randoms())
def test_cut_removes_only_masked_words(texts, rng):
    column = pa.array(texts, pa.string())
    words = Words.of(column)
    drop_mask = [rng.random() < 0.5 for _ in range(len(words))]
    remaining_texts = words.cut(column, np.array(drop_mask, bool)).to_pylist()
    mask_iter = iter(drop_mask)
    assert list(map(words_of, remaining_texts)) == [
        [word for word in words_of(text) if not next(mask_iter)] for text in texts
    ]
    assert [text is None for text in remaining_texts] == [
        text is None for text in texts
    ]


def test_chunks_cover_all_texts_within_row_and_size_limits():
    texts = pa.array([""] * 40_000 + ["x" * 300_000] * 10)
    chunks = [texts[chunk] for chunk in iter_chunks(texts)]
    assert pa.concat_arrays(chunks) == texts
    assert all(
        len(chunk) <= 2**14 and sum(map(len, chunk.to_pylist())) < 2**20 + 300_000
        for chunk in chunks
    )
