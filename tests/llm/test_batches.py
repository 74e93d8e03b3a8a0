"""Test vectorised hashing against plain Python tokenization."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm import batches
from tests.llm.corpus import make_shingles, split_words

TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x0b", "\x1c", "\x00", " ", "a", "é", "abcdefgh", "x" * 31]
)
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=6
)


def assert_one_to_one(items, hashes):
    assert [len(row) for row in items] == [
        len(hashes.row(n)) for n in range(len(items))
    ]
    pairs = set(zip([item for row in items for item in row], hashes.values))
    assert (
        len(pairs)
        == len({item for item, _ in pairs})
        == len({value for _, value in pairs})
    )


@given(texts=TEXTS)
@settings(max_examples=200)
def test_hashes_map_one_to_one_to_words_and_shingles(texts):
    array = pa.array(["not part of the slice", *texts]).slice(1)
    assert_one_to_one([split_words(text) for text in texts], batches.hash_words(array))
    assert_one_to_one(
        [make_shingles(text, 3) for text in texts], batches.hash_shingles(array, 3)
    )


def test_rebatch_by_size_does_not_split_texts():
    texts = ["a" * size for size in (0, 1_500_000, 700_000, 5_000_000, 1, 0)]
    rebatched = list(batches.rebatch_by_size([pa.record_batch({"text": texts})]))
    assert len(rebatched) == 3
    assert [text for batch in rebatched for text in batch["text"].to_pylist()] == texts
