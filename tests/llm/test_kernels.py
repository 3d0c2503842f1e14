"""The array code that runs inside tasks, against plain Python."""

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from exospark.llm import bwt
from exospark.llm.blocks import slice_by_size
from exospark.llm.hashing import WordHashes, mix64
from exospark.llm.packing import pack_bins
from exospark.llm.perfect_hash import PerfectHash
from exospark.llm.quality_classifier import likelihood_gradients
from exospark.llm.queries import get_training_encoder
from exospark.llm.tokenizing import Encoder, get_tokenizer_path

fast_settings = settings(max_examples=150, deadline=None, database=None)
byte_strings = st.lists(
    st.sampled_from([b"a", b"b", b"\xff", b"abababababab"]), max_size=8
).map(b"".join)


@pytest.mark.parametrize(
    "depth, stride", [(3, 1), (20, 1), (200, 1), (6, 3), (20, 5), (200, 5)]
)
@fast_settings
@given(
    shards=st.lists(
        st.lists(byte_strings, min_size=1, max_size=4), min_size=1, max_size=4
    )
)
def test_merged_transforms_order_all_suffixes_and_give_their_common_prefixes(
    shards, depth, stride
):
    transforms, suffixes = [], []
    for shard in shards:
        joined = b"".join(each + b"\0" for each in shard)
        ordered = sorted(
            (joined[at : joined.index(0, at)], at) for at in range(len(joined))
        )
        transforms.append(bwt.compute_bwt(np.frombuffer(joined, np.uint8)))
        assert transforms[-1].tolist() == [joined[at - 1] for _, at in ordered]
        lengths = np.array([len(each) for each in shard])
        assert bwt.recover_suffix_array(transforms[-1], lengths).tolist() == [
            at for _, at in ordered
        ]
        suffixes += [suffix[:depth] for suffix, _ in ordered]

    interleave, common = bwt.merge(transforms, depth, stride)
    assert sorted(interleave) == list(range(len(suffixes)))
    assert [suffixes[row] for row in interleave] == sorted(suffixes)
    shared = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in pairwise(sorted(suffixes))),
    ]
    assert common.tolist() == [length - length % stride for length in shared]
    if depth == 200:
        everything = np.frombuffer(
            b"".join(each + b"\0" for shard in shards for each in shard), np.uint8
        )
        assert (
            np.concatenate(transforms)[interleave].tolist()
            == bwt.compute_bwt(everything).tolist()
        )


@fast_settings
@given(
    st.lists(
        st.lists(st.sampled_from([*"ab\0é \n\t\xa0", "abcdefgh"]), max_size=14).map(
            "".join
        ),
        min_size=1,
    )
)
def test_ngrams_have_equal_hashes_exactly_if_they_are_equal(texts):
    words = WordHashes(pa.array(texts))
    split = [text.encode().split() for text in texts]
    assert words.counts.tolist() == [len(each) for each in split]
    for n, hashes in enumerate(words.ngrams(3), 1):
        grams = [
            tuple(each[max(end - n, 0) : end])
            for each in split
            for end in range(1, len(each) + 1)
        ]
        assert (
            len(set(grams))
            == len(set(hashes.tolist()))
            == len(set(zip(grams, hashes.tolist())))
        )


def test_slices_cover_all_rows_however_large():
    assert list(slice_by_size(np.array([4, 4, 4, 50, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(slice_by_size(np.array([], int), 10)) == []


@pytest.mark.parametrize("n_keys", [0, 1, 2, 63, 50_000])
def test_perfect_hash_is_a_bijection_onto_the_slots(n_keys):
    keys = mix64(np.arange(n_keys) - 5)
    stored = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(stored).slots(keys)) == list(range(n_keys))
    assert 8 * len(stored) <= 3.5 * n_keys + 1024


def test_perfect_hash_refuses_repeated_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(mix64(np.array([1, 2, 1])))


def test_encoding_word_by_word_gives_the_ids_of_the_whole_text(plain_ids, monkeypatch):
    monkeypatch.setattr("exospark.llm.tokenizing._REMEMBERED_WORDS", 20)
    encoder = get_training_encoder()
    tricky = st.sampled_from(
        [*" \n\x0b\x1c\x85\xa0~'sΣİÉßЯ.,#1", "\u0301", "word", "<|endoftext|>", " ~ "]
    )

    @fast_settings
    @given(
        st.lists(
            st.lists(tricky | st.characters(codec="utf-8"), max_size=25).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def compare(texts):
        ((_, ids, offsets),) = encoder.encode([pa.record_batch({"text": texts})])
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            plain_ids(text) for text in texts
        ]

    compare()


def test_a_tokenizer_that_keeps_white_space_encodes_whole_texts():
    path = get_tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        Encoder.from_file(path, 50256, word_wise=True)
    ((_, ids, offsets),) = Encoder.from_file(path, 50256).encode(
        [pa.record_batch({"text": ["Hello world", ""]})]
    )
    assert (ids.tolist(), offsets.tolist()) == ([15496, 995, 50256, 50256], [0, 3, 4])


def test_large_items_are_paired_before_small_ones_take_the_tightest_gap():
    lengths = [5, 10, 20, 33, 34, 35, 40, 55, 80, 100]
    bins = [[lengths[item] for item in items] for items in pack_bins(lengths, 100)]
    assert bins == [[100], [80, 20], [55, 40, 5], [35, 34, 10], [33]]


@fast_settings
@given(st.lists(st.integers(1, 60), max_size=40).map(sorted))
def test_bins_hold_every_item_and_pair_as_many_large_ones_as_possible(lengths):
    bins = pack_bins(lengths, 60)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(sum(lengths[item] for item in items) <= 60 for items in bins)
    large = [length for length in lengths if length > 20]
    fewest = 0
    while large:
        fewest, longest = fewest + 1, large.pop()
        large = large[1:] if large and large[0] + longest <= 60 else large
    assert sum(lengths[items[0]] > 20 for items in bins) == fewest


def test_ordinal_gradients_match_finite_differences():
    levels = np.array([0, 1, 2, 3, 1])
    point = np.array([0.3, -1.0, 2.0, 0.1, 4.0, -1.0, 0.5, 1.5])

    def loss(values: np.ndarray) -> float:
        cumulative = 1 / (1 + np.exp(values[:5, None] - values[5:]))
        return -np.log(
            np.diff(cumulative, prepend=0, append=1)[np.arange(5), levels]
        ).sum()

    numeric = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in 1e-6 * np.eye(8)
    ]
    np.testing.assert_allclose(
        np.concatenate(likelihood_gradients(point[:5], levels, point[5:])),
        numeric,
        atol=1e-6,
    )
