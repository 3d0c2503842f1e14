"""Batch tokenization of text using a Hugging Face tokenizer definition."""

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from exospark.functions.arrays import Ragged, prefix_sums
from exospark.llm.blocks import slice_batches_by_bytes

_REMEMBERED_WORDS = 600_000
_TRAILING_PUNCTUATION = ".,;:!?#$%&*"
# Upper bound of the main Latin, Greek and Cyrillic blocks.
_MAX_SIMPLE_CODE_POINT = 0x52F
_PROBE_TEXT = " It's  a\tprobe,\r\nwith 12 ÉTÉS?! \x0b\u0301and\x0c'more' . "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer definition in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return array(
        "I", tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
    ).tobytes()


class _WordTokenCache(dict):
    """A lazily populated cache of packed token ids, keyed by word.

    Normalising and pre-tokenizing a word costs more than applying its merges. The cache therefore precomputes the
    normalised form of each letter that does not split a word, and passes words made up of those letters directly to
    the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._spellings = {}
        for letter in filter(str.isalpha, map(chr, range(_MAX_SIMPLE_CODE_POINT + 1))):
            letter_pieces, word_pieces = (
                self._pieces(text) for text in (letter, f"a{letter}a")
            )
            if len(letter_pieces) == 1 and word_pieces == [f"a{letter_pieces[0]}a"]:
                self._spellings[ord(letter)] = letter_pieces[0]
        word_pattern = (
            f"[{''.join(map(chr, self._spellings))}]+" if self._spellings else "(?!)"
        )
        self._plain = re.compile(
            f"({word_pattern})([{_TRAILING_PUNCTUATION}]*)"
        ).fullmatch

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer is not None
            else [text]
        )

    def __missing__(self, word: bytes) -> bytes:
        if not (match := self._plain(text := word.decode())):
            ids = _encode(self._tokenizer, text)
        elif punctuation_len := len(match[2]):
            return self[word[:-punctuation_len]] + self[word[-punctuation_len:]]
        else:
            ids = array(
                "I",
                [token.id for token in self._merge(text.translate(self._spellings))],
            ).tobytes()
        self[word] = ids
        return ids


@dataclass(frozen=True)
class Encoder:
    """Encodes each document as token ids, without special tokens, followed by ``end_id``.

    A tokenizer that discards whitespace encodes a word the same way in any context. For such tokenizers, ``word_wise``
    enables a per-worker word cache, which produces the same ids several times faster.
    """

    definition: str
    end_id: int
    word_wise: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, word_wise: bool = False) -> "Encoder":
        """Load a ``tokenizers`` JSON file. Its contents are shipped with the job, so executors need no local copy."""
        definition = Path(path).read_text(encoding="utf-8")
        probe_encoder = cls(definition, end_id)
        if word_wise and probe_encoder._by_word(pa.array([_PROBE_TEXT]))[
            0
        ].tobytes() != _encode(probe_encoder._tokenizer, _PROBE_TEXT):
            raise ValueError(
                f"{path} keeps white space or punctuation in its words, so it must encode whole texts."
            )
        return cls(definition, end_id, word_wise)

    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _remembered(self) -> _WordTokenCache:
        return _WordTokenCache(self._tokenizer)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        cache = self._remembered
        packed_ids = list(map(cache.__getitem__, words))
        # Frequent words tend to be cached early, so evict the newest entries first.
        for _ in range(len(cache) - _REMEMBERED_WORDS):
            cache.popitem()
        ids = Ragged(pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices))
        return (
            ids.values.view(np.uint32),
            ids.offsets[prefix_sums(word_lists.value_lengths().to_numpy())] // 4,
        )

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = Ragged(
            pa.array(
                [_encode(self._tokenizer, text) for text in texts.to_pylist()],
                pa.large_binary(),
            )
        )
        return ids.values.view(np.uint32), ids.offsets // 4

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield batch slices, each with the concatenated token ids of its ``text`` column and the per-row offsets."""
        for rows in slice_batches_by_bytes(batches):
            ids, offsets = (self._by_word if self.word_wise else self._by_text)(
                rows["text"]
            )
            yield rows, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )
