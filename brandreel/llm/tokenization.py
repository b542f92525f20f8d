"""Corpus tokenization with a cache, so that each distinct word is tokenized only once."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from brandreel.llm.words import (
    to_list_array,
    lengths_to_offsets,
    byte_class,
    split_and_encode_strings,
    utf8_bytes,
)

# Once the cache is full, new words are re-tokenized in every slice. Frequent words are cached by then.
MAX_REMEMBERED_WORDS = 1_000_000

_WORDS_PER_CALL = 512
_ALPHANUMERIC, _PUNCTUATION = byte_class(rb"[A-Za-z0-9]"), byte_class(rb"[.,;:!?#*$%&]")
_PRINTABLE = byte_class(rb"[!-~]")
_BLANK = byte_class(rb"[ \n]")
# UTF-8 lead bytes of the characters U+00C0 to U+07FF, none of which is whitespace.
_LETTER_LEAD_BYTES = byte_class(rb"[\xC3-\xDF]")


class CorpusTokenizer:
    """Encodes texts to the same ids as a `tokenizers` definition, without adding special tokens.

    A byte-level tokenizer never merges across word boundaries, so its output can be assembled from
    cached per-word ids. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the uint32 token ids of each text. Texts must be non-null."""
        if self._token_bytes is None:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return [np.array(encoding.ids, np.uint32) for encoding in encodings]
        data, offsets = utf8_bytes(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(is_boundary)
        words = split_and_encode_strings(data, starts)
        ids = self._ids_of(words.dictionary).take(words.indices)
        split_points = ids.offsets.to_numpy()[np.searchsorted(starts, offsets[1:-1])]
        return np.split(ids.values.to_numpy(), split_points)

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        # Build the hash table on the smaller side, the batch's words, and probe it with the cache.
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        word_ids = pa.concat_arrays([self._word_ids, self._tokenize(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])[:MAX_REMEMBERED_WORDS]
        self._word_ids = word_ids[:MAX_REMEMBERED_WORDS]
        return word_ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        id_batches = (
            self._tokenizer.encode_batch_fast(
                [word_list[start : start + _WORDS_PER_CALL]],
                is_pretokenized=True,
                add_special_tokens=False,
            )[0].ids
            for start in range(0, len(word_list), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.uint32)
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return to_list_array(ids, np.diff(token_offsets))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level pre-tokenizer is guaranteed to split."""
    is_blank = _BLANK.take(data)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = _PRINTABLE.take(data[:-1]) & is_blank[1:]
    is_boundary[1:] |= _ALPHANUMERIC.take(data[:-1]) & _PUNCTUATION.take(data[1:])
    is_boundary[2:] |= _LETTER_LEAD_BYTES.take(data[:-2]) & is_blank[2:]
    return is_boundary


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if words cannot be tokenized independently."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    unsupported_settings = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not (pre_tokenizer.add_prefix_space or tokenizer.normalizer)
        and not any(getattr(model, setting, True) for setting in unsupported_settings)
        and vocabulary.keys() >= set(ByteLevel.alphabet())
    )
    may_span_words = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or set(token.content) & set(" \n.,;:!?#*$%&")
        for token in added_tokens.values()
    )
    if not is_plain_byte_level or may_span_words:
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return lengths
