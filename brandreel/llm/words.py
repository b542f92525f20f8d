"""Vectorized tokenization of text batches into flat arrays, avoiding per-token Python loops."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash


def byte_class(pattern: bytes) -> np.ndarray:
    """Return a 256-entry lookup table of which byte values match the character class `pattern`."""
    return np.array(
        [bool(re.fullmatch(pattern, bytes([value]))) for value in range(256)]
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null `texts` and their len(texts) + 1 offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_and_encode_strings(
    data: np.ndarray, starts: np.ndarray
) -> pa.DictionaryArray:
    """Split `data` into strings at the `starts` offsets and dictionary-encode them."""
    offsets = pa.py_buffer(np.append(starts, len(data)))
    strings = pa.LargeStringArray.from_buffers(len(starts), offsets, pa.py_buffer(data))
    return strings.dictionary_encode()


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = (xxhash.xxh3_64_intdigest(value, seed) for value in values)
    return np.fromiter(hashes, np.uint64, len(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of `lengths`, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split the raw bytes of `values` into consecutive binary values of the given `lengths`."""
    offsets = pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(values)]
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class TokenizedTexts:
    """The tokens of a batch of texts, in order. A token is a maximal run of `token_bytes`.

    Token i is `vocabulary[ids[i]]` and belongs to text `owners[i]`; text t has `counts[t]` tokens.
    """

    def __init__(self, texts: pa.Array, token_bytes: np.ndarray = NOT_SPACE):
        data, offsets = utf8_bytes(texts)
        in_token = token_bytes.take(data)
        after_boundary = np.concatenate([[True], ~in_token])
        after_boundary[offsets] = True
        is_start = in_token & after_boundary[:-1]
        encoded = split_and_encode_strings(
            data[in_token], np.flatnonzero(is_start[in_token])
        )
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        self.counts = np.diff(np.searchsorted(np.flatnonzero(is_start), offsets))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def tally(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count each text's entries in `text_indices`, or sum their `weights` if given."""
        return np.bincount(text_indices, weights, len(self.counts)).astype(np.int64)

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum `vocab_values`, one number or flag per vocabulary entry, over each text's tokens."""
        return self.tally(
            self.owners, vocab_values.to_numpy(zero_copy_only=False)[self.ids]
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, vocabulary id and frequency of each distinct token per text."""
        keys, frequencies = np.unique(self.owners << 32 | self.ids, return_counts=True)
        return keys >> 32, keys & 0xFFFFFFFF, frequencies

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start index of every sliding window of `width` tokens in each text.

        A non-empty text with fewer than `width` tokens gets a single window containing all of them.
        """
        # Zero-pad after each text so that windows never cross into the next one.
        positions = np.arange(len(self.ids)) + self.owners * width
        padded = np.zeros(len(self.ids) + len(self.counts) * width, np.uint64)
        padded[positions] = hash_strings(self.vocabulary)[self.ids]
        hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += padded[shift : shift + len(hashes)]
        window_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        starts = concat_ranges(lengths_to_offsets(self.counts)[:-1], window_counts)
        return hashes[positions[starts]], starts
