"""Test fingerprints against a pure-Python reference for binning, densification and bit packing."""

from functools import reduce

import pytest
import xxhash

from brandreel.llm.fingerprints import Fingerprinter, to_hex, with_fingerprints
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import generate_text, split_words


def spark_xxhash64(*values: bytes) -> int:
    """Compute Spark's xxhash64, which uses each value's hash as the seed for the next."""
    unsigned = reduce(
        lambda seed, value: xxhash.xxh64_intdigest(value, seed), values, 42
    )
    return unsigned - (unsigned >> 63 << 64)


def encode_int32(number: int) -> bytes:
    return number.to_bytes(4, "little", signed=True)


def encode_int64(number: int) -> bytes:
    return number.to_bytes(8, "little", signed=True)


def reference_fingerprint(text, fingerprinter, probes):
    word_hashes = [
        encode_int64(spark_xxhash64(word.encode()))
        for word in split_words((text or "").lower())
    ]
    starts = range(max(len(word_hashes) - fingerprinter.shingle_words, 0) + 1)
    min_hashes = {}
    for shingle_hash in (
        spark_xxhash64(*word_hashes[i : i + fingerprinter.shingle_words])
        for i in starts
    ):
        bin_id = (shingle_hash + 2**63) * fingerprinter.bins >> 64
        min_hashes[bin_id] = min(shingle_hash, min_hashes.get(bin_id, shingle_hash))
    packed = 0
    for bin_id in range(fingerprinter.bins):
        fallback_bins = sorted(
            min_hashes,
            key=lambda candidate: spark_xxhash64(
                encode_int32(bin_id), encode_int32(candidate)
            ),
        )
        source_bin = next(
            candidate
            for candidate in (bin_id, *probes[bin_id], *fallback_bins)
            if candidate in min_hashes
        )
        value = spark_xxhash64(
            encode_int64(min_hashes[source_bin]), encode_int32(bin_id)
        )
        packed = packed << fingerprinter.bits | value % 2**fingerprinter.bits
    return f"{packed:0{fingerprinter.bins * fingerprinter.bits // 4}x}"


@pytest.mark.parametrize(
    "method", [Fingerprinter(), Fingerprinter(64, 1, shingle_words=2)]
)
def test_fingerprints_match_reference_with_null_and_duplicate_ids(spark, method):
    probes_expr = f"transform(sequence(0, 7), attempt -> pmod(hash(int(id), attempt), {method.bins}))"
    probes = dict(collect_sorted_rows(spark.range(method.bins), "id", probes_expr))
    texts = [
        None,
        "",
        "One",
        *(generate_text(size, size) for size in (4, 6, 40, 300, 3000)),
    ]
    docs_df = make_df(
        spark, "doc_id bigint, text string", zip([None, None, 1, 1, 2, 3, 4, 5], texts)
    )
    actual = collect_sorted_rows(
        with_fingerprints(docs_df, method).select("text", to_hex("fingerprint"))
    )
    assert dict(actual) == {
        text: reference_fingerprint(text, method, probes) for text in texts
    }
