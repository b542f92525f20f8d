"""Test that sequence packing preserves all tokens, limits padding and balances training steps."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from brandreel.llm import queries, tokenization
from brandreel.llm.packing import PackingConfig, assemble_sequences, pack_documents
from brandreel.llm.tokenization import CorpusTokenizer
from tests.comparison import collect_dicts
from tests.llm.corpus import make_documents_df, generate_text, read_table_rows

FRAGMENTS = [
    *"ab1 \n\t.,!'é×😀\u00a0\u0085\u2003\x1c",
    "'s",
    "'re",
    "  ",
    "<|endoftext|>",
    "the",
]


@pytest.fixture(scope="module")
def plain(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def by_word(tokenizer_file):
    return CorpusTokenizer(Path(tokenizer_file).read_text("utf-8"))


def group_pieces(pieces, group_key, sort_key):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda row: row[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


def check_contiguous_length(pieces, position_key):
    """Assert that the pieces are contiguous from position 0 and return their total length."""
    ends = np.cumsum([piece["length"] for piece in pieces])
    assert [piece[position_key] for piece in pieces] == [0, *ends[:-1]]
    return ends[-1]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_tokenization_matches_full_text_tokenization(plain, by_word, texts):
    expected = [plain.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in by_word.encode(pa.array(texts))] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_when_word_cache_is_full(monkeypatch, name):
    monkeypatch.setattr(tokenization, "MAX_REMEMBERED_WORDS", 20)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    corpus_tokenizer = CorpusTokenizer(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    for text in (generate_text(seed % 2, 900) for seed in range(3)):
        [ids] = corpus_tokenizer.encode(pa.array([text]))
        assert (
            ids.tolist()
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_pieces_cover_documents_and_sequences_contiguously(spark, corpus_dir, plain):
    pieces = collect_dicts(queries.packed_pieces(spark, corpus_dir))
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    assert len(pieces_by_doc) == len(read_table_rows(corpus_dir))
    for doc in read_table_rows(corpus_dir):
        ids = np.array(
            [*plain.encode(doc["text"] or "", add_special_tokens=False).ids, 0], "<u4"
        )
        assert check_contiguous_length(pieces_by_doc[doc["doc_id"]], "start") == len(
            ids
        )
        for piece in pieces_by_doc[doc["doc_id"]]:
            assert piece["doc_tokens"] == len(ids) and piece["length"] > 0
            assert piece["ids_crc32"] == zlib.crc32(
                ids[piece["start"] :][: piece["length"]]
            )

    sequences = group_pieces(pieces, "sequence_id", "offset").values()
    padding = [
        sequence[0]["tier"] - check_contiguous_length(sequence, "offset")
        for sequence in sequences
    ]
    assert min(padding, default=0) >= 0
    assert sum(padding) <= 0.003 * sum(piece["length"] for piece in pieces)


def test_packing_assigns_tiers_balances_steps_and_assembles_sequences(
    spark, tokenizer_file, plain
):
    rng = random.Random(0)
    texts = [
        generate_text(seed, int(rng.lognormvariate(1.5, 1.2))) for seed in range(3000)
    ]
    config = PackingConfig(
        tiers=(16, 64, 256), step_tokens=1024, max_padding=0.01, pool_tokens=30_000
    )
    packed_df = pack_documents(
        make_documents_df(spark, texts).coalesce(1), tokenizer_file, 50256, config
    )
    pieces = collect_dicts(packed_df)

    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in enumerate(texts):
        ids = np.frombuffer(
            b"".join(piece["ids"] for piece in pieces_by_doc[doc_id]), "<u4"
        )
        assert plain.decode(ids, skip_special_tokens=False) == f"{text}<|endoftext|>"
    assert sum(
        len(doc_pieces) == 1 for doc_pieces in pieces_by_doc.values()
    ) > 0.9 * len(texts)
    assert any(piece["tier"] == 256 and piece["doc_tokens"] <= 16 for piece in pieces)

    for tier in config.tiers:
        steps = group_pieces(
            (piece for piece in pieces if piece["tier"] == tier), "step_id", "step_id"
        )
        *full_steps, _ = steps.values()
        assert {
            len({piece["sequence_id"] for piece in step}) for step in full_steps
        } == {1024 // tier}
        step_costs = [
            sum(piece["length"] ** 2 for piece in step) for step in full_steps
        ]
        sequences = group_pieces(
            (piece for step in full_steps for piece in step), "sequence_id", "offset"
        )
        sequence_costs = [
            sum(piece["length"] ** 2 for piece in sequence)
            for sequence in sequences.values()
        ]
        random_baseline_std = np.std(sequence_costs) * np.sqrt(1024 // tier)
        assert np.median(np.abs(np.diff(step_costs))) < 0.2 * random_baseline_std

    sequences = group_pieces(pieces, "sequence_id", "offset")
    for row in collect_dicts(assemble_sequences(packed_df, pad_id=7)):
        token_bytes = b"".join(
            piece["ids"] for piece in sequences.pop(row["sequence_id"])
        )
        assert row["ids"] == token_bytes + b"\7\0\0\0" * (
            row["tier"] - sum(row["piece_lengths"])
        )
    assert not sequences
