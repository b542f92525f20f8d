"""Tests for mention extraction from transcripts over the model's limit, using synthetic data."""

import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from brandreel.analyses import MENTIONS, TRANSCRIPTION, VIDEO
from brandreel.jobs.enrichment import extract_mentions
from brandreel.models import Model, TextLimit
from brandreel.operators.answers import select_answers
from brandreel.operators.long_texts import PART_CLOSING, PART_OPENING, split_transcripts
from brandreel.pacing import RateLimitPolicy, TemporaryError
from brandreel.plans.monitoring import validate_responses
from tests.builders import make_df, results
from tests.comparison import collect_sorted_rows

LIMIT = TextLimit(max_chars=60, overlap=20)
BRANDS = ["Acme", "Acme Ultra Max", "Ultra", "Bo"]
CALL_COUNT_EXPR = f"int(get_json_object({MENTIONS.document}, '$.calls'))"


@pytest.fixture
def model(calls):
    """Fake model that finds brands, labels them paid if followed by '$', and fails on 'broken'."""
    record_call, brands = calls.model().answer, BRANDS

    def answer(request):
        text = request.prompt.removeprefix(PART_OPENING).removesuffix(PART_CLOSING)
        record_call(replace(request, prompt=text))
        assert len(text) <= 60
        mentions = [
            {
                "brand_name": brand,
                "sentiment": "neutral",
                "mention_type": (
                    "paid" if text[match.end() :].startswith("$") else "organic"
                ),
                "mention_context": text,
                "start": match.start(),
            }
            for brand in brands
            for match in re.finditer(rf"\b{brand}\b", text)
        ]
        insights = {"content_category": "talk", "key_themes": ["shops", text[:1]]}
        return dict(
            brand_mentions=mentions,
            transcript_summary="Talk.",
            marketing_insights=insights,
        )

    return Model(answer, text_limit=LIMIT, pacing=RateLimitPolicy(tries=1))


def append_transcripts(warehouse, texts):
    rows = ((path, {"text": text}) for path, text in texts.items())
    warehouse.results(TRANSCRIPTION).append(
        results(warehouse.spark, TRANSCRIPTION, *rows)
    )


def read_stored_mentions(warehouse, *columns, each=None):
    results_df = warehouse.results(MENTIONS).read()
    return collect_sorted_rows(
        select_answers(results_df, MENTIONS, "file_path", *columns, each=each)
    )


def test_every_character_is_assigned_to_exactly_one_part(spark):
    texts = [
        (str(size), "".join(chr(0x1F600 + i) for i in range(size)))
        for size in range(200)
    ]
    parts_df = split_transcripts(
        make_df(spark, "file_path string, transcript string", texts), LIMIT
    )
    reassembled = dict.fromkeys(dict(texts), "")
    columns = ("file_path", "part", "transcript", "own_start", "own_end")
    for path, _, text, start, end in collect_sorted_rows(parts_df, *columns):
        assert len(text) <= LIMIT.max_chars
        reassembled[path] += text[start:end]
    assert reassembled == dict(texts)


def test_splitting_causes_no_missing_duplicate_or_spurious_mentions(
    spark, warehouse, model
):
    rng = random.Random(0)
    words = [*BRANDS, "Acme$", "Bolt", "aBo", "xAcme", "é", "😀"]
    texts = {
        str(size): " ".join(rng.choices(words, k=size)) for size in [*range(80), 3000]
    }
    append_transcripts(warehouse, texts | {"silent": None})
    assert extract_mentions(warehouse, model, VIDEO).appended == len(texts) + 1

    columns = (
        "item.brand_name",
        "item.mention_type = 'paid'",
        "int(item.mention_count)",
    )
    expected = Counter(
        (path, brand, match.endswith("$"))
        for path, text in texts.items()
        for brand in BRANDS
        for match in re.findall(rf"\b{brand}\b\$?", text)
    )
    actual = read_stored_mentions(warehouse, *columns, each="brand_mentions")
    assert actual == sorted((*key, count) for key, count in expected.items())
    expected_calls = {
        path: max(1, -(-(len(text) - 20) // 40)) for path, text in texts.items()
    }
    assert dict(read_stored_mentions(warehouse, CALL_COUNT_EXPR)) == expected_calls | {
        "silent": None
    }
    warehouse.catalog(VIDEO).create_if_absent()
    assert validate_responses(spark, warehouse.root).isEmpty()


def test_merged_payload_aggregates_all_parts(warehouse, model):
    append_transcripts(warehouse, {"a": "Bo " + "." * 60 + " Acme$ Bo Acme"})
    extract_mentions(warehouse, model, VIDEO)
    fields = ("total_brands_identified", "transcript_summary", "marketing_insights")
    [(_, names, total, summary, insights)] = read_stored_mentions(
        warehouse,
        *(f"payload.{name}" for name in ("brand_mentions.brand_name", *fields)),
    )
    assert (names, total, summary) == (["Bo", "Acme", "Acme"], 2, "Talk.")
    assert list(insights.values()) == ["talk", ["shops", "B", "."], 1, 3]


def test_mentions_without_offset_are_deduplicated_by_context(warehouse):
    mention = {
        "brand_name": "Acme",
        "mention_context": "thanks to Acme",
        "mention_count": 2,
    }
    append_transcripts(warehouse, {"a": "." * 200})
    no_offset_model = Model(lambda _: {"brand_mentions": [mention]}, text_limit=LIMIT)
    extract_mentions(warehouse, no_offset_model, VIDEO)
    assert read_stored_mentions(warehouse, "payload.brand_mentions.mention_count") == [
        ("a", [2])
    ]


def test_failed_part_fails_only_its_own_file(warehouse, model):
    append_transcripts(warehouse, {"a": "Acme " * 30 + "broken", "b": "Acme " * 30})
    report = extract_mentions(warehouse, model, VIDEO)
    assert (report.appended, report.failed) == (2, 1)
    assert read_stored_mentions(
        warehouse, "payload.total_brands_identified", "error"
    ) == [("a", None, "Part 4: OSError: cannot decode"), ("b", 1, None)]


def test_only_unfinished_parts_are_retried_after_outage(warehouse, model, calls):
    def fail_on_last_part(request):
        if "Ultra" in request.prompt:
            raise TemporaryError("busy")
        return model.answer(request)

    append_transcripts(warehouse, {"a": " ".join(map(str, range(60))) + " Ultra"})
    report = extract_mentions(
        warehouse, replace(model, answer=fail_on_last_part), VIDEO
    )
    assert (report.appended, report.deferred, read_stored_mentions(warehouse)) == (
        0,
        1,
        [],
    )
    for _ in range(2):
        extract_mentions(warehouse, model, VIDEO)
    assert read_stored_mentions(
        warehouse, "payload.brand_mentions.brand_name", CALL_COUNT_EXPR
    ) == [("a", ["Ultra"], 4)]
    assert list(calls.counts().values()) == [1] * 4
