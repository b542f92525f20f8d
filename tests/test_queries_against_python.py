"""Check queries with no SQL equivalent against brute-force Python, within their error bounds."""

import json
import math
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from brandreel.analyses import (
    FILE_ANALYSES,
    MENTIONS,
    SENTIMENT,
    TRANSCRIPTION,
    TREND,
    VIDEO_ANALYSES,
)
from brandreel.operators.lexicon import lexicon_mentions
from brandreel.operators.transcripts import get_best_transcripts
from brandreel.operators.validation import validate_responses
from brandreel.operators.views import BRAND_MENTIONS_FLAT
from brandreel.plans import brands, monitoring, transcripts, views
from brandreel.shapes import ListType, RecordType
from brandreel.sources.library import Library
from tests.brute_force import (
    read_answers,
    as_flag,
    as_number,
    as_text,
    elements,
    read_latest_answers,
    normalize_name,
    table,
)
from tests.comparison import assert_same_rows, collect_dicts, collect_sorted_rows

CASTS = {"string": as_text, "double": as_number, "boolean": as_flag}


def canonical(text):
    return text and json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def fits(value, data_type):
    if isinstance(data_type, RecordType | ListType):
        return isinstance(value, dict if isinstance(data_type, RecordType) else list)
    return CASTS[data_type.sql_type](value) is not None


def find_schema_violations(value, schema, prefix=""):
    for name, field in schema.fields.items() if isinstance(value, dict) else ():
        field_value, path = value.get(name), prefix + name
        if field_value is None:
            yield from [(path, "missing")] * field.required
        elif not fits(field_value, field):
            yield path, "type"
        elif isinstance(field, RecordType):
            yield from find_schema_violations(field_value, field, f"{path}.")
        elif isinstance(field, ListType):
            for element in field_value if isinstance(field.element, RecordType) else ():
                yield from [(path, "type")] * (not isinstance(element, dict))
                yield from find_schema_violations(element, field.element, f"{path}.")
        elif field.allowed and as_text(field_value) not in field.allowed:
            yield path, "enum"


def check_combined_view(spark, folder):
    answer_lookups = [defaultdict(list) for _ in FILE_ANALYSES]
    for answers_by_file, analysis in zip(answer_lookups, FILE_ANALYSES):
        for row in read_answers(folder, analysis):
            answer = canonical(as_text(row["payload"])), row["error"], row["stamp"]
            answers_by_file[row["stage"], row["file_path"]].append(answer)
    expected = [
        (video["file_path"], video["file_name"], *sum(zip(*combination), ()))
        for video in table(folder, "media_catalog")
        if video["stage"] == "video"
        for combination in product(
            *(
                lookup["video", video["file_path"]] or [(None,) * 3]
                for lookup in answer_lookups
            )
        )
    ]
    actual = [
        (*row[:2], *map(canonical, row[2:7]), *row[7:])
        for row in collect_sorted_rows(views.video_combined_view(spark, folder))
    ]
    assert_same_rows(actual, expected)


def check_rivalry_rank(spark, folder):
    edge_weights = Counter()
    for row in read_latest_answers(folder, SENTIMENT):
        brands_by_role = defaultdict(set)
        for item in elements(row, "brands_detected"):
            brands_by_role[item.get("role")].add(normalize_name(item.get("brand_name")))
        pairs = product(
            brands_by_role["primary"] - {""}, brands_by_role["competitor"] - {""}
        )
        edge_weights.update(pair for pair in pairs if pair[0] != pair[1])
    index = {
        name: i
        for i, name in enumerate({name for pair in edge_weights for name in pair})
    }
    adjacency = np.zeros((len(index), len(index)))
    for (source, target), weight in edge_weights.items():
        adjacency[index[target], index[source]] = weight
    in_degrees = np.count_nonzero(adjacency, axis=1)
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    damped_transitions = 0.85 * adjacency / adjacency.sum(axis=0)
    exact_ranks = np.linalg.solve(
        np.eye(len(index)) - damped_transitions, np.full(len(index), 0.15 / len(index))
    )

    actual = collect_sorted_rows(brands.brand_rivalry_rank(spark, folder))
    assert [row[:2] for row in actual] == [
        (name, in_degrees[index[name]]) for name in sorted(index)
    ]
    assert [row[2] for row in actual] == pytest.approx(
        [exact_ranks[index[row[0]]] for row in actual], rel=1e-3
    )
    assert sum(row[2] for row in actual) == pytest.approx(1)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_combined_view(spark, folder):
    check_combined_view(spark, folder)


def test_combined_view_with_hot_keys(spark, odd_dir, as_if_huge):
    check_combined_view(spark, odd_dir)


def test_rivalry_rank(spark, folder):
    check_rivalry_rank(spark, folder)


def test_rivalry_rank_with_high_degree_nodes(spark, odd_dir, as_if_huge):
    check_rivalry_rank(spark, odd_dir)


def test_validation(spark, folder):
    expected = Counter(
        (analysis.name, row["stage"], row["file_path"], *violation)
        for analysis in (
            *VIDEO_ANALYSES,
            MENTIONS,
            replace(TREND, table="archive_trend_results"),
        )
        for row in read_answers(folder, analysis)
        for violation in find_schema_violations(row["payload"], analysis.shape)
    )
    actual = collect_sorted_rows(monitoring.validate_responses(spark, folder))
    assert {rule for *_, rule in expected} == {"missing", "type", "enum"}
    assert_same_rows(actual, [(*key, count) for key, count in expected.items()])


def test_transcript_prompts(spark, folder):
    analyzed_files = {
        (row["stage"], row["file_path"]) for row in read_answers(folder, MENTIONS)
    }
    expected = [
        (
            row["stage"],
            row["file_path"],
            row["stamp"],
            as_text((row["payload"] or {}).get("text")),
        )
        for row in read_answers(folder, TRANSCRIPTION)
        if row["error"] is None
        and (row["stage"], row["file_path"]) not in analyzed_files
    ]
    prompts = [
        None if row[3] is None else MENTIONS.prompt.format(transcript=row[3])
        for row in expected
    ]
    actual = collect_sorted_rows(transcripts.transcript_prompts(spark, folder))
    assert_same_rows(actual, [(*row, prompt) for row, prompt in zip(expected, prompts)])


def test_lexicon_answers_are_valid_and_flatten_to_extracted_mentions(spark, folder):
    library = Library(spark, folder)
    answers_df = transcripts.lexicon_answers(spark, folder)
    transcripts_df = get_best_transcripts(library.results(TRANSCRIPTION))
    mentions_df = lexicon_mentions(transcripts_df, library.read("lexicon_terms"))
    flattened_df = BRAND_MENTIONS_FLAT.of(answers_df).withColumnRenamed(
        "brand_name", "brand"
    )
    assert collect_sorted_rows(
        flattened_df, *mentions_df.columns
    ) == collect_sorted_rows(mentions_df)
    assert collect_sorted_rows(validate_responses({MENTIONS: answers_df})) == []
    assert collect_sorted_rows(answers_df, "stage", "file_path") == collect_sorted_rows(
        transcripts_df, "stage", "file_path"
    )


def test_brand_reach(spark, folder, tmp_path):
    files_by_brand_period = defaultdict(set)
    for analysis, field in (
        (SENTIMENT, "brands_detected"),
        (MENTIONS, "brand_mentions"),
    ):
        for row in read_answers(folder, analysis):
            names = {
                normalize_name(item.get("brand_name")) for item in elements(row, field)
            } - {""}
            for key in product(names, ["all", row["stamp"].strftime("%Y-%m")]):
                files_by_brand_period[key].add((row["stage"], row["file_path"]))
    for _ in ("first run", "the same rows merged in again"):
        estimates = collect_sorted_rows(
            brands.approx_brand_reach(spark, folder, str(tmp_path))
        )
        assert [row[:2] for row in estimates] == sorted(files_by_brand_period)
        for brand, period, estimate in estimates:
            assert estimate == pytest.approx(
                len(files_by_brand_period[brand, period]), rel=0.05, abs=2
            )


def test_latency_quantiles(spark, folder):
    catalog_rows = sorted(
        table(folder, "media_catalog"), key=lambda row: row["ingested_at"], reverse=True
    )
    first_ingested_at = {
        (row["stage"], row["file_path"]): row["ingested_at"] for row in catalog_rows
    }
    latencies = defaultdict(list)
    for analysis in FILE_ANALYSES:
        rows = sorted(
            read_answers(folder, analysis), key=lambda row: row["stamp"], reverse=True
        )
        for file_key, answered_at in {
            (row["stage"], row["file_path"]): row["stamp"] for row in rows
        }.items():
            if file_key in first_ingested_at:
                latencies[analysis.name, file_key[0]].append(
                    (answered_at - first_ingested_at[file_key]).total_seconds()
                )

    summary = collect_dicts(monitoring.approx_latency_quantiles(spark, folder))
    assert sorted((row["analysis"], row["stage"]) for row in summary) == sorted(
        latencies
    )
    for row in summary:
        exact_latencies = sorted(latencies[row["analysis"], row["stage"]])
        assert (row["files"], row["max_s"]) == (
            len(exact_latencies),
            exact_latencies[-1],
        )
        for percentile in (50, 90, 99):
            min_rank = max(
                math.floor((percentile - 0.5) / 100 * len(exact_latencies)), 1
            )
            max_rank = min(
                math.ceil((percentile + 0.5) / 100 * len(exact_latencies)) + 1,
                len(exact_latencies),
            )
            assert (
                exact_latencies[min_rank - 1]
                <= row[f"p{percentile}_s"]
                <= exact_latencies[max_rank - 1]
            )
