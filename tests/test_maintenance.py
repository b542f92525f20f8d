"""Tests for purging deleted files and updating the dashboard's typed copies, on synthetic data."""

from unittest.mock import patch

import pytest

from brandreel.analyses import AUDIO, SENTIMENT, TRANSCRIPTION, VIDEO
from brandreel.jobs.catalog import rebuild_catalog
from brandreel.jobs.maintenance import purge_deleted
from brandreel.jobs.reporting import update_typed_copy
from brandreel.operators.views import BRAND_SENTIMENT_FLAT
from brandreel.sources.table import Table
from tests.builders import listing, results
from tests.comparison import collect_sorted_rows
from tests.fakes import SimulatedCrash


def test_interrupted_purge_resumes_without_losing_or_duplicating_rows(spark, warehouse):
    rebuild_catalog(warehouse, VIDEO, listing(spark, "kept", "gone"))
    table = warehouse.results(SENTIMENT)
    table.append(
        results(spark, SENTIMENT, *[("kept", {}), ("gone", {"error": "busy"})] * 2)
    )
    other_stage_df = results(spark, TRANSCRIPTION, ("kept", {}, 0, AUDIO))
    warehouse.results(TRANSCRIPTION, AUDIO).append(other_stage_df)
    existing_df = listing(spark, "kept").selectExpr("*", "'video' AS stage")
    original_rows = collect_sorted_rows(table.read())

    with patch.object(Table, "_commit", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        purge_deleted(warehouse, existing_df)
    assert (
        collect_sorted_rows(table.read()) == original_rows
        and table.read_archive().isEmpty()
    )

    generations = []
    for _ in range(2):
        assert collect_sorted_rows(purge_deleted(warehouse, existing_df)) == [
            (SENTIMENT.table, VIDEO, "gone", 2),
            ("media_catalog", VIDEO, "gone", 1),
            (TRANSCRIPTION.table, AUDIO, "kept", 1),
        ]
        generations.append([tbl.generation() for tbl in warehouse.tables()])
    assert generations[0] == generations[1]
    assert (
        collect_sorted_rows(table.read().union(table.read_archive())) == original_rows
    )

    table.replace(table.read())
    assert not any(
        path.endswith(f"commits/{table.generation() - 1}")
        for path in table.superseded()
    )


def test_typed_copy_updates_incrementally_and_reflects_rewrites(
    spark, warehouse, tmp_path, capsys
):
    table = warehouse.results(SENTIMENT)
    input_files = []
    for brand in ("Acme", "Zembla"):
        answer = {"brands_detected": [{"brand_name": brand}]}
        table.append(results(spark, SENTIMENT, (brand, answer)))
        typed_df = update_typed_copy(table, SENTIMENT, str(tmp_path / "typed [1]"))
        input_files.append(set(typed_df.inputFiles()))
    flat_df = BRAND_SENTIMENT_FLAT.of(typed_df, "detected_brand")
    flat_df.explain()
    assert "parseJson" not in capsys.readouterr().out
    assert (
        collect_sorted_rows(flat_df) == [("Acme",), ("Zembla",)]
        and input_files[0] < input_files[1]
    )

    table.replace(table.read().where("file_path = 'Acme'"))
    assert update_typed_copy(table, SENTIMENT, str(tmp_path / "typed [1]")).count() == 1
