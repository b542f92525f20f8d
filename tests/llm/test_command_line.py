"""Tests for the corpus jobs' command-line interface."""

import pytest
from pyspark.errors import AnalysisException

from brandreel.llm.__main__ import JOBS, main
from tests.llm.corpus import generate_text, read_table_rows, write_corpus


def test_job_writes_all_rows_and_refuses_to_overwrite(spark, tmp_path):
    folder = write_corpus(
        tmp_path,
        [generate_text(0, 50), generate_text(1, 50), generate_text(0, 50), None],
    )
    arguments = ["text_fingerprints", folder, f"{folder}/fingerprints.parquet"]
    main(arguments, spark)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(arguments, spark)
    fingerprints = {
        row["doc_id"]: row["fingerprint"]
        for row in read_table_rows(folder, "fingerprints")
    }
    assert sorted(fingerprints) == [0, 1, 2, 3]
    assert fingerprints[0] == fingerprints[2] != fingerprints[1]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.split())
