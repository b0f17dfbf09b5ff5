"""Tests for the corpus report CLI."""

import pyarrow.parquet as pq

from feedwarden.llm.__main__ import REPORTS, main


def test_cli_writes_report(spark, small_dir, sample_documents, tmp_path):
    main(["quality_verdicts", "--input", small_dir, "--output", f"{tmp_path}/verdicts"])
    assert pq.read_table(tmp_path / "verdicts").num_rows == len(sample_documents)
    assert len(REPORTS) == 10
