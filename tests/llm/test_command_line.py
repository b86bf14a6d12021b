"""Tests for running corpus jobs from the command line."""

import pandas as pd

from counterweight.llm.__main__ import main
from tests.llm.corpus import read_rows


def test_cli_writes_job_output(spark, small_dir, tmp_path, capsys):
    main(["page_texts", small_dir, str(tmp_path)])
    assert len(pd.read_parquet(tmp_path / "result")) == len(
        read_rows(small_dir, "pages")
    )
    assert "page_id" in capsys.readouterr().out
