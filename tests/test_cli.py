"""The command-line runner lists reports and never writes over an existing path."""

import tempfile

import pytest

from helpers import data_dir
from tagwave.__main__ import main, reports


def test_lists_reports(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert "top_tags_by_lang" in names and "backfill_trending_boards" in names
    assert set(names) == set(reports())


def test_writes_new_table_and_refuses_existing(spark):
    out = f"{tempfile.mkdtemp()}/top"
    main(["top_tags", data_dir("sf0.001"), out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["top_tags", data_dir("sf0.001"), out])
