"""The command line runs a job by name and never replaces an existing output."""

from __future__ import annotations

import pytest

from reelyard.__main__ import main
from reelyard.jobs import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(JOBS) and "top_rated_genres" in listed


def test_job_writes_a_fresh_output(spark, data_root, tmp_path):
    out = str(tmp_path / "genres")
    assert main(["top_rated_genres", "--input", f"{data_root}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 5
    with pytest.raises(Exception):
        main(["top_rated_genres", "--input", f"{data_root}/sf0.001", "--output", out])
