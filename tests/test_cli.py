"""The command line lists jobs and runs one into Parquet."""

import contextlib
import io

from starmart.__main__ import jobs, main
from tests.conftest import data_dir


def test_list_names_every_job():
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert main(["--list"]) == 0
    listed = out.getvalue().split()
    assert "songplays_lookup" in listed and "travel_model_build" in listed
    assert set(listed) == set(jobs())


def test_run_writes_result(spark, scratch):
    assert main(["top_users_by_level", data_dir("sf0.001"), "--output", f"{scratch}/top"]) == 0
    rows = spark.read.parquet(f"{scratch}/top").collect()
    assert 0 < len(rows) <= 5
