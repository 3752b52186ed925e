"""The command line lists every job and runs one into a Parquet folder."""

import tempfile

from shoplens.cli import main
from tests.helpers import data_dir


def test_runs_a_job_into_parquet(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/totals"
    assert main(["run", "event_totals", "--root", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).first()["row_count"] == 6003
