"""The command-line runner finds the batch jobs."""

from contrail.__main__ import batch_jobs, main


def test_lists_batch_jobs(capsys):
    jobs = batch_jobs()
    for name in ["monthly_delay_share", "build_warehouse", "random_forest_classifier", "numeric_histogram"]:
        assert name in jobs
    assert main(["list"]) == 0
    assert "tail_delay_change" in capsys.readouterr().out
    assert main(["run", "no_such_job", "/nowhere"]) == 2
