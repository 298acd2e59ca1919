import pandas as pd
import pytest

from panelworks import cli


def test_runs_job_with_parameters_and_writes_result(spark, awkward_dir, tmp_path):
    cli.main(
        ["residual_histogram", awkward_dir, "--out", str(tmp_path), "--set", "bins=3"]
    )
    assert set(pd.read_parquet(tmp_path / "result").bin_no) == {1, 2, 3}


def test_rejects_unknown_parameter(capsys):
    with pytest.raises(SystemExit):
        cli.main(["kmeans_clusters", "anywhere", "--set", "clusters=3"])
    assert "takes ['k'], not ['clusters']" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert set(cli.find_jobs()) <= set(help_tokens)
