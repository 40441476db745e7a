"""The command line prints a job's result and rejects unknown jobs."""

from __future__ import annotations

from nfaudit.__main__ import main


def test_report_prints_a_job(spark, sf0001, capsys):
    assert main(["report", "severity_counts", sf0001, "--rows", "5"]) == 0
    out = capsys.readouterr().out
    assert "severidade" in out and "qtd" in out


def test_unknown_job_is_rejected(spark, sf0001, capsys):
    assert main(["report", "no_such_job", sf0001]) == 2
    assert "unknown job" in capsys.readouterr().err
