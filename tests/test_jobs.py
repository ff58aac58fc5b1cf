"""Command-line jobs run end to end on the smallest tables."""

import pytest

from promptframe import jobs


def test_trip_report_prints_table(spark, sf0001, capsys):
    assert jobs.main(["trip-report", "--source", sf0001, "--report", "2"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert out[0] == "rank | usertype | route | num_trips | duration" and len(out) >= 2


def test_unknown_report_fails_before_reading(spark):
    with pytest.raises(SystemExit):
        jobs.main(["trip-report", "--source", "/nonexistent", "--report", "4"])
    from promptframe.plans.trips import trip_report
    with pytest.raises(ValueError):
        trip_report(spark, "/nonexistent", 4)


def test_quality_check_job(spark, sf0001, capsys):
    assert jobs.main(["quality-check", "--source", sf0001]) == 0
    assert "wrote" in capsys.readouterr().out


def test_ask_rejects_unchecked_drafts(spark, sf0001, capsys):
    # The offline digest backend answers with a hex digest, which is no SQL: the draft is rejected.
    assert jobs.main(["--backend", "digest", "ask", "--source", sf0001, "--table", "trips",
                      "--question", "Which stations are busiest?"]) == 1
    assert "rejected: syntax_error" in capsys.readouterr().out
