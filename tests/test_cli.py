"""The command line lists the batch jobs and runs one into a Parquet folder."""

from __future__ import annotations

from barlake.__main__ import batch_jobs, main


def test_lists_every_batch_job(capsys):
    main(["list"])
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(batch_jobs())
    assert {"mutation_check", "daily_vwap", "validate_history", "history_gaps"} <= listed
    assert not any(name.startswith("write_") for name in listed)


def test_runs_a_job_into_parquet(spark, sf01, tmp_path):
    out = str(tmp_path / "vwap")
    main(["run", "daily_vwap", sf01, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["symbol", "id", "vwap", "volume", "trade_count"]
    assert written.count() == batch_jobs()["daily_vwap"](spark, sf01).count()
