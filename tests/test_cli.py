"""The command-line runner lists every job and runs one."""

from wareflow.__main__ import jobs, main


def test_jobs_are_discovered():
    names = jobs()
    assert {"sync_staged", "ingest_all", "feed_body_validation", "personnel_history"} <= set(names)
    assert "load_inputs" not in names


def test_runs_a_job_and_writes_parquet(spark, data_dir, tmp_path, capsys):
    out = str(tmp_path / "out")
    main(["recode_campus", f"{data_dir}/sf0.001", "--output", out])
    assert spark.read.parquet(out).count() > 0
    assert "written" in capsys.readouterr().out
