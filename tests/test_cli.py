from quipu.__main__ import STREAMING_JOBS, batch_jobs, main


def test_cli_lists_every_job(capsys):
    jobs = batch_jobs()
    for name in ("clean_accidents", "consumption_by_group_use", "normalize_schools", "monthly_energy_growth_rank",
                 "classify_usage_perceptron", "describe_school_staff"):
        assert name in jobs
    assert "clean_accident_rows" not in jobs and "read_census" not in jobs
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split("\n")
    assert "severity_by_hour" in listed and f"{sorted(STREAMING_JOBS)[0]} (stream)" in listed


def test_cli_runs_a_job(spark, small_dir, tmp_path):
    assert main(["run", "schools_by_level", small_dir, "--output", str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
