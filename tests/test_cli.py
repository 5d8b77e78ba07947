"""The command line lists the jobs and runs one."""

from tidemark.__main__ import available_jobs, main


def test_jobs_are_listed():
    jobs = available_jobs()
    for name in ("province_revenue_backfill", "province_revenue_windows", "merge_points", "relational_division"):
        assert name in jobs


def test_run_writes_the_result(spark, small, tmp_path, capsys):
    out = str(tmp_path / "out")
    main(["run", "last_point", small, out])
    assert spark.read.parquet(out).count() == available_jobs()["last_point"](spark, small).count()
    main(["list"])
    assert "merge_points" in capsys.readouterr().out
