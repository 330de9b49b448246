import support
from pollwise.__main__ import main
from pollwise.plans.catalog_of_jobs import all_jobs


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(all_jobs()) >= 63
    assert any(line.startswith("session_readiness: ") for line in listed)


def test_run_writes_parquet(spark, tmp_path):
    out = str(tmp_path / "readiness")
    assert main(["session_readiness", support.data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == all_jobs()["session_readiness"](spark, support.data_dir("sf0.001")).count()
