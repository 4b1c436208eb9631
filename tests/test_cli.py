"""The command line runs a job by name and writes its rows."""

from ferry.__main__ import main
from tests.conftest import tables_dir


def test_cli_writes_the_job_rows(spark, scratch):
    out = f"{scratch}/rows"
    assert main(["ferry.plans.history:file_delivery_counts", tables_dir("sf0.001"), out, "--format", "csv"]) == 0
    from ferry.sources.delimited import csv_scan
    back = csv_scan(spark, out)
    assert back.count() == spark.read.parquet(f"{tables_dir('sf0.001')}/user_raw.parquet").select("file_name").distinct().count()


def test_cli_reports_a_failure_with_status_one(spark, scratch):
    assert main(["ferry.plans.migrate:migrate_users", f"{scratch}/no_tables_here", f"{scratch}/out"]) == 1
