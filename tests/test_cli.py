"""The command-line runner lists jobs and writes a job's result."""

import os
import tempfile

from ledgerline.__main__ import jobs, main


def test_lists_every_named_job(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert {"velocity_alerts", "windowed_fraud_alert_job", "count_lookup_job"} <= set(names)
    assert names == sorted(jobs())


def test_runs_a_job_into_parquet(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(), "counts")
    main(["count_by_location", f"{data_root}/sf0.001", "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["location", "txn_count"] and written.count() > 0
