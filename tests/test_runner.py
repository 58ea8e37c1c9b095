"""The command-line runner, the job registry and the shared-folder helpers."""

import os
import uuid

import pytest

from custodian.__main__ import main
from custodian.session import fresh_dir, shared_dir


def test_list_and_run(spark, data_root, capsys, scratch_dir):
    main(["list"])
    listed = capsys.readouterr().out
    assert "freshness_overview" in listed and "Owned base tables per freshness status" in listed
    out = os.path.join(scratch_dir, "result")
    main(["freshness_overview", os.path.join(data_root, "sf0.001"), "--rows", "5", "--out", out])
    printed = capsys.readouterr().out
    assert "freshness_status" in printed
    assert spark.read.parquet(out).count() >= 1


def test_fresh_folders_live_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_reports_take_catalog_clock_and_days(spark, data_root, capsys):
    base = os.path.join(data_root, "sf0.01")
    main(["query_activity", base, "--catalog", "main", "--as-of", "2026-11-30T12:00", "--days", "5", "--rows", "100000"])
    printed = capsys.readouterr().out
    assert "2026-11-25" in printed and "2026-11-24" not in printed
    with pytest.raises(SystemExit):
        main(["gen_budgets", base, "--catalog", "main"])
