"""Physical-plan checks over every read-only job."""

import contextlib
import io
import re

import pytest

from ordermart import cli

from .conftest import data_dir

WRITING = {"clean_tables", "export_clean_csv", "warehouse_append", "publish_star_schema",
           "dashboard_refresh", "data_quality_report"}
READ_ONLY = sorted(set(cli.JOBS) - WRITING)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="simple")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_udf_cartesian_or_global_window(spark, name):
    plan = _plan(cli.JOBS[name](spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), (name, "window without partition keys")


@pytest.mark.parametrize("name,scans", [("key_constraints", 7), ("duplicate_counts", 9), ("relationship_checks", 8)])
def test_checks_read_each_table_once(spark, name, scans):
    assert _plan(cli.JOBS[name](spark, data_dir("sf0.001"))).count("FileScan") == scans
