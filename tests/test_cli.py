import tempfile

from ordermart import cli

from .conftest import data_dir


def test_cli_writes_a_job_result(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    assert cli.main(["top_sellers", "--source", data_dir("sf0.001"), "--output", out]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["seller_id", "seller_state", "order_count", "total_revenue"]
    assert 0 < back.count() <= 10


def test_cli_knows_every_job():
    assert len(cli.JOBS) >= 70
    assert all(callable(f) for f in cli.JOBS.values())


def test_cli_calendar_bounds(spark):
    from ordermart.plans.model import CALENDAR_END_KEY, CALENDAR_START_KEY
    out = tempfile.mkdtemp(prefix="cli-") + "/cal"
    try:
        assert cli.main(["dim_date", "--source", data_dir("sf0.001"), "--output", out,
                         "--calendar-start", "2017-01-01", "--calendar-end", "2017-12-31"]) == 0
        assert spark.read.parquet(out).count() == 365
    finally:
        spark.conf.unset(CALENDAR_START_KEY)
        spark.conf.unset(CALENDAR_END_KEY)
