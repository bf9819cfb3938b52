import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from ordermart.session import build_session

RAW = ("order_headers", "customers", "sellers", "products", "category_translation",
       "order_items", "order_payments", "order_reviews", "geolocation")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ordermart-test-")
    s = build_session(master="local[*]", app_name="ordermart-tests", shuffle_partitions=8,
                      extra_conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                  "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False,
                        rel: float = 1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for j, (x, y) in enumerate(zip(ra, re_)):
            if isinstance(x, dt.datetime) and isinstance(y, dt.datetime):
                # interpolated and mean times may differ below a millisecond
                assert abs(x - y) < dt.timedelta(milliseconds=1), (i, actual.columns[j], ra, re_)
            elif isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (i, actual.columns[j], ra, re_)
            else:
                assert x == y, (i, actual.columns[j], ra, re_)


def check_against_sql(spark_df, sql: str, source_dir: str, ordered: bool = False):
    expected = duck(source_dir).sql(sql).df()
    actual = spark_df.toPandas()
    assert_frames_match(actual, expected, ordered=ordered)
    return actual
