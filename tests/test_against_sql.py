"""Every batch job equals its DuckDB statement on the stored tables."""

import pytest

from compare import assert_same, duck_connection
from helpers import data_dir
from tagwave.plans import backfill, jobs, stream_jobs
from tagwave.plans import sql_equivalents as sql

JSON_COLUMNS = {"payload", "top_tags", "top_tags_by_lang"}

NAMES = sorted(n[:-4].lower() for n in dir(sql) if n.endswith("_SQL") and not n.startswith("_"))
RUNNERS = {}
for _name in NAMES:
    for _module in (jobs, backfill, stream_jobs):
        if hasattr(_module, _name):
            RUNNERS[_name] = getattr(_module, _name)
            break


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, duck_connection(folder)


@pytest.mark.parametrize("name", sorted(RUNNERS))
def test_job_equals_sql(spark, tables, name):
    folder, con = tables
    df = RUNNERS[name](spark, folder)
    json_cols = [c for c, t in df.dtypes if c in JSON_COLUMNS and t == "string"]
    n = assert_same(df, con, getattr(sql, name.upper() + "_SQL"), json_cols, name)
    if name not in ("idle_periods", "late_arrivals", "unknown_lang_codes", "feed_rejects"):
        assert n > 0, f"{name} returned no rows"
