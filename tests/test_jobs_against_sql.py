"""Every job with a reference query gives the same rows as DuckDB over the same tables."""

import glob
import inspect
import json
import math
import os

import duckdb
import pytest

from listing_risk.jobs import climate, dashboard, listings, models
from tests.conftest import ODD, SMALL

MODULES = [climate, dashboard, listings, models]

PAIRS = [
    (name[: -len("_SQL")].lower(), module)
    for module in MODULES
    for name, value in vars(module).items()
    if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str)
]


def canonical(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, float):
        return round(value, 6) + 0.0
    if hasattr(value, "asDict"):
        return canonical(value.asDict(recursive=True))
    if isinstance(value, dict):
        return json.dumps({k: canonical(v) for k, v in value.items()}, sort_keys=True)
    if isinstance(value, (list, tuple)):
        return json.dumps([canonical(v) for v in value], sort_keys=True)
    if hasattr(value, "item"):
        return canonical(value.item())
    return value


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(tables_dir, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.sql(sql)
    return result.columns, [tuple(canonical(v) for v in row) for row in result.fetchall()]


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("job,module", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, tables_dir, job, module):
    run = getattr(module, job)
    assert inspect.signature(run).parameters.keys() >= {"spark", "tables_dir"}
    df = run(spark, tables_dir)
    columns, want = duck(tables_dir, getattr(module, f"{job.upper()}_SQL"))
    assert df.columns == columns
    got = [tuple(canonical(v) for v in row) for row in df.collect()]
    assert ordered(got) == ordered(want)
