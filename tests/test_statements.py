"""Every batch job equals its DuckDB statement over the small and the odd tables."""

import pytest

from plantpulse import sqlfiles
from plantpulse.plans import batch

from helpers import duck, duck_rows, rows_of

JOBS = {
    name[: -len("_job")]: getattr(batch, name) for name in dir(batch) if name.endswith("_job")
}
KPI_AS_OF = "2025-03-03T03:00:00Z"
STATEMENTS = sorted(set(sqlfiles.statements()) & set(JOBS))


def run(spark, name, tables):
    if name == "ingested_last_hour":
        return JOBS[name](spark, tables, as_of=KPI_AS_OF)
    return JOBS[name](spark, tables)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_equals_statement(spark, data_root, scale, name):
    tables = f"{data_root}/{scale}"
    df = run(spark, name, tables)
    con = duck(tables)
    expected = duck_rows(con, sqlfiles.statement(name))
    assert [d[0] for d in con.description] == df.columns
    assert rows_of(df) == expected


def test_most_jobs_have_statements():
    assert len(STATEMENTS) >= 30
