import datetime as dt
import math

import duckdb

LAYER_TABLES = ["landing_files", "bronze_readings", "silver_readings", "gold_windows", "audit_files", "audit_bronze"]


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    return v


def rows_of(df):
    return sorted(repr(tuple(norm(v) for v in r)) for r in df.collect())


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LAYER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def duck_rows(con, sql):
    return sorted(repr(tuple(norm(v) for v in r)) for r in con.execute(sql).fetchall())


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
