import decimal
import math
import os

import duckdb


def duck(data_dir, sql):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (int, float, decimal.Decimal)) and not isinstance(v, bool):
        return round(float(v), 6)
    return str(v)


def same_rows(a, b):
    ka = sorted((tuple(norm(x) for x in r) for r in a), key=repr)
    kb = sorted((tuple(norm(x) for x in r) for r in b), key=repr)
    return ka == kb
