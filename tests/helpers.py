import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (2, str(v))
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, repr(round(v, 6) + 0.0))
    if isinstance(v, int):
        return (1, repr(float(v)))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    return (4, str(v))


def same_rows(spark_df, con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    assert list(spark_df.columns) == cols
    got = Counter(tuple(norm(v) for v in r) for r in spark_df.collect())
    want = Counter(tuple(norm(v) for v in r) for r in cur.fetchall())
    assert got == want, f"only spark: {list((got - want).elements())[:3]} only duckdb: {list((want - got).elements())[:3]}"
