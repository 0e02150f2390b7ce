"""Audit columns stamped on every vault row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LOAD_SRC = "s3"


def load_dt_literal(load_dt: dt.datetime):
    """One load time per run, as a TIMESTAMP_NTZ literal (never re-read per row)."""
    return F.lit(load_dt.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def with_audit(df: DataFrame, load_dt: dt.datetime, load_src: str = DEFAULT_LOAD_SRC) -> DataFrame:
    """Append ``load_dt`` and ``load_src`` columns."""
    return df.withColumns({"load_dt": load_dt_literal(load_dt), "load_src": F.lit(load_src)})
