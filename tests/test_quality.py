"""The column profile against a brute-force count in pandas."""

from __future__ import annotations

import pandas as pd

from tenantwatch.plans import quality
from tenantwatch.tables import RAW_TABLES
from tests.conftest import data_dir


def test_profile_matches_pandas(spark):
    root = data_dir("odd")
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in quality.data_quality_profile(spark, root).collect()}
    for name in RAW_TABLES:
        pdf = pd.read_parquet(f"{root}/{name}.parquet")
        for col in pdf.columns:
            s = pdf[col]
            text = s.dtype == object and s.dropna().map(lambda v: isinstance(v, str)).all()
            blanks = int(s.dropna().map(lambda v: v.strip() == "").sum()) if text else 0
            want = (len(s), int(s.isna().sum()), blanks, int(s.nunique(dropna=True)))
            assert got[(name, col)] == want, (name, col)
    assert len(got) == sum(len(pd.read_parquet(f"{root}/{n}.parquet").columns) for n in RAW_TABLES)
