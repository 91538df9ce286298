"""Jobs stay exact when one firm and one role hold most of the rows.

The input is the smallest test tables plus three re-keyed copies of every
position, all moved onto one universe firm and one fine-role triple, so that
firm and that role hold about three quarters of all positions (and the role is
above the stratified quota).  Broadcast joins are switched off and the
adaptive skew thresholds are set very low, so the hot partitions are split at
run time (the positions file has small row groups, so its scan has several
tasks and a hot partition has several map outputs to split along).  Every
result must still equal its SQL restatement or brute force.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import TABLES, assert_same
from jobtopics.functions.categories import CATEGORIES
from jobtopics.plans import keywords, panels, roles, samples

COPIES = 3
ROW_GROUP = 64
ROLE_TRIPLE = ["role_k1500", "role_k5000", "role_k10000"]

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Several scan tasks per file: a hot partition is split along map outputs.
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.files.openCostInBytes": "1k",
}


def _skewed_positions(src: str) -> pa.Table:
    positions = pq.read_table(os.path.join(src, "job_positions.parquet"))
    firms = pq.read_table(os.path.join(src, "firm_links.parquet")).to_pandas()
    pdf = positions.to_pandas()
    universe = set(firms["rcid"].dropna().tolist())
    hot_firm = min(r for r in pdf["rcid"].dropna().unique().tolist() if r in universe)
    with_role = pdf.dropna(subset=["role_k10000"]).sort_values("position_id")
    hot_role = with_role.iloc[0][ROLE_TRIPLE].tolist()
    offset = int(pdf["position_id"].max()) + 1
    copies = []
    for i in range(1, COPIES + 1):
        c = pdf.copy()
        c["position_id"] = c["position_id"] + i * offset
        c["rcid"] = hot_firm
        for col, val in zip(ROLE_TRIPLE, hot_role):
            c[col] = val
        copies.append(c)
    out = pd.concat([pdf, *copies], ignore_index=True)
    return pa.Table.from_pandas(out, schema=positions.schema, preserve_index=False)


@pytest.fixture(scope="module")
def skewed(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="jobtopics-skew-")
    for t in TABLES:
        if t != "job_positions" and os.path.exists(os.path.join(sf0001, f"{t}.parquet")):
            shutil.copy(os.path.join(sf0001, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    pq.write_table(_skewed_positions(sf0001), os.path.join(folder, "job_positions.parquet"),
                   row_group_size=ROW_GROUP)
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield folder
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_input_is_skewed(skewed):
    pdf = pq.read_table(os.path.join(skewed, "job_positions.parquet")).to_pandas()
    assert pdf["rcid"].value_counts().iloc[0] > len(pdf) / 3
    assert pdf["role_k10000"].value_counts().iloc[0] > samples.STRATUM_QUOTA


@pytest.mark.parametrize("job, sql", [
    (panels.all_new_jobs_month, panels.ALL_NEW_JOBS_MONTH_SQL),
    (panels.long_month_role, panels.LONG_MONTH_ROLE_SQL),
    (panels.positions_by_role, panels.POSITIONS_BY_ROLE_SQL),
    (keywords.long_month_keyword, keywords.LONG_MONTH_KEYWORD_SQL),
    (keywords.firms_with_jobs, keywords.FIRMS_WITH_JOBS_SQL),
    (roles.role_mapping, roles.ROLE_MAPPING_SQL),
    (samples.stratified_sample, samples.STRATIFIED_SAMPLE_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_hot_keys_match_sql(spark, skewed, job, sql):
    assert_same(job(spark, skewed), sql, skewed)


def test_hot_partitions_are_split(spark, skewed):
    df = panels.long_month_role(spark, skewed)
    df.collect()
    final_plan = df._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in final_plan


def test_role_panel_with_a_hot_firm_equals_brute_force(spark, skewed):
    got = panels.role_panel_month(spark, skewed).toPandas().sort_values(["rcid", "start_month"])
    long = panels.long_month_role(spark, skewed).toPandas()
    grid = panels.panel_grid(spark, skewed).toPandas()[["rcid", "start_month"]]
    wide = long.pivot_table(index=["rcid", "start_month"], columns="category",
                            values="job_weighted_count", aggfunc="sum", fill_value=0.0)
    wide = wide.reindex(columns=CATEGORIES, fill_value=0.0).reset_index()
    want = grid.merge(wide, on=["rcid", "start_month"], how="left").fillna(0.0)
    want = want.sort_values(["rcid", "start_month"])
    assert got[["rcid", "start_month"]].values.tolist() == want[["rcid", "start_month"]].values.tolist()
    for c in CATEGORIES:
        assert got[c].tolist() == pytest.approx(want[c].tolist(), rel=1e-9, abs=1e-9)
