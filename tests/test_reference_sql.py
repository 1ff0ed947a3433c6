"""Jobs against their DuckDB statements over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from auditlens.plans import jobs

PAIRS = {
    "cve_core_fields": (jobs.cve_core_fields, jobs.CVE_CORE_FIELDS_SQL),
    "cve_weakness": (jobs.cve_weakness, jobs.CVE_WEAKNESS_SQL),
    "cve_cvss": (jobs.cve_cvss, jobs.CVE_CVSS_SQL),
    "cve_products": (jobs.cve_products, jobs.CVE_PRODUCTS_SQL),
    "cve_table_build": (jobs.cve_table_build, jobs.CVE_TABLE_SQL),
    "project_cve_match": (jobs.project_cve_match, jobs.PROJECT_CVE_MATCH_SQL),
    "cve_repo_year_counts": (jobs.cve_repo_year_counts, jobs.CVE_REPO_YEAR_COUNTS_SQL),
    "main_branch_pick": (jobs.main_branch_pick, jobs.MAIN_BRANCH_SQL),
    "commit_reachability": (jobs.commit_reachability, jobs.COMMIT_REACHABILITY_SQL),
    "history_bounds": (jobs.history_bounds, jobs.HISTORY_BOUNDS_SQL),
    "snapshot_grid": (jobs.snapshot_grid, jobs.SNAPSHOT_GRID_SQL),
    "source_file_filter": (jobs.source_file_filter, jobs.SOURCE_FILE_FILTER_SQL),
    "patch_line_counts": (jobs.patch_line_counts, jobs.PATCH_LINE_COUNTS_SQL),
    "patch_line_counts_compat": (jobs.patch_line_counts_compat, jobs.PATCH_LINE_COUNTS_COMPAT_SQL),
    "blob_line_count": (jobs.blob_line_count, jobs.BLOB_LINE_COUNT_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, data_root, folder, name):
    job, sql = PAIRS[name]
    d = f"{data_root}/{folder}"
    got_df = job(spark, d)
    con = _duck(d)
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    want = _rows(res.fetchall())
    got = _rows(got_df.select(*cols).collect())
    assert len(got) == len(want)
    assert got == want
