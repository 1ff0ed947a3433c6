"""Jobs: each takes a Spark session and a data folder and returns a DataFrame.

The data folder holds the raw tables as ``<name>.parquet``.  Jobs that must
leave something behind (versioned CVE tables, datasets, models, exports)
write below the session's work folder (``spark.auditlens.work.dir``, else a folder
under ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.functions import cve_fields as cf
from auditlens.functions import text as tx
from auditlens.operators import cves as cv
from auditlens.operators import explain as ex
from auditlens.operators import history as hi
from auditlens.operators import model as md
from auditlens.operators import reports as rp
from auditlens.operators import requests as rq
from auditlens.operators import sampling as sp
from auditlens.operators import static as st
from auditlens.operators.graph import Stretches
from auditlens.plans.build import DatasetBuild
from auditlens.plans.modeling import RiskModelStudy, data_fingerprint
from auditlens.plans.resume import resume
from auditlens.schema import CVE_COLUMNS, FEATURES, HISTORY_DATASET_COLUMNS, HISTORY_FEATURES, KEY, TRAINING_DATASET_COLUMNS
from auditlens.session import fresh_path, materialize, prepare, work_dir
from auditlens.sources import feeds as fd
from auditlens.sources import sinks
from auditlens.sources import tables as tb


def _out(spark: SparkSession, data_dir: str, name: str) -> str:
    """A stable output folder for one data folder and one job."""
    return f"{work_dir(spark)}/{name}-{data_fingerprint(data_dir)}"


# -- feeds and the CVE table ---------------------------------------------


def feed_landing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is each landed feed one JSON document, and how many items does it list."""
    return fd.feed_check(tb.feed_files(prepare(spark), data_dir))


def feed_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows of every valid landed feed; rejected files are written apart with their error."""
    spark = prepare(spark)
    files = tb.feed_files(spark, data_dir)
    items = fd.item_summary(fd.feed_items(files))
    base = _out(spark, data_dir, "landed-feeds")
    sinks.publish(fd.rejected(files), f"{base}/rejected")
    return sinks.publish(items, f"{base}/items")


def cve_core_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    items = tb.nvd_items(prepare(spark), data_dir)
    return items.filter(cf.has_id()).select(
        "feed_file",
        "item_pos",
        cf.cve_id().alias("id"),
        cf.description().alias("description"),
        F.col("publishedDate").alias("published_date"),
        F.col("lastModifiedDate").alias("last_modified_date"),
    )


# DuckDB statement of cve_core_fields over the raw nvd_items table.
CVE_CORE_FIELDS_SQL = """
SELECT feed_file, item_pos, cve.CVE_data_meta.ID AS id,
       coalesce(cve.description.description_data[1].value, '') AS description,
       publishedDate AS published_date, lastModifiedDate AS last_modified_date
FROM nvd_items
WHERE cve.CVE_data_meta.ID IS NOT NULL AND cve.CVE_data_meta.ID <> ''
"""


def cve_weakness(spark: SparkSession, data_dir: str) -> DataFrame:
    items = tb.nvd_items(prepare(spark), data_dir)
    return items.filter(cf.has_id()).select("feed_file", "item_pos", cf.cve_id().alias("id"), cf.cwe_id().alias("cwe_id"))


# DuckDB statement of cve_weakness over the raw nvd_items table.
CVE_WEAKNESS_SQL = """
SELECT feed_file, item_pos, cve.CVE_data_meta.ID AS id,
       coalesce(cve.problemtype.problemtype_data[1].description[1].value, 'N/A') AS cwe_id
FROM nvd_items
WHERE cve.CVE_data_meta.ID IS NOT NULL AND cve.CVE_data_meta.ID <> ''
"""


def cve_cvss(spark: SparkSession, data_dir: str) -> DataFrame:
    items = tb.nvd_items(prepare(spark), data_dir)
    return items.filter(cf.has_id()).select(
        "feed_file",
        "item_pos",
        cf.cve_id().alias("id"),
        cf.cvss_v2_score().alias("cvss_v2_score"),
        cf.cvss_v2_severity().alias("cvss_v2_severity"),
        cf.cvss_v3_score().alias("cvss_v3_score"),
        cf.cvss_v3_severity().alias("cvss_v3_severity"),
    )


# DuckDB statement of cve_cvss over the raw nvd_items table.
CVE_CVSS_SQL = """
SELECT feed_file, item_pos, cve.CVE_data_meta.ID AS id,
       impact.baseMetricV2.cvssV2.baseScore AS cvss_v2_score,
       impact.baseMetricV2.severity AS cvss_v2_severity,
       impact.baseMetricV3.cvssV3.baseScore AS cvss_v3_score,
       coalesce(impact.baseMetricV3.cvssV3.baseSeverity, impact.baseMetricV3.cvssV3.severity) AS cvss_v3_severity
FROM nvd_items
WHERE cve.CVE_data_meta.ID IS NOT NULL AND cve.CVE_data_meta.ID <> ''
"""


def cve_products(spark: SparkSession, data_dir: str) -> DataFrame:
    items = tb.nvd_items(prepare(spark), data_dir)
    return items.filter(cf.has_id()).select(
        "feed_file", "item_pos", cf.cve_id().alias("id"), cf.affected_products().alias("affected_products")
    )


# DuckDB statement of cve_products: vendor-listed names, else the product field of
# vulnerable CPE strings (a node's own matches, then its children's).
CVE_PRODUCTS_SQL = """
SELECT feed_file, item_pos, id,
       CASE WHEN len(listed) > 0 THEN listed ELSE from_cpe END AS affected_products
FROM (
  SELECT feed_file, item_pos, cve.CVE_data_meta.ID AS id,
         flatten(list_transform(coalesce(cve.affects.vendor.vendor_data, []),
                 lambda v: list_transform(coalesce(v.product.product_data, []),
                                          lambda p: coalesce(p.product_name, 'N/A')))) AS listed,
         list_filter(
           list_transform(
             list_filter(
               flatten(list_transform(coalesce(configurations.nodes, []),
                       lambda n: list_concat(coalesce(n.cpe_match, []),
                                             flatten(list_transform(coalesce(n.children, []),
                                                                    lambda ch: coalesce(ch.cpe_match, [])))))),
               lambda m: coalesce(m.vulnerable, false)),
             lambda m: string_split(m.cpe23Uri, ':')[5]),
           lambda x: x IS NOT NULL) AS from_cpe
  FROM nvd_items
)
WHERE id IS NOT NULL AND id <> ''
"""


def cve_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CVE table, written as a new version of the cves table and read back."""
    spark = prepare(spark)
    table = cv.cve_table(tb.nvd_items(spark, data_dir))
    return sinks.publish(table.select(*CVE_COLUMNS), _out(spark, data_dir, "cves"))


# DuckDB statement of the CVE table: the fields of the last item per id in
# (feed_file, item_pos) order, with the publication time parsed as UTC.
CVE_TABLE_SQL = f"""
SELECT id, description, published_date, last_modified_date, cvss_v2_score, cvss_v2_severity,
       cvss_v3_score, cvss_v3_severity, cwe_id, affected_products,
       try_strptime(replace(published_date, 'Z', '+00:00'),
                    ['%Y-%m-%dT%H:%M%z', '%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z']) AS published_at
FROM (
  SELECT i.*, p.affected_products,
         coalesce(i.cve.description.description_data[1].value, '') AS description,
         i.publishedDate AS published_date, i.lastModifiedDate AS last_modified_date,
         i.impact.baseMetricV2.cvssV2.baseScore AS cvss_v2_score,
         i.impact.baseMetricV2.severity AS cvss_v2_severity,
         i.impact.baseMetricV3.cvssV3.baseScore AS cvss_v3_score,
         coalesce(i.impact.baseMetricV3.cvssV3.baseSeverity, i.impact.baseMetricV3.cvssV3.severity) AS cvss_v3_severity,
         coalesce(i.cve.problemtype.problemtype_data[1].description[1].value, 'N/A') AS cwe_id,
         p.id AS id
  FROM nvd_items i JOIN ({CVE_PRODUCTS_SQL}) p USING (feed_file, item_pos)
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY i.feed_file DESC, i.item_pos DESC) = 1
)
"""


def cve_table_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return cv.cve_table(tb.nvd_items(prepare(spark), data_dir), compat=True).select(*CVE_COLUMNS)


def _merged_cves(existing: DataFrame, incoming: DataFrame, base: str) -> DataFrame:
    """Store ``existing`` as a keyed table, merge the ``incoming`` rows into the parts they touch, and return the result."""
    schema = existing.select(*CVE_COLUMNS).schema
    for rows in (existing, incoming):
        sinks.merge_into_parts(materialize(rows.select(*CVE_COLUMNS), "cve-rows"), base, "id", schema, cv.replace_rows)
    return sinks.read_parts(existing.sparkSession, base, schema)


def cve_batch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly feeds form the existing table; the other feeds are merged in as a new version."""
    spark = prepare(spark)
    items = tb.nvd_items(spark, data_dir)
    yearly = F.col("feed_file").rlike(r"^nvdcve-1\.1-\d{4}\.json$")
    return _merged_cves(cv.cve_table(items.filter(yearly)), cv.cve_table(items.filter(~yearly)), fresh_path(spark, "cves-upsert"))


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the items of all valid landed feeds into the CVE table; files that can't be loaded are listed apart with their error."""
    spark = prepare(spark)
    files, known = tb.feed_files(spark, data_dir), tb.nvd_items(spark, data_dir)
    sinks.publish(fd.rejected(files), f"{_out(spark, data_dir, 'landed-feeds')}/rejected")
    return _merged_cves(cv.cve_table(known), cv.cve_table(fd.typed_items(fd.feed_items(files), known.schema)), fresh_path(spark, "cves-ingest"))


def cve_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    from auditlens.streaming.cves import run_cve_upsert_stream

    spark = prepare(spark)
    return run_cve_upsert_stream(spark, data_dir, "nvd_items.parquet", fresh_path(spark, "cve-stream"))


def cve_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CVE table with products as JSON text, exported as one CSV file set with a header."""
    spark = prepare(spark)
    rows = cv.export_rows(cv.cve_table(tb.nvd_items(spark, data_dir)))
    sinks.export_csv(rows, sinks.new_version_path(spark, _out(spark, data_dir, "cve-export")))
    return rows


def project_cve_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return DatasetBuild(spark, data_dir).matches


# DuckDB statement of the alias match: an alias equals a product, ignoring ASCII
# case only.
PROJECT_CVE_MATCH_SQL = f"""
SELECT DISTINCT r.repo_name, c.id, c.published_at
FROM ({CVE_TABLE_SQL}) c,
     (SELECT repo_name, unnest(aliases) AS alias FROM repositories) r
WHERE list_contains(
        list_transform(c.affected_products, lambda x: translate(x, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')),
        translate(r.alias, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
"""


def project_cve_match_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    b = DatasetBuild(spark, data_dir)
    return cv.project_cves_compat(b.cves, b.repositories)


def cve_repo_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = DatasetBuild(spark, data_dir).matches
    return m.groupBy("repo_name", F.year("published_at").alias("year")).agg(F.countDistinct("id").alias("n_cves"))


# DuckDB statement of the per-repository, per-year CVE counts over the alias match.
CVE_REPO_YEAR_COUNTS_SQL = f"""
SELECT repo_name, CAST(year(published_at AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(count(DISTINCT id) AS BIGINT) AS n_cves
FROM ({PROJECT_CVE_MATCH_SQL})
GROUP BY ALL
"""


# -- history, snapshots and labels ---------------------------------------


def main_branch_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    return DatasetBuild(spark, data_dir).main_branch


# DuckDB statement of the main-branch pick: the priority names in order, else
# the smallest name in byte order.
MAIN_BRANCH_SQL = """
SELECT repo_name, branch, tip_hash
FROM (
  SELECT repo_name, branch, tip_hash,
         row_number() OVER (
           PARTITION BY repo_name
           ORDER BY CASE branch WHEN 'main' THEN 1 WHEN 'master' THEN 2 WHEN 'trunk' THEN 3
                                WHEN 'development' THEN 4 WHEN 'unstable' THEN 5 ELSE 6 END,
                    branch) AS rn
  FROM (SELECT DISTINCT repo_name, branch, tip_hash FROM branches)
)
WHERE rn = 1
"""


def commit_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    return DatasetBuild(spark, data_dir).main_history_depth


# DuckDB statement of the main-branch history: a recursive walk over all
# parents from the main tip, keeping the fewest steps per commit.
COMMIT_REACHABILITY_SQL = f"""
WITH RECURSIVE
  c AS (SELECT DISTINCT repo_name, commit_hash, parents, committed_at FROM commits),
  edge AS (
    SELECT e.repo_name, e.commit_hash, e.parent
    FROM (SELECT repo_name, commit_hash, unnest(parents) AS parent FROM c) e
    JOIN c p ON p.repo_name = e.repo_name AND p.commit_hash = e.parent
  ),
  main AS ({MAIN_BRANCH_SQL}),
  walk(repo_name, commit_hash, depth) AS (
    SELECT m.repo_name, m.tip_hash, 0
    FROM main m JOIN c ON c.repo_name = m.repo_name AND c.commit_hash = m.tip_hash
    UNION
    SELECT w.repo_name, e.parent, w.depth + 1
    FROM walk w JOIN edge e ON e.repo_name = w.repo_name AND e.commit_hash = w.commit_hash
  )
SELECT w.repo_name, w.commit_hash, c.committed_at, CAST(min(w.depth) AS BIGINT) AS depth
FROM walk w JOIN c ON c.repo_name = w.repo_name AND c.commit_hash = w.commit_hash
GROUP BY w.repo_name, w.commit_hash, c.committed_at
"""


def history_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return DatasetBuild(spark, data_dir).bounds


# DuckDB statement of history_bounds on top of the main-branch history.
HISTORY_BOUNDS_SQL = f"""
SELECT repo_name, min(committed_at) AS first_at, max(committed_at) AS last_at,
       CAST(count(*) AS BIGINT) AS n_commits
FROM ({COMMIT_REACHABILITY_SQL})
GROUP BY repo_name
"""


def snapshot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return DatasetBuild(spark, data_dir).grid


# DuckDB statement of the 90-day grid: ticks from the first commit while not
# after the last one; 90 days of 86,400 s are 7,776,000,000,000 microseconds.
SNAPSHOT_GRID_SQL = f"""
SELECT repo_name, CAST(k AS BIGINT) AS tick_no,
       make_timestamp(epoch_us(first_at) + k * CAST(7776000000000 AS BIGINT)) AS tick_at
FROM ({HISTORY_BOUNDS_SQL}) b,
     LATERAL (SELECT unnest(range(0, (epoch_us(b.last_at) - epoch_us(b.first_at)) // CAST(7776000000000 AS BIGINT) + 1)) AS k)
"""


def snapshot_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return DatasetBuild(spark, data_dir).snapshots


def forward_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return DatasetBuild(spark, data_dir).labels


def labeled_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled snapshot series, written as the snapshots table."""
    spark = prepare(spark)
    snaps = DatasetBuild(spark, data_dir).labeled_snapshots
    return sinks.publish(snaps, _out(spark, data_dir, "snapshots"))


def labeled_snapshots_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return DatasetBuild(spark, data_dir, compat=True).labeled_snapshots


def snapshot_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = DatasetBuild(spark, data_dir)
    per = b.labeled_snapshots.groupBy("repo_name").agg(
        F.count("*").alias("n_snapshots"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
    )
    n_cves = b.matches.groupBy("repo_name").agg(F.count("*").alias("n_cves"))
    return per.join(n_cves, "repo_name", "left").select(
        "repo_name", "n_snapshots", "n_positive", "first_date", "last_date", F.coalesce("n_cves", F.lit(0)).cast("long").alias("n_cves")
    )


def snapshot_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    return DatasetBuild(spark, data_dir).ancestors_depth


def snapshot_file_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return DatasetBuild(spark, data_dir).trees


def source_file_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    ch = tb.file_changes(prepare(spark), data_dir, ["repo_name", "commit_hash", "file_path"]).select("repo_name", "file_path").distinct()
    return ch.select(
        "repo_name",
        "file_path",
        tx.in_dataset_profile(F.col("file_path")).alias("in_dataset"),
        tx.in_module_profile(F.col("file_path")).alias("in_module"),
    )


# DuckDB statement of the two file profiles over the distinct changed paths.
SOURCE_FILE_FILTER_SQL = """
SELECT repo_name, file_path,
       NOT contains(dir, '.git') AND (ends_with(lower(file_path), '.c') OR ends_with(lower(file_path), '.h')
                                      OR ends_with(lower(file_path), '.py')) AS in_dataset,
       NOT contains(dir, '.git') AND (ends_with(file_path, '.c') OR ends_with(file_path, '.h')
                                      OR ends_with(file_path, '.cpp') OR ends_with(file_path, '.hpp')
                                      OR ends_with(file_path, '.py')) AS in_module
FROM (
  SELECT repo_name, file_path, regexp_extract(file_path, '^(.*)/', 1) AS dir
  FROM (SELECT DISTINCT repo_name, file_path FROM file_changes)
)
"""


def patch_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    ch = tb.file_changes(prepare(spark), data_dir, ["repo_name", "commit_hash", "file_path", "patch"])
    return ch.select(
        "repo_name", "commit_hash", "file_path", tx.patch_added(F.col("patch")).alias("lines_added"), tx.patch_deleted(F.col("patch")).alias("lines_deleted")
    )


# DuckDB statement of the patch counts: LF-split lines from the first '@@'
# line on, '+' lines added and '-' lines deleted.
PATCH_LINE_COUNTS_SQL = """
SELECT repo_name, commit_hash, file_path,
       CAST(CASE WHEN h IS NULL THEN 0 ELSE len(list_filter(lines[h:], lambda x: starts_with(x, '+'))) END AS BIGINT)
         AS lines_added,
       CAST(CASE WHEN h IS NULL THEN 0 ELSE len(list_filter(lines[h:], lambda x: starts_with(x, '-'))) END AS BIGINT)
         AS lines_deleted
FROM (
  SELECT repo_name, commit_hash, file_path, lines,
         list_position(list_transform(lines, lambda x: starts_with(x, '@@')), true) AS h
  FROM (
    SELECT repo_name, commit_hash, file_path,
           CASE WHEN patch IS NULL THEN [] ELSE string_split(patch, chr(10)) END AS lines
    FROM (SELECT DISTINCT repo_name, commit_hash, file_path, patch FROM file_changes)
  )
)
"""


def patch_line_counts_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    ch = tb.file_changes(prepare(spark), data_dir, ["repo_name", "commit_hash", "file_path", "patch"])
    return ch.select(
        "repo_name",
        "commit_hash",
        "file_path",
        tx.patch_minus_compat(F.col("patch")).alias("lines_added"),
        tx.patch_plus_compat(F.col("patch")).alias("lines_deleted"),
    )


# DuckDB statement of the original tool's counts: split at every line break
# Python's splitlines honours, '+' lines not starting '+++' and '-' lines not
# starting '---', reported reversed.
PATCH_LINE_COUNTS_COMPAT_SQL = r"""
SELECT repo_name, commit_hash, file_path,
       CAST(len(list_filter(lines, lambda x: starts_with(x, '-') AND NOT starts_with(x, '---'))) AS BIGINT)
         AS lines_added,
       CAST(len(list_filter(lines, lambda x: starts_with(x, '+') AND NOT starts_with(x, '+++'))) AS BIGINT)
         AS lines_deleted
FROM (
  SELECT repo_name, commit_hash, file_path,
         CASE WHEN patch IS NULL THEN []
              ELSE regexp_split_to_array(patch, '\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x{85}\x{2028}\x{2029}]') END
           AS lines
  FROM (SELECT DISTINCT repo_name, commit_hash, file_path, patch FROM file_changes)
)
"""


def blob_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return hi.blob_lines(tb.read_table(prepare(spark), data_dir, "blobs"))


# DuckDB statement of blob line counts: LF count plus one for an unterminated
# last line; 0 for empty content or content that is not valid UTF-8.
BLOB_LINE_COUNT_SQL = """
SELECT blob_id,
       CAST(CASE WHEN octet_length(content) = 0 OR try(decode(content)) IS NULL THEN 0
                 ELSE length(decode(content)) - length(replace(decode(content), chr(10), ''))
                      + CASE WHEN right(decode(content), 1) = chr(10) THEN 0 ELSE 1 END
            END AS BIGINT) AS n_lines
FROM (SELECT DISTINCT blob_id, content FROM blobs)
"""


def file_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return DatasetBuild(spark, data_dir).file_history


def history_features_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return DatasetBuild(spark, data_dir).history_features(compat_lines=True)


def author_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return DatasetBuild(spark, data_dir).approximate_authors


# -- datasets --------------------------------------------------------------


def history_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history dataset, written partitioned by repository and exported as CSV.

    Returns the CSV export read back by column name.
    """
    spark = prepare(spark)
    ds = DatasetBuild(spark, data_dir).history_dataset
    base = _out(spark, data_dir, "history-dataset")
    stored = sinks.publish(ds, f"{base}/parquet", ["repo_name"])
    csv = sinks.export_csv(stored, sinks.new_version_path(spark, f"{base}/csv"))
    return sinks.read_csv_by_name(spark, csv, ds.schema)


def history_dataset_resume(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Add exactly the missing keys of the history dataset to its output; returns the whole output."""
    b = DatasetBuild(spark, data_dir)
    return resume(b, output or _out(spark, data_dir, "history-dataset-resumable"), b.history_dataset_for, HISTORY_DATASET_COLUMNS)


def dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return DatasetBuild(spark, data_dir).history_dataset.orderBy(*KEY).limit(5)


def repo_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.repo_list(DatasetBuild(spark, data_dir).history_dataset)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.label_distribution(DatasetBuild(spark, data_dir).history_dataset)


def label_distribution_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.label_distribution(DatasetBuild(spark, data_dir).history_dataset, ["repo_name"])


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    b = DatasetBuild(spark, data_dir)
    snaps = b.labeled_snapshots.agg(F.count("*").alias("n_snapshots"), F.count_if(F.col("label") == 1).alias("n_positive_snapshots"))
    rows = b.history_dataset.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(*[F.col(k) for k in KEY]).alias("n_keys"),
        F.count_if(F.col("label") == 1).alias("n_positive_rows"),
        F.count_distinct("repo_name").alias("n_repos"),
    )
    return snaps.crossJoin(rows)  # one row each


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.metric_summary(DatasetBuild(spark, data_dir).history_dataset, HISTORY_FEATURES)


def metric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.metric_summary(DatasetBuild(spark, data_dir).history_dataset, HISTORY_FEATURES, approx=True)


def pct_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = DatasetBuild(spark, data_dir).history_dataset
    ranked = sp.pct_rank(ds.select(*KEY, "lines_added"), "lines_added", "pct_lines_added")
    return ranked.select(*KEY, "lines_added", "pct_lines_added")


# -- static metrics ----------------------------------------------------------


def function_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every C, C++ and Python function of every stored file; the language is read from the content."""
    blobs = tb.blobs(prepare(spark), data_dir)
    typed = blobs.select("blob_id", "content", st.sniff_language(F.col("content")).alias("language")).filter(
        F.col("language") != "other"
    )
    return st.function_metrics(typed)


def static_file_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five static features of every C, C++ or Python file version that a change wrote."""
    spark = prepare(spark)
    files = (
        tb.file_changes(spark, data_dir, ["repo_name", "commit_hash", "file_path", "blob_id"])
        .filter(F.col("blob_id").isNotNull())
        .filter(st.language_of(F.col("file_path")) != "other")
    )
    return st.static_metrics(files, tb.blobs(spark, data_dir))


def metrics_at_commit(spark: SparkSession, data_dir: str, commit_hash: str | None = None) -> DataFrame:
    """Static metrics of every module-profile file in the tree of one commit.

    Without ``commit_hash`` the most recent commit of the history is used.
    """
    b = DatasetBuild(spark, data_dir)
    if commit_hash is None:
        chosen = b.graph.orderBy(F.desc("committed_at"), F.desc("commit_hash")).limit(1)
    else:
        chosen = b.graph.filter(F.col("commit_hash") == commit_hash)
    chosen = materialize(chosen.select("repo_name", "commit_hash", F.col("committed_at").alias("snapshot_at")), "chosen-commit")
    # Only the history of the commit's own repository is walked.
    graph, changes = (df.join(chosen.select("repo_name"), "repo_name", "left_semi") for df in (b.graph, b.changes))
    tree = hi.snapshot_trees(chosen, changes, Stretches.build(graph, chosen))
    return st.static_metrics(tree.filter(tx.in_module_profile(F.col("file_path"))), b.blobs)


def top_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.top_k(metrics_at_commit(spark, data_dir), "complexity", 10)


def top_nloc(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.top_k(metrics_at_commit(spark, data_dir), "nloc", 10)


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full 16-column dataset: static and history features per source file per snapshot."""
    return DatasetBuild(spark, data_dir).training_dataset


def training_dataset_resume(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Append the training-dataset rows of files not yet written; returns the whole output."""
    b = DatasetBuild(spark, data_dir)
    return resume(b, output or _out(spark, data_dir, "training-dataset-resumable"), b.training_dataset_for, TRAINING_DATASET_COLUMNS)


# -- sampling, model and reports ---------------------------------------------


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return RiskModelStudy(DatasetBuild(spark, data_dir)).split.select(*KEY, F.col("label").cast("int").alias("label"), "split")


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    study = RiskModelStudy(DatasetBuild(spark, data_dir))
    sp.checked_class_weight(study.train_rows)
    return sp.class_weight(study.train_rows)


def top_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.005) -> DataFrame:
    split = RiskModelStudy(DatasetBuild(spark, data_dir)).split
    ranked = sp.pct_rank(split, "lines_added", "score", ["split"])
    chosen = sp.top_fraction(ranked, "score", fraction, "split")
    return chosen.filter("chosen").select(*KEY, "split", "score")


def pseudo_label(spark: SparkSession, data_dir: str, fraction: float = 0.005) -> DataFrame:
    split = RiskModelStudy(DatasetBuild(spark, data_dir)).split
    split = md.feature_frame(split)
    return sp.pseudo_label(split, fraction).select(*KEY, "split", "label", "label_source")


def risk_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model on the train split; score the held-out split."""
    study = RiskModelStudy(DatasetBuild(spark, data_dir))
    study.__dict__["model"] = study.train()
    return study.test_predictions


def risk_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every dataset row with the saved model and write the scored table.

    With ``model_dir`` the model saved for that data folder is loaded, and a
    missing one fails with a message naming its path; without it, this
    folder's model is used, trained and saved first when none is saved yet.
    """
    spark = prepare(spark)
    study = RiskModelStudy(DatasetBuild(spark, data_dir))
    if model_dir is not None:
        study.__dict__["model"] = md.load(RiskModelStudy(DatasetBuild(spark, model_dir)).model_path)
    scored = study.scored.select(*KEY, "snapshot_date", "risk_score", "verdict")
    return sinks.publish(scored, _out(spark, data_dir, "scored"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.classification_report(RiskModelStudy(DatasetBuild(spark, data_dir)).test_predictions)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the test rows from the model in memory and from its saved and reloaded copy."""
    study = RiskModelStudy(DatasetBuild(spark, data_dir))
    in_memory = study.train()
    path = fresh_path(study.spark, "model-roundtrip")
    md.save(in_memory, path)
    reloaded = md.load(path)
    before = md.score(in_memory, study.test_rows).select(*KEY, F.col("risk_score").alias("risk_before"))
    after = md.score(reloaded, study.test_rows).select(*KEY, F.col("risk_score").alias("risk_after"))
    return before.join(after, KEY)


def class_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.class_exemplars(RiskModelStudy(DatasetBuild(spark, data_dir)).test_predictions)


def risk_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base value and eleven log-odds contributions for every scored dataset row."""
    study = RiskModelStudy(DatasetBuild(spark, data_dir))
    study.model  # trains and saves when no model is saved yet
    return ex.contributions(study.spark, study.model_path, md.feature_frame(study.dataset))


def explanation_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    study = RiskModelStudy(DatasetBuild(spark, data_dir))
    study.model
    rows = md.feature_frame(study.dataset).join(rp.class_exemplars(study.test_predictions).select(*KEY), KEY, "left_semi")
    return ex.waterfall(ex.contributions(study.spark, study.model_path, rows))


def risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    study = RiskModelStudy(DatasetBuild(spark, data_dir))
    return rp.risk_ranking(study.scored, study.scored)


def risk_filter(spark: SparkSession, data_dir: str, min_risk: float = 0.5, repo: str | None = None) -> DataFrame:
    scored = RiskModelStudy(DatasetBuild(spark, data_dir)).scored
    return rp.risk_filter(scored, min_risk, repo).select(*KEY, "snapshot_date", "risk_score", "verdict")


def risk_caption(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.risk_caption(RiskModelStudy(DatasetBuild(spark, data_dir)).scored)


# -- scoring requests -----------------------------------------------------------


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of every distinct request; rejects are written apart with their reasons."""
    spark = prepare(spark)
    validated = materialize(rq.validate(tb.score_requests(spark, data_dir)), "validated-requests")
    base = _out(spark, data_dir, "requests")
    sinks.publish(rq.valid_requests(validated), f"{base}/valid")
    sinks.publish(rq.rejected_requests(validated), f"{base}/rejected")
    return validated.select("request_id", "is_valid", "failed_fields")


def score_valid_requests(model, validated: DataFrame) -> DataFrame:
    valid = rq.valid_requests(validated)
    scored = md.score(model, valid)
    return scored.select(
        "request_id",
        F.to_json(F.struct(*FEATURES)).alias("filename_metrics"),
        F.col("risk_score").alias("vulnerability_risk_score"),
    )


def request_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every valid request with the saved risk model.

    With ``model_dir`` the model trained on that data folder must already be
    saved; a missing one fails with a message naming its path instead of
    giving scores.  Without it, this folder's model is used, trained and saved
    first (as risk_model_train does) when none is saved yet.
    """
    spark = prepare(spark)
    if model_dir is not None:
        model = md.load(RiskModelStudy(DatasetBuild(spark, model_dir)).model_path)
    else:
        model = RiskModelStudy(DatasetBuild(spark, data_dir)).model
    return score_valid_requests(model, rq.validate(tb.score_requests(spark, data_dir)))


def request_validation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from auditlens.streaming.requests import run_validation_stream

    spark = prepare(spark)
    return run_validation_stream(spark, data_dir, "score_requests.parquet", fresh_path(spark, "request-validation-stream"))


def request_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from auditlens.streaming.requests import run_scoring_stream

    spark = prepare(spark)
    study = RiskModelStudy(DatasetBuild(spark, data_dir))
    study.model
    return run_scoring_stream(
        spark, data_dir, "score_requests.parquet", study.model_path, fresh_path(spark, "request-scoring-stream")
    )
