"""Readers for the raw tables of a data folder.

Each reader selects only the columns later stages use, so the Parquet scan
prunes everything else, and removes exact copies that the landing process
left behind (copies share their key, so de-duplicating on the key keeps one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """(repo_name, aliases): one row per repository."""
    return read_table(spark, data_dir, "repositories").select("repo_name", "aliases")


def commits(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Commits, one row per commit hash (repeated rows are copies)."""
    cols = columns or ["repo_name", "commit_hash", "parents", "author_email", "committed_at"]
    df = read_table(spark, data_dir, "commits").select(*cols)
    return df.dropDuplicates(["commit_hash"])


def commit_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """(repo_name, commit_hash, parents, committed_at) without copies."""
    return commits(spark, data_dir, ["repo_name", "commit_hash", "parents", "committed_at"])


def branches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "branches").select("repo_name", "branch", "tip_hash").dropDuplicates(
        ["repo_name", "branch"]
    )


def file_changes(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """File changes, one row per (commit_hash, file_path)."""
    cols = columns or ["repo_name", "commit_hash", "file_path", "old_path", "change_type", "blob_id", "patch"]
    df = read_table(spark, data_dir, "file_changes").select(*cols)
    return df.dropDuplicates(["commit_hash", "file_path"])


def blobs(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Stored file contents, one row per blob id."""
    cols = columns or ["blob_id", "content"]
    return read_table(spark, data_dir, "blobs").select(*cols).dropDuplicates(["blob_id"])


def nvd_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed items as listed by their feed files; one row per (feed_file, item_pos)."""
    return read_table(spark, data_dir, "nvd_items").dropDuplicates(["feed_file", "item_pos"])


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_files").select("feed_file", "fetched_at", "body")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests, one row per request id (resent rows are copies)."""
    return read_table(spark, data_dir, "score_requests").select("request_id", "body").dropDuplicates(["request_id"])
