"""Names, orders and types shared by every stage."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven model features, in the fixed order the model and the scoring
# requests use.
FEATURES = [
    "nloc",
    "complexity",
    "token_count",
    "function_count",
    "average_complexity",
    "commit_count",
    "author_count",
    "lines_added",
    "lines_deleted",
    "days_since_first_commit",
    "days_since_last_commit",
]

STATIC_FEATURES = FEATURES[:5]
HISTORY_FEATURES = FEATURES[5:]

# Every feature is a 64-bit integer except the average.
FEATURE_TYPES = {name: (T.DoubleType() if name == "average_complexity" else T.LongType()) for name in FEATURES}

# Identity of one dataset row: a file at a snapshot commit of a repository.
KEY = ["repo_name", "commit_hash", "file_path"]

# Column layout of the history dataset.
HISTORY_DATASET_COLUMNS = HISTORY_FEATURES + ["file_path", "commit_hash", "snapshot_date", "repo_name", "label"]

# Column layout of the full training dataset.
TRAINING_DATASET_COLUMNS = FEATURES + ["file_path", "commit_hash", "snapshot_date", "repo_name", "label"]

# Column layout of the saved dataset that all model jobs read.
RELABELED_DATASET_COLUMNS = TRAINING_DATASET_COLUMNS + ["split", "label_source"]

CVE_COLUMNS = [
    "id",
    "description",
    "published_date",
    "last_modified_date",
    "cvss_v2_score",
    "cvss_v2_severity",
    "cvss_v3_score",
    "cvss_v3_severity",
    "cwe_id",
    "affected_products",
    "published_at",
]

# Branch names tried, in order, when picking a repository's main branch.
MAIN_BRANCH_PRIORITY = ["main", "master", "trunk", "development", "unstable"]

SNAPSHOT_INTERVAL_DAYS = 90
LABEL_HORIZON_DAYS = 365
SECONDS_PER_DAY = 86400
