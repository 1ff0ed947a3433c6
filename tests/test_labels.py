"""Forward labels worked out by hand, and their evidence, refresh and use over time."""

from datetime import datetime, timedelta, timezone

import pytest
from auditlens.operators.cves import forward_label

T0 = datetime(2018, 5, 1, 10, 30, tzinfo=timezone.utc)
DAY, SECOND = timedelta(days=1), timedelta(seconds=1)
SNAPSHOTS = "repo_name string, commit_hash string, snapshot_at timestamp, snapshot_date date"


@pytest.fixture(scope="module")
def snapshots(spark):
    return spark.createDataFrame([(r, f"{r}-{k}", T0 + 90 * k * DAY, (T0 + 90 * k * DAY).date()) for r in ("a", "b", "c") for k in range(5)], SNAPSHOTS)


# Each repository's CVEs and the snapshots (one every 90 days) that have one within 365 days.
CASES = {
    "at the snapshot itself": (T0, [0]),
    "just before it": (T0 - SECOND, []),
    "last second of the horizon": (T0 + 365 * DAY - SECOND, [0, 1, 2, 3, 4]),
    "end of the horizon": (T0 + 365 * DAY, [1, 2, 3, 4]),
}


@pytest.mark.parametrize("case", CASES)
def test_forward_label_bounds(spark, snapshots, case):
    published, positive = CASES[case]
    matches = spark.createDataFrame([("a", "CVE-1", published), ("b", "CVE-2", None)], "repo_name string, id string, published_at timestamp")
    got = {r.commit_hash for r in forward_label(snapshots, matches).collect() if r.label == 1}
    assert got == {f"a-{k}" for k in positive}
