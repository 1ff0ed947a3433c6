"""Tables kept current by batches and streams: small updates, restarts, late and resent rows."""

import gzip
import json
import random

import pytest
from pyspark.sql import functions as F

from auditlens.operators import cves as cv
from auditlens.schema import FEATURES
from auditlens.sources import feeds as fd
from auditlens.sources import sinks
from auditlens.sources import tables as tb
from auditlens.streaming.requests import run_validation_stream


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_a_small_batch_rewrites_one_part(spark, tmp_path):
    base = str(tmp_path / "t")
    old = spark.range(500).selectExpr("CAST(id AS string) AS id", "id AS n")
    replace = lambda existing, incoming: existing.join(incoming.select("id"), "id", "left_anti").unionByName(incoming)
    sinks.merge_into_parts(old, base, "id", old.schema, replace)
    new = spark.createDataFrame([("7", -7)], old.schema)
    sinks.merge_into_parts(new, base, "id", old.schema, replace)
    sinks.merge_into_parts(new.limit(0), base, "id", old.schema, replace)
    assert len(list(tmp_path.glob("t/v=000002/part=*"))) == 1 and sinks.list_versions(spark, base) == [1, 2]
    assert rows_of(sinks.read_parts(spark, base, old.schema, version=1)) == rows_of(old)
    assert rows_of(sinks.read_parts(spark, base, old.schema)) == rows_of(old.filter("id <> '7'").union(new))
    assert sinks.read_parts(spark, str(tmp_path / "none"), old.schema).collect() == []


def test_request_stream_survives_restarts(spark, tmp_path):
    body = json.dumps({f: 1 for f in FEATURES})
    batches = [[(1, body), (2, "{}"), (1, body)], [(2, "{}"), (3, body), (4, None)], [(1, body), (5, body)]]
    for batch in batches:
        spark.createDataFrame(batch, "request_id long, body string").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        found = run_validation_stream(spark, str(tmp_path / "in"), "*.parquet", str(tmp_path / "work"))
    got = sorted((r.request_id, r.is_valid, len(r.failed_fields)) for r in found.collect())
    assert got == [(1, True, 0), (2, False, len(FEATURES)), (3, True, 0), (4, False, 1), (5, True, 0)]
    assert list(tmp_path.glob("work/validated/is_valid=false/*.parquet"))


def test_landed_items_flatten_like_stored_ones(spark, data_root):
    stored = tb.nvd_items(spark, f"{data_root}/sf0.001")
    documents = {}
    for r in stored.orderBy("feed_file", "item_pos").select("feed_file", F.to_json(F.struct("cve", "configurations", "impact", "publishedDate", "lastModifiedDate")).alias("x")).collect():
        documents.setdefault(r.feed_file, []).append(json.loads(r.x))
    files = [(name, gzip.compress(json.dumps({"CVE_Items": items}).encode())) for name, items in documents.items()]
    files += [("broken", b"\x1f\x8bno"), ("empty", b""), ("other", b'{"a": 1}')]
    landed = fd.typed_items(fd.feed_items(spark.createDataFrame(files, "feed_file string, body binary")), stored.schema)
    assert rows_of(cv.cve_table(landed)) == rows_of(cv.cve_table(stored))
