"""Rankings, feed and request documents, reports and CSV exports on small made-up rows."""

import gzip
import json
import random
from auditlens.operators.model import classification_report
from auditlens.sources import feeds, sinks


def test_feeds_are_exactly_one_document(spark):
    item = {"cve": {"CVE_data_meta": {"ID": "CVE-2020-1"}}, "publishedDate": "é"}
    good = json.dumps({"CVE_Items": [item] * 5000}).encode()
    bodies = {"a": gzip.compress(good), "b": good + b" junk", "c": good + b"}", "d": b"[]", "e": None, "f": b"{} {}", "g": b" {} ", "h": b"\x1f\x8bx"}
    df = spark.createDataFrame([(k, v) for k, v in bodies.items()], "feed_file string, body binary")
    got = {r.feed_file: (r.is_valid, r.n_items) for r in feeds.feed_check(df).collect()}
    assert got == {k: {"a": (True, 5000), "g": (True, 0)}.get(k, (False, None)) for k in bodies}
    items = feeds.item_summary(feeds.feed_items(df)).collect()
    assert sorted(r.item_pos for r in items) == list(range(5000))
    assert {(r.feed_file, r.cve_id, r.published_date) for r in items} == {("a", "CVE-2020-1", "é")}


def test_report_has_both_classes(spark):
    rows = classification_report(spark.createDataFrame([(0, 0)] * 3, "label int, prediction int")).collect()
    assert {"0", "1"} <= {r["row"] for r in rows}


def test_csv_keeps_every_text(spark, tmp_path):
    texts = [" both ", 'a "quoted", text', "two\nlines", "back\\slash", '\\"', "tab\t"]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    back = sinks.read_csv_by_name(spark, sinks.export_csv(df, str(tmp_path / "csv")), df.schema)
    assert [r.t for r in back.orderBy("k").collect()] == texts
