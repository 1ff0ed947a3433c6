"""Landed vulnerability feed files: decoding, validation and item extraction.

A landed feed is one JSON document, usually gzip-compressed, holding a
``CVE_Items`` array.  Each file is decoded where it lies and its items leave
the task in batches as JSON text of their own, so a feed may be larger than
Spark's variant type allows for one value.  A bad file only marks its own row
invalid.
"""

from __future__ import annotations

import gzip
import json
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GZIP_MAGIC = b"\x1f\x8b"
ITEM_BATCH = 2000


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def load_feed(body: bytes | None) -> tuple[dict | None, str | None]:
    """(document, None) of a feed that is exactly one JSON object, or (None, error)."""
    if body is None:
        return None, "empty body"
    raw = bytes(body)
    try:
        if raw[:2] == GZIP_MAGIC:
            raw = gzip.decompress(raw)
        text = raw.decode("utf-8")
    except UnicodeDecodeError as e:
        return None, f"utf-8: {e}"
    except (OSError, EOFError, zlib.error) as e:
        return None, f"gzip: {e}"
    if not text.strip():
        return None, "empty document"
    try:
        doc = json.loads(text, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None, "not valid JSON"
    return (doc, None) if isinstance(doc, dict) else (None, "top-level value is not a JSON object")


def _listed(doc: dict) -> list:
    items = doc.get("CVE_Items")
    return items if isinstance(items, list) else []


def feed_check(feed_files: DataFrame) -> DataFrame:
    """(feed_file, is_valid, n_items, error) for every landed file."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, body in zip(batch["feed_file"], batch["body"]):
                doc, error = load_feed(body)
                n = pd.array([None if doc is None else len(_listed(doc))], dtype="Int64")
                yield pd.DataFrame({"feed_file": [name], "is_valid": [error is None], "n_items": n, "error": [error]})

    return feed_files.select("feed_file", "body").mapInPandas(check, "feed_file string, is_valid boolean, n_items long, error string")


def feed_items(feed_files: DataFrame) -> DataFrame:
    """(feed_file, item_pos, item) for every CVE_Items entry of every valid file; item is a variant."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, body in zip(batch["feed_file"], batch["body"]):
                items = _listed(load_feed(body)[0] or {})
                for begin in range(0, len(items), ITEM_BATCH):
                    part = [json.dumps(x) for x in items[begin : begin + ITEM_BATCH]]
                    yield pd.DataFrame({"feed_file": name, "item_pos": range(begin, begin + len(part)), "item": part})

    found = feed_files.select("feed_file", "body").mapInPandas(extract, "feed_file string, item_pos long, item string")
    return found.withColumn("item", F.try_parse_json("item"))


def item_summary(items: DataFrame) -> DataFrame:
    """(feed_file, item_pos, cve_id, published_date, last_modified_date) of extracted items."""
    item = F.col("item")
    return items.select(
        "feed_file",
        "item_pos",
        F.try_variant_get(item, "$.cve.CVE_data_meta.ID", "string").alias("cve_id"),
        F.try_variant_get(item, "$.publishedDate", "string").alias("published_date"),
        F.try_variant_get(item, "$.lastModifiedDate", "string").alias("last_modified_date"),
    )


def typed_items(items: DataFrame, schema: T.StructType) -> DataFrame:
    """Extracted items with the nested columns of ``schema``, the layout of stored feed items; absent fields are null."""
    fields = T.StructType([f for f in schema if f.name not in ("feed_file", "item_pos")])
    parsed = items.select("feed_file", "item_pos", F.from_json(F.to_json("item"), fields).alias("x"))
    return parsed.select("feed_file", "item_pos", "x.*")


def rejected(feed_files: DataFrame) -> DataFrame:
    """(feed_file, error) of every file that could not be loaded."""
    return feed_check(feed_files).filter(~F.col("is_valid")).select("feed_file", "error")
