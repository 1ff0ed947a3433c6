"""The CVE table: flattening, last-wins upsert, matching to repositories, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions import cve_fields as cf
from auditlens.schema import CVE_COLUMNS, LABEL_HORIZON_DAYS, SECONDS_PER_DAY

# Load order of a feed item: later files, then later positions, win.
ORDER_COLUMNS = ["feed_file", "item_pos"]


def cve_rows(items: DataFrame, compat: bool = False) -> DataFrame:
    """One flattened row per feed item with a non-empty id, keeping its load order."""
    return items.filter(cf.has_id()).select(
        "feed_file",
        "item_pos",
        cf.cve_id().alias("id"),
        cf.description().alias("description"),
        F.col("publishedDate").alias("published_date"),
        F.col("lastModifiedDate").alias("last_modified_date"),
        cf.cvss_v2_score().alias("cvss_v2_score"),
        cf.cvss_v2_severity().alias("cvss_v2_severity"),
        cf.cvss_v3_score().alias("cvss_v3_score"),
        cf.cvss_v3_severity(compat).alias("cvss_v3_severity"),
        cf.cwe_id().alias("cwe_id"),
        cf.affected_products(compat).alias("affected_products"),
        cf.parse_feed_time(F.col("publishedDate")).alias("published_at"),
    )


def latest_per_id(rows: DataFrame, keep_order: bool = False) -> DataFrame:
    """The row last in (feed_file, item_pos) order for every id.

    ``max_by`` is a partial aggregate, so repeated ids are reduced before the
    shuffle instead of being ranked by a window.
    """
    payload = [c for c in CVE_COLUMNS if c != "id"] + ORDER_COLUMNS
    best = rows.groupBy("id").agg(
        F.max_by(F.struct(*payload), F.struct(*ORDER_COLUMNS)).alias("r")
    )
    cols = ["id"] + [F.col("r." + c).alias(c) for c in payload if keep_order or c not in ORDER_COLUMNS]
    return best.select(*cols)


def cve_table(items: DataFrame, compat: bool = False) -> DataFrame:
    """The CVE table: one current row per id; the last item in load order wins whole."""
    return latest_per_id(cve_rows(items, compat))


def replace_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """``existing`` with whole rows replaced by the incoming ones of the same id."""
    kept = existing.select(*CVE_COLUMNS).join(incoming.select("id"), "id", "left_anti")
    return kept.unionByName(incoming.select(*CVE_COLUMNS))


def export_rows(cves: DataFrame) -> DataFrame:
    """The CVE table for interchange: the product list as JSON text, no parsed time."""
    cols = [c for c in CVE_COLUMNS if c not in ("affected_products", "published_at")]
    return cves.select(*cols, F.to_json(F.col("affected_products")).alias("products_json"))


def repo_aliases(repositories: DataFrame) -> DataFrame:
    """(repo_name, alias) with case-only repeats folded."""
    return (
        repositories.select("repo_name", F.explode("aliases").alias("alias"))
        .filter(F.col("alias").isNotNull())
        .dropDuplicates(["repo_name", "alias"])
    )


def project_cves(cves: DataFrame, repositories: DataFrame) -> DataFrame:
    """(repo_name, id, published_at): an alias equals a product, ignoring ASCII case.

    The alias table is a few rows per repository; AQE broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    aliases = repo_aliases(repositories).select("repo_name", cf.ascii_lower(F.col("alias")).alias("name")).distinct()
    products = cves.select("id", "published_at", F.explode("affected_products").alias("product")).select(
        "id", "published_at", cf.ascii_lower(F.col("product")).alias("name")
    )
    return products.join(aliases, "name").select("repo_name", "id", "published_at").dropDuplicates(["repo_name", "id"])


def _like_pattern(alias: F.Column) -> F.Column:
    """LIKE pattern for an alias quoted in compact JSON: '_' and '%' stay wildcards."""
    escaped = F.regexp_replace(alias, r"\\", r"\\\\")
    return F.concat(F.lit('%"'), escaped, F.lit('"%'))


def _anchored(aliases: DataFrame) -> DataFrame:
    """Each alias with its anchor: the longest part of the quoted alias that holds no '%', so that every match contains it.

    ``spans`` is a regular expression for all places in a text where an anchor of
    that length may stand, and ``mask`` tells where the anchor has a '_'.
    """
    parts = F.split(F.concat(F.lit('"'), F.col("alias"), F.lit('"')), "%")
    anchor = F.reduce(parts, F.lit(""), lambda best, part: F.when(F.length(part) > F.length(best), part).otherwise(best))
    opened = F.when(F.startswith("anchor", F.lit('"')), 1).otherwise(0)
    closed = F.when(F.endswith("anchor", F.lit('"')) & (F.length("anchor") > 1), 1).otherwise(0)
    inner = (F.length("anchor") - opened - closed).cast("string")
    spans = F.concat(F.lit("(?s)(?=("), F.repeat(F.lit('"'), opened), F.lit(".{"), inner, F.lit("}"), F.repeat(F.lit('"'), closed), F.lit("))"))
    return aliases.withColumn("anchor", anchor).withColumn("spans", spans).withColumn("mask", F.regexp_replace("anchor", "[^_]", "."))


def project_cves_compat(cves: DataFrame, repositories: DataFrame) -> DataFrame:
    """(repo_name, id, published_at) by the original text pattern on the JSON product list.

    The original tests ``products_json LIKE '%"alias"%'`` ignoring ASCII case,
    so '_' in an alias matches any one character and '%' any text.  Each text is
    cut only into pieces of the few lengths that aliases have, which then meet the
    aliases in an equi-join; those holding '%' are tested in full afterwards.
    """
    aliases = repo_aliases(repositories).select("repo_name", cf.ascii_lower(F.col("alias")).alias("alias")).distinct()
    anchored = _anchored(aliases)
    text = cves.select("id", "published_at", cf.ascii_lower(F.to_json("affected_products")).alias("products_text"))
    shapes = anchored.select(F.struct("spans", "mask").alias("shape")).agg(F.collect_set("shape").alias("shapes"))
    pieces = text.crossJoin(shapes).select("id", "products_text", F.explode("shapes").alias("shape"))  # one row
    pieces = pieces.select("id", "shape", F.explode(F.array_distinct(F.expr("regexp_extract_all(products_text, shape.spans, 1)"))).alias("piece"))
    masked = F.expr("if(contains(shape.mask, '_'), array_join(zip_with(split(piece, ''), split(shape.mask, ''), (c, m) -> if(m = '_', '_', c)), ''), piece)")
    pieces = pieces.select("id", F.col("shape.spans").alias("spans"), F.col("shape.mask").alias("mask"), masked.alias("anchor"))
    found = pieces.join(anchored, ["spans", "mask", "anchor"]).select("repo_name", "alias", "id").distinct()
    sure = found.filter(~F.col("alias").contains("%")).join(cves.select("id", "published_at"), "id")
    tested = found.filter(F.col("alias").contains("%")).withColumn("pattern", _like_pattern(F.col("alias"))).join(text, "id")
    tested = tested.filter(F.expr("products_text LIKE pattern"))
    both = sure.select("repo_name", "id", "published_at").unionByName(tested.select("repo_name", "id", "published_at"))
    return both.dropDuplicates(["repo_name", "id"])


def forward_label(
    snapshots: DataFrame,
    matches: DataFrame,
    horizon_days: int = LABEL_HORIZON_DAYS,
    minute_cut: bool = False,
) -> DataFrame:
    """(repo_name, commit_hash, label): a match published in [snapshot_at, snapshot_at + horizon).

    Matches are first reduced to one row per (repository, UTC day) with the
    day's earliest and latest publication and a count, so no snapshot is
    paired with individual CVEs.  Each snapshot then looks at the
    ``horizon_days + 1`` days its window touches: whole days inside it count
    when not empty, the first day when its latest publication is at or after
    the start, the last day when its earliest publication is before the end.
    ``minute_cut`` compares the bounds and publication times cut to the minute.
    """
    day_us = SECONDS_PER_DAY * 1_000_000
    horizon_us = horizon_days * day_us

    def instant(c: F.Column) -> F.Column:
        us = F.unix_micros(c)
        if minute_cut:
            us = F.floor(us / F.lit(60_000_000)) * F.lit(60_000_000)
        return us.cast("long")

    pub = matches.filter(F.col("published_at").isNotNull()).select("repo_name", instant(F.col("published_at")).alias("p"))
    days = pub.groupBy("repo_name", F.floor(F.col("p") / F.lit(day_us)).alias("day")).agg(
        F.min("p").alias("p_min"), F.max("p").alias("p_max")
    )
    snap = snapshots.select("repo_name", "commit_hash", instant(F.col("snapshot_at")).alias("t0"))
    if minute_cut:
        snap = snap.withColumn(
            "t1", (F.floor((F.col("t0") + F.lit(horizon_us)) / F.lit(60_000_000)) * F.lit(60_000_000)).cast("long")
        )
    else:
        snap = snap.withColumn("t1", F.col("t0") + F.lit(horizon_us))
    touched = snap.select(
        "repo_name",
        "commit_hash",
        "t0",
        "t1",
        F.explode(F.sequence(F.floor(F.col("t0") / F.lit(day_us)), F.floor((F.col("t1") - 1) / F.lit(day_us)))).alias("day"),
    )
    # On the first day the window runs from t0 to midnight, on the last day
    # from midnight to t1, and covers interior days whole, so a day holds a
    # publication inside the window exactly when its latest is at or after t0
    # and its earliest is before t1.
    hits = touched.join(days, ["repo_name", "day"]).filter((F.col("p_max") >= F.col("t0")) & (F.col("p_min") < F.col("t1")))
    positive = hits.select("repo_name", "commit_hash").distinct().withColumn("label", F.lit(1))
    return snapshots.select("repo_name", "commit_hash").join(positive, ["repo_name", "commit_hash"], "left").select(
        "repo_name", "commit_hash", F.coalesce(F.col("label"), F.lit(0)).cast("int").alias("label")
    )
