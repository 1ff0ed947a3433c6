"""Column expressions that flatten one vulnerability feed item.

All of them read the nested ``cve``, ``impact`` and ``configurations`` structs
of a feed item and are evaluated row by row inside whole-stage code; none
needs Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII letters only: case folding of names must leave other characters alone.
UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: Column) -> Column:
    return F.translate(c, UPPER_ASCII, LOWER_ASCII)


def cve_id() -> Column:
    return F.col("cve.CVE_data_meta.ID")


def has_id() -> Column:
    return cve_id().isNotNull() & (cve_id() != "")


def description() -> Column:
    """Value of the first description entry in any language, else ''."""
    return F.coalesce(F.get(F.col("cve.description.description_data"), 0).getField("value"), F.lit(""))


def cwe_id() -> Column:
    """First description value of the first problem type, else 'N/A'."""
    first_type = F.get(F.col("cve.problemtype.problemtype_data"), 0)
    return F.coalesce(F.get(first_type.getField("description"), 0).getField("value"), F.lit("N/A"))


def cvss_v2_score() -> Column:
    return F.col("impact.baseMetricV2.cvssV2.baseScore").cast("double")


def cvss_v2_severity() -> Column:
    return F.col("impact.baseMetricV2.severity")


def cvss_v3_score() -> Column:
    return F.col("impact.baseMetricV3.cvssV3.baseScore").cast("double")


def cvss_v3_severity(compat: bool = False) -> Column:
    """The feed keeps v3 severity in baseSeverity; ``compat`` reads only severity."""
    v3 = F.col("impact.baseMetricV3.cvssV3")
    if compat:
        return v3.getField("severity")
    return F.coalesce(v3.getField("baseSeverity"), v3.getField("severity"))


def vendor_products() -> Column:
    """Product names listed under cve.affects, in order, a missing name as 'N/A'."""
    vendors = F.coalesce(F.col("cve.affects.vendor.vendor_data"), F.array())
    per_vendor = F.transform(
        vendors,
        lambda v: F.transform(
            F.coalesce(v.getField("product").getField("product_data"), F.array()),
            lambda p: F.coalesce(p.getField("product_name"), F.lit("N/A")),
        ),
    )
    return F.flatten(per_vendor)


def cpe_products() -> Column:
    """Fifth field of each vulnerable CPE string: a node's own matches, then its children's."""
    nodes = F.coalesce(F.col("configurations.nodes"), F.array())

    def node_matches(n: Column) -> Column:
        own = F.coalesce(n.getField("cpe_match"), F.array())
        kids = F.flatten(
            F.transform(F.coalesce(n.getField("children"), F.array()), lambda ch: F.coalesce(ch.getField("cpe_match"), F.array()))
        )
        return F.concat(own, kids)

    matches = F.flatten(F.transform(nodes, node_matches))
    vulnerable = F.filter(matches, lambda m: F.coalesce(m.getField("vulnerable"), F.lit(False)))
    names = F.transform(vulnerable, lambda m: F.get(F.split(m.getField("cpe23Uri"), ":"), 4))
    return F.filter(names, lambda x: x.isNotNull())


def affected_products(compat: bool = False) -> Column:
    """Vendor-listed products, else (unless ``compat``) the vulnerable CPE products."""
    listed = vendor_products()
    if compat:
        return listed
    return F.when(F.size(listed) > 0, listed).otherwise(cpe_products())


def parse_feed_time(c: Column) -> Column:
    """Feed times such as 2019-03-04T17:29Z as UTC instants; null when absent."""
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mmX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
    )
