"""Function metrics of stored source files and the five static file features.

Each distinct (blob, language) is analysed once, in an Arrow-batched pandas
UDF that calls the small per-file scanner in ``functions.source_scan``; the
per-file totals are folded from the returned function array with built-in
array aggregates, and joined back to every tree file that holds the blob.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens.functions import source_scan
from auditlens.functions import text as tx
from auditlens.functions.cve_fields import ascii_lower

FUNCTION_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("start_line", T.LongType()),
            T.StructField("end_line", T.LongType()),
            T.StructField("nloc", T.LongType()),
            T.StructField("complexity", T.LongType()),
            T.StructField("token_count", T.LongType()),
        ]
    )
)


@F.pandas_udf(FUNCTION_TYPE)
def scan_functions(content: pd.Series, language: pd.Series) -> pd.Series:
    return pd.Series(
        [
            [
                {"name": f[0], "start_line": f[1], "end_line": f[2], "nloc": f[3], "complexity": f[4], "token_count": f[5]}
                for f in source_scan.scan(c, lang)
            ]
            for c, lang in zip(content, language)
        ]
    )


@F.pandas_udf(T.StringType())
def sniff_language(content: pd.Series) -> pd.Series:
    return pd.Series([source_scan.sniff_language(c) for c in content])


# Spark copies deterministic functions into the filters it derives, which would scan each file twice.
scan_functions = scan_functions.asNondeterministic()
sniff_language = sniff_language.asNondeterministic()


def language_of(path: Column) -> Column:
    """'c', 'cpp' or 'python' from a path's extension (any case); 'other' otherwise."""
    low = ascii_lower(path)
    return (
        F.when(low.endswith(".c") | low.endswith(".h"), F.lit("c"))
        .when(low.endswith(".cpp") | low.endswith(".hpp") | low.endswith(".cc") | low.endswith(".cxx"), F.lit("cpp"))
        .when(low.endswith(".py"), F.lit("python"))
        .otherwise(F.lit("other"))
    )


def function_metrics(sources: DataFrame) -> DataFrame:
    """One row per function of each (blob_id, language, content) row.

    Columns: blob_id, language, function_idx, function_name, start_line,
    end_line, nloc, complexity, token_count.
    """
    scanned = sources.select("blob_id", "language", scan_functions(F.col("content"), F.col("language")).alias("fs"))
    return scanned.select("blob_id", "language", F.posexplode("fs").alias("function_idx", "f")).select(
        "blob_id",
        "language",
        F.col("function_idx").cast("int").alias("function_idx"),
        F.col("f.name").alias("function_name"),
        F.col("f.start_line").alias("start_line"),
        F.col("f.end_line").alias("end_line"),
        F.col("f.nloc").alias("nloc"),
        F.col("f.complexity").alias("complexity"),
        F.col("f.token_count").alias("token_count"),
    )


def blob_totals(sources: DataFrame) -> DataFrame:
    """(blob_id, language, nloc, complexity, token_count, function_count, average_complexity)."""
    scanned = sources.select("blob_id", "language", scan_functions(F.col("content"), F.col("language")).alias("fs"))

    def total(field: str) -> Column:
        return F.aggregate("fs", F.lit(0).cast("long"), lambda acc, f: acc + f.getField(field))

    out = scanned.select(
        "blob_id",
        "language",
        total("nloc").alias("nloc"),
        total("complexity").alias("complexity"),
        total("token_count").alias("token_count"),
        F.size("fs").cast("long").alias("function_count"),
    )
    return out.withColumn("average_complexity", tx.safe_average(F.col("complexity"), F.col("function_count")))


def static_metrics(files: DataFrame, blobs: DataFrame) -> DataFrame:
    """The five static features of every (repo_name, commit_hash, file_path, blob_id) file.

    A file whose blob is not stored cannot be analysed and is left out; a
    file without functions keeps zeros.
    """
    typed = files.select("repo_name", "commit_hash", "file_path", "blob_id", language_of(F.col("file_path")).alias("language"))
    distinct = typed.select("blob_id", "language").distinct().join(blobs.select("blob_id", "content"), "blob_id")
    totals = blob_totals(distinct)
    return typed.join(totals, ["blob_id", "language"]).select(
        "repo_name",
        "commit_hash",
        "file_path",
        "nloc",
        "complexity",
        "token_count",
        "function_count",
        "average_complexity",
    )
