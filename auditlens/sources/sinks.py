"""Writers: versioned tables, keyed tables that take small updates, and CSV interchange.

A table is a folder of versions, ``<base>/v=<n>``.  Each write makes a new
folder, which becomes the current version once Spark has marked it complete.
So readers of earlier versions are never disturbed, nothing written before is
changed or removed, and a failed write leaves no partial current table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stored_files(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """(path, bytes, modification time) of the files and folders that match a pattern, in any store Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted((str(f.getPath()), f.getLen(), f.getModificationTime()) for f in found or [])


def _numbers(paths: list[tuple[str, int, int]]) -> list[int]:
    return sorted(int(path.split("/v=")[-1].split("/")[0]) for path, _, _ in paths)


def list_versions(spark: SparkSession, base: str) -> list[int]:
    """Complete versions of a table, oldest first; empty ones count."""
    return _numbers(stored_files(spark, f"{base.rstrip('/')}/v=*/_SUCCESS"))


def version_path(base: str, version: int) -> str:
    return f"{base.rstrip('/')}/v={version:06d}"


def new_version_path(spark: SparkSession, base: str) -> str:
    """The folder of the next version; one that a stopped write has left behind is passed over."""
    taken = _numbers(stored_files(spark, f"{base.rstrip('/')}/v=*"))
    return version_path(base, taken[-1] + 1 if taken else 1)


def publish(df: DataFrame, base: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the next version of the table at ``base`` and read it back with the same columns and types."""
    path = new_version_path(df.sparkSession, base)
    df.write.partitionBy(*(partition_by or [])).parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def read_version(spark: SparkSession, base: str, version: int | None = None, schema: T.StructType | None = None) -> DataFrame:
    """The given or latest complete version of a table."""
    versions = list_versions(spark, base)
    if not versions:
        raise FileNotFoundError(f"no complete version of the table at {base}")
    path = version_path(base, versions[-1] if version is None else version)
    return read_parquet(spark, path, schema) if schema else spark.read.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table with given types, so that folder names such as ``repo_name=007`` stay text."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def export_csv(df: DataFrame, path: str) -> str:
    """Write one CSV file set with a header to a new folder."""
    df.write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, escape='"').csv(path)
    return path


def read_csv_by_name(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export by its header names (any column order) and cast to ``schema``."""
    raw = spark.read.options(header=True, inferSchema=False, multiLine=True, escape='"').csv(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there."""
    try:
        return read_parquet(spark, path, schema) if schema else spark.read.parquet(path)
    except AnalysisException:
        return None


# Parts of a keyed table.
PARTS = 64


def part_of(key: str) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")


def read_parts(spark: SparkSession, base: str, schema: T.StructType, version: int | None = None, parts: set[int] | None = None) -> DataFrame:
    """A keyed table at the given or latest version: of every part (or of some ``parts``) the newest state up to then."""
    complete = {v for v in list_versions(spark, base) if version is None or v <= version}
    newest: dict[int, tuple[int, str]] = {}
    for path, _, _ in stored_files(spark, f"{base.rstrip('/')}/v=*/part=*"):
        v, part = (int(x) for x in path.split("/v=")[-1].split("/part="))
        if v in complete and (parts is None or part in parts):
            newest[part] = max(newest.get(part, (0, "")), (v, path))
    if not newest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[path for _, path in newest.values()])


def merge_into_parts(incoming: DataFrame, base: str, key: str, schema: T.StructType, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Write ``merge(existing, incoming)`` as a new version of a keyed table that holds only the parts ``incoming`` touches.

    Rows are dealt into parts by a hash of ``key``.  The other parts stay where
    they are, so a small batch costs the parts of its keys, not the table, and
    every earlier version can still be read.
    """
    spark = incoming.sparkSession
    touched = {r[0] for r in incoming.select(part_of(key)).distinct().collect()}  # at most PARTS rows
    if touched:
        merged = merge(read_parts(spark, base, schema, parts=touched), incoming).select(*schema.names, part_of(key).alias("part"))
        merged.repartition("part").write.partitionBy("part").parquet(new_version_path(spark, base))
