"""Validate and score scoring requests continuously as they arrive.

Spark's keyed state remembers the ids already seen, so a resent request is
dropped without reading the output.  No watermark is set: a request that arrives
hours late is still processed once.  The file sink commits each micro-batch as a
whole, so a restart from the checkpoint neither loses nor repeats a request.
Ids stay in the state for good; it is kept on disk, not in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.operators import model as md
from auditlens.operators import requests as rq
from auditlens.schema import FEATURES
from auditlens.sources import sinks
from auditlens.streaming.source import stream_parquet

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _validated(spark: SparkSession, source_dir: str, file_glob: str, max_files_per_trigger: int | None) -> DataFrame:
    spark.conf.set(STATE_STORE, STATE_ON_DISK)
    arrived = stream_parquet(spark, source_dir, file_glob, max_files_per_trigger).select("request_id", "body")
    return rq.validate(arrived.dropDuplicates(["request_id"]))


def _run(rows: DataFrame, path: str, checkpoint: str, partition_by: list[str]) -> DataFrame:
    """Write all that is available now and return the whole output."""
    query = (
        rows.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sinks.read_parquet(rows.sparkSession, path, rows.schema)


def run_validation_stream(spark: SparkSession, source_dir: str, file_glob: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """(request_id, is_valid, failed_fields) of every request; invalid ones are kept apart, in the folder is_valid=false."""
    rows = _validated(spark, source_dir, file_glob, max_files_per_trigger)
    return _run(rows, f"{work}/validated", f"{work}/checkpoint", ["is_valid"]).select("request_id", "is_valid", "failed_fields")


def run_scoring_stream(
    spark: SparkSession, source_dir: str, file_glob: str, model_path: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The score of every valid request, with the features it was given for."""
    valid = rq.valid_requests(_validated(spark, source_dir, file_glob, max_files_per_trigger))
    scored = md.score(md.load(model_path), valid).select(
        "request_id",
        F.to_json(F.struct(*FEATURES)).alias("filename_metrics"),
        F.col("risk_score").alias("vulnerability_risk_score"),
    )
    return _run(scored, f"{work}/scores", f"{work}/checkpoint", [])
