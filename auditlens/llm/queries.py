"""The corpus operators applied to the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm import chat_format as cf
from auditlens.llm import contamination as co
from auditlens.llm import fill_in_middle as fm
from auditlens.llm import licenses as li
from auditlens.llm import near_duplicates as nd
from auditlens.llm import packing as pk
from auditlens.llm import quality_rules as qr
from auditlens.llm import repeated_lines as rl
from auditlens.llm import repeated_passages as rp
from auditlens.llm import secrets as se
from auditlens.llm import token_counts as tc
from auditlens.llm import toxicity as tx
from auditlens.session import materialize
from auditlens.sources.tables import read_table


def _tokenizer_file(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, tokens and bytes of every document."""
    return tc.token_counts(read_table(spark, data_dir, "documents"), _tokenizer_file("byte_bpe_50k.tiktoken"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return nd.near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 20 words that appeared earlier."""
    return rp.repeated_passages(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    found = se.secret_spans(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        se.count_of(F.col("base"), "assign").alias("n_assign"),
        se.count_of(F.col("base"), "access").alias("n_access"),
        se.count_of(F.col("base"), "hex").alias("n_hex"),
        F.sha2(se.written(F.col("base")), 256).alias("base_sha256"),
        se.written(F.col("spans")).alias("spans"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return li.license_notices(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return qr.quality_verdicts(read_table(spark, data_dir, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Turns and loss text of every formatted conversation, read back from the output, as counts and digests."""
    chats = cf.format_chats(cf.message_events(conversations))
    turns = cf.read_turns(F.col("formatted"))
    told = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("parts", lambda p: p["loss"]), lambda p: cf.unescape(p["text"])), "")
    return chats.select(
        F.col("conv_id").cast("long"),
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return co.contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pk.pack_documents(read_table(spark, data_dir, "documents"), _tokenizer_file("byte_bpe_50k.json"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier one, and how many went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marks = materialize(rl.repeated_lines(docs), "line-marks")
    counts = marks.select("doc_id", "n_lines", "n_removed")
    return rl.without_lines(docs, marks).join(counts, "doc_id")


def middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and the text restored from that, as digests."""
    outputs = fm.restore_texts(fm.fill_in_middle(read_table(spark, data_dir, "documents")))
    return outputs.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("text", 256).alias("restored_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    lexicon = tx.learn_lexicon(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return tx.toxicity(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score", "predicted")
