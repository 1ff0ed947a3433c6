"""Transcripts are read back exactly; all chat turns here are made up for the test."""

from pyspark.sql import functions as F

from auditlens.llm.chat_format import format_chats, message_events, read_turns
from auditlens.llm.queries import chat_digests


def test_round_trip_of_control_strings(spark):
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|x|>", "$1 \\", "", None, "é\n\n", "<|", "<"]
    rows = [(1, k, "assistant" if k % 2 else "user", t, "x") for k, t in enumerate(texts)] + [(2, 0, None, None, "x"), (2, 0, None, None, "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in format_chats(message_events(df)).withColumn("turns", read_turns(F.col("formatted"))).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r[2], r[3] or "") for r in rows[: len(texts)]]
    assert "".join(p.text for p in got[1].parts) == got[1].formatted
    assert got[1].formatted.count("<|im_start|>") == len(texts)
    assert len(got[2].turns) == 2
    digest = {r.conv_id: r for r in chat_digests(df).collect()}
    assert digest[1].loss_chars == sum(len(t or "") for t in texts[1::2])


def test_events_fold_into_final_messages(spark):
    rows = [
        (1, 1, 0, "delta", "user", "Hi"), (1, 2, 1, "delta", "assistant", "Wr"), (1, 2, 2, "delta", "assistant", "ong"),
        (1, 2, 3, "regenerate", "assistant", ""), (1, 2, 5, "delta", "assistant", "lo"), (1, 2, 4, "delta", "assistant", "Hel"),
        (1, 1, 9, "edit", "user", "Hello?"),
    ]
    log = spark.createDataFrame(rows, "conv_id long, message long, seq long, kind string, role string, text string")
    turns = format_chats(log).select(read_turns(F.col("formatted")).alias("t")).first().t
    assert [tuple(t) for t in turns] == [("user", "Hello?"), ("assistant", "Hello")]
    assert format_chats(log.limit(0)).collect() == []
