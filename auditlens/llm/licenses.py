"""License notices: fixed phrases, and text blocks that contain most of a notice template.

A block is a line and the words that follow it, as many as a notice can be
wrapped over; longer lines are cut into overlapping blocks.  It matches a template when it holds at least a given share of the
template's distinct words.  The search is an exact set join.  All words are put
in one order, rarest in the corpus first; a matching block must then hold one of
the first few words of the template, which rules out nearly all blocks.  Length
and position limits drop more, and what is left is compared in full.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.llm.columns import let, lower_ascii, whole
from auditlens.session import materialize

NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Label and wording of common notices; the wordings are those the licenses themselves recommend.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def license_words(text: Column) -> Column:
    """Runs of a-z, digits and non-ASCII characters, with A-Z lower-cased."""
    return F.array_remove(F.split(lower_ascii(text), NOT_WORDS), "")


def _phrases(found: Column) -> Column:
    """Places of the fixed phrases: (first word, label)."""
    place = lambda at, label: F.struct(at.alias("at"), F.lit(label).alias("label"))
    ends = F.filter(F.transform(found, lambda w, i: F.when(w == "license", i)), lambda i: i.isNotNull())
    before = lambda i, k: F.get(found, i - k)
    return F.filter(
        F.transform(
            ends,
            lambda i: F.when(before(i, 1) == "mit", place(i - 1, "mit"))
            .when(before(i, 1) == "apache", place(i - 1, "apache"))
            .when((before(i, 1) == "public") & (before(i, 2) == "general"), place(i - 2, "gpl")),
        ),
        lambda p: p.isNotNull(),
    )


def _blocks(text: Column, reach: int) -> Column:
    """Runs of up to twice ``reach`` words, one every ``reach`` words of each line that has any, however many lines they take.

    So ``reach`` words in a row always lie in one block, and words further apart than a block never do.
    """
    lines = F.filter(F.transform(F.split(text, "\n"), license_words), lambda line: F.size(line) > 0)
    # Of a later line no more than its first words can be within reach.
    parts = let(lines, lambda x: F.struct(x.alias("lines"), F.transform(x, lambda line: F.slice(line, 1, reach)).alias("heads")))
    after = lambda heads, i: F.slice(F.flatten(F.slice(heads, i + 2, reach)), 1, reach)
    starts = lambda line: F.sequence(F.lit(0), F.floor((F.size(line) - 1) / reach).cast("int"))
    cut = lambda line, run: F.transform(starts(line), lambda k: F.slice(run, k * reach + 1, 2 * reach))
    return let(parts, lambda p: F.flatten(F.transform(p["lines"], lambda line, i: let(F.concat(line, after(p["heads"], i)), lambda run: cut(line, run)))))


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, share: float = 0.9) -> DataFrame:
    """License phrases and notices of every document.

    ``docs`` has a unique doc_id and text; other columns are ignored.  Returns
    doc_id, n_words, n_base (places of fixed phrases), first_word and last_word
    (their smallest and largest first word, null without any), base_labels and
    labels (distinct, sorted, comma-joined; the second with template matches)
    and score: 1 for a phrase, else the largest share of a template in one block.
    Null and empty texts give 0, null and empty strings.
    """
    wordings, telling, reach = [], set(), 0
    for number, (label, wording) in enumerate(templates):
        found = [w for w in re.split(NOT_WORDS, wording.lower()) if w]
        own = sorted(set(found))
        need = math.ceil(share * len(own) - 1e-9)
        wordings.append((number, label, own, need))
        # A match lacks too few words to lack all of these; long words are rare in most texts.
        telling |= set(sorted(own, key=len, reverse=True)[: len(own) - need + 1])
        reach = max(reach, 2 * len(found))  # leaves room for words put in and for comment marks
    vocabulary = F.array(*(F.lit(w) for w in sorted({w for x in wordings for w in x[2]})))
    fewest = min(x[3] for x in wordings)
    none = F.array().cast("array<struct<at:int,label:string>>")
    text = whole()
    signs = F.array(*(F.lit(w) for w in sorted(telling)))
    held = F.transform(F.filter(_blocks(text, reach), lambda b: F.arrays_overlap(b, signs)), lambda b: F.array_intersect(b, vocabulary))
    blocks = F.filter(held, lambda b: F.size(b) >= fewest)
    scanned = materialize(
        docs.select(
            F.col("doc_id").cast("long"),
            let(
                license_words(text),
                lambda w: F.struct(
                    F.size(w).cast("long").alias("n_words"),
                    F.when(F.array_contains(w, "license"), _phrases(w)).otherwise(none).alias("places"),
                    F.array_intersect(w, vocabulary).alias("known"),
                    F.when(F.arrays_overlap(w, signs), blocks).otherwise(F.array().cast("array<array<string>>")).alias("blocks"),
                ),
            ).alias("w"),
        ).select("doc_id", "w.*"),
        "license-words",
    )
    spark = docs.sparkSession
    # The templates are a parameter, so these three tables are small whatever the corpus holds.
    table = spark.createDataFrame(wordings, "template int, label string, own array<string>, need int")
    counts = scanned.select(F.explode("known").alias("word")).groupBy("word").agg(F.count("*").alias("docs"))
    listed = table.select("template", F.explode("own").alias("word")).join(counts, "word", "left").fillna(0, ["docs"])
    ranks = listed.select("word", "docs").distinct().withColumn("rank", F.row_number().over(Window.orderBy("docs", "word")))
    own = table.join(
        listed.join(ranks.drop("docs"), "word").groupBy("template").agg(F.sort_array(F.collect_list("rank")).alias("ranks")), "template"
    )
    prefixes = own.select("template", "label", "need", "ranks", F.posexplode("ranks").alias("at", "rank")).filter(
        F.col("at") <= F.size("ranks") - F.col("need")
    )
    ranked = (
        scanned.select("doc_id", F.posexplode("blocks").alias("block", "held"))
        .select("doc_id", "block", F.explode("held").alias("word"))
        .join(F.broadcast(ranks.drop("docs")), "word")
        .groupBy("doc_id", "block")
        .agg(F.sort_array(F.collect_list("rank")).alias("held"))
    )
    common = F.size(F.array_intersect("held", "ranks"))
    matches = (
        ranked.select("doc_id", "block", "held", F.posexplode("held").alias("place", "rank"))
        .join(F.broadcast(prefixes), "rank")
        .filter(F.least(F.size("held") - F.col("place"), F.size("ranks") - F.col("at")) >= F.col("need"))
        .filter(common >= F.col("need"))
        .groupBy("doc_id")
        .agg(F.collect_set("label").alias("matched"), F.max(common / F.size("ranks")).alias("share"))
    )
    base = F.array_distinct(F.transform("places", lambda p: p["label"]))
    joined = lambda labels: F.array_join(F.sort_array(labels), ",")
    starts = F.transform("places", lambda p: p["at"].cast("long"))
    return scanned.join(matches, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.array_union(base, F.coalesce("matched", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
