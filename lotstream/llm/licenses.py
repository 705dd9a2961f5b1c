"""License notices in documents, found by voting on diagonals.

Every run of three consecutive words of every document is hashed and joined to the positions of
the same runs in known license texts. A hit at document word ``i`` and license word ``j`` votes for
the diagonal ``i - j``: the place where the license text would start. All votes of one diagonal
together verify an exact copy (its runs overlap, so every word is covered); an inserted or lost word moves the rest of the copy to a neighbouring
diagonal, so neighbours are merged before a notice is judged by the share of its runs found.

Only Spark expressions are used. Texts never leave the scan: what is shuffled are hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotstream.llm.tables import read_table

#: Words per hashed run.
GRAM = 3

#: Diagonals this many words apart or fewer belong to one edited copy of a notice.
DRIFT = 3

#: Share of a notice's runs that must be found.
LEAST_COVER = 0.8

#: Short phrases that name a license by themselves; every exact place counts.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening words of well-known license notices, at most 66 words each, found in edited copies too.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in "
    "compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without "
    "fee is hereby granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license version 3": "lgpl-3",
    "gnu affero general public license version 3": "agpl-3",
    "creative commons attribution 4 0 international license": "cc-by",
    "creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
}

#: Everything that separates words: ASCII other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_grams(spark: SparkSession) -> DataFrame:
    """One row per word run of each phrase and notice: its place, label and the text's run count."""
    rows = []
    for exact, texts in ((True, PHRASES), (False, NOTICES)):
        for text, label in texts.items():
            words = text.split(" ")
            runs = len(words) - GRAM + 1
            rows += [
                (text, label, exact, runs, at, words[at : at + GRAM])
                for at in range(runs)
            ]
    schema = "template string, label string, exact boolean, runs int, place int, run array<string>"
    run_hash = F.xxhash64(*(F.col("run")[i] for i in range(GRAM)))
    return spark.createDataFrame(rows, schema).withColumn("run_hash", run_hash).drop("run")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and notices of each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Letters are compared in lower
    case. One row per ``doc_id``: ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (how many
    phrases stand in the text and where the first and last start, counting words from 0; null when
    there are none); ``base_labels`` (phrases) and ``labels`` (phrases and notices), distinct,
    sorted and joined by commas; ``score`` (the best share found of any text, 0 without a label).

    A null or empty text has no words and no labels. Rows that repeat a ``doc_id`` with the same
    text count once; rows with a null ``doc_id`` are read as one document.
    """
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS)
    tokens = docs.select("doc_id", words.alias("words"))
    # Splitting leaves an empty first or last entry where the text starts or ends with separators.
    lead = (F.get("words", F.lit(0)) == "").cast("int")
    tail = (F.element_at("words", -1) == "").cast("int")
    runs = F.transform(
        "words",
        lambda word, i: F.xxhash64(word, *(F.get(F.col("words"), i + ahead) for ahead in range(1, GRAM))),
    )
    places = tokens.select(
        "doc_id",
        lead.alias("lead"),
        F.greatest(F.size("words") - lead - tail, F.lit(0)).cast("long").alias("n_words"),
        F.posexplode(runs).alias("at", "run_hash"),
    )
    grams = F.broadcast(license_grams(docs.sparkSession))  # a few hundred fixed rows
    votes = (
        places.join(grams, "run_hash", "left")
        .where(F.col("template").isNotNull() | (F.col("at") == 0))  # the first word stands for its document
        .groupBy(
            "doc_id",
            "template",
            "label",
            "exact",
            "runs",
            (F.col("at") - F.col("lead") - F.col("place")).alias("start"),
        )
        .agg(
            F.max("n_words").alias("n_words"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1L, place)"))).alias("found"),
        )
    )
    in_order = Window.partitionBy("doc_id", "template").orderBy("start")
    far = F.coalesce(F.col("start") - F.lag("start").over(in_order) > DRIFT, F.lit(True))
    copies = (
        votes.withColumn("copy", F.when(F.col("exact"), F.col("start")).otherwise(F.sum(far.cast("int")).over(in_order)))
        .groupBy("doc_id", "template", "label", "exact", "runs", "copy")
        .agg(
            F.max("n_words").alias("n_words"),
            F.min("start").alias("start"),
            F.least(F.sum("found") / F.col("runs"), F.lit(1.0)).alias("cover"),
        )
    )
    phrase = F.col("exact") & (F.col("cover") == 1)
    named = phrase | (~F.col("exact") & (F.col("cover") >= LEAST_COVER))
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return copies.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("start").cast("long"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start").cast("long"))).alias("last_word"),
        joined(phrase).alias("base_labels"),
        joined(named).alias("labels"),
        F.coalesce(F.max(F.when(named, F.col("cover"))), F.lit(0.0)).alias("score"),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document in ``documents``."""
    return scan_licenses(read_table(spark, folder, "documents"))
