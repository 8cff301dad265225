"""License notices in documents, found by diagonal voting.

Notices are stored as words. Every run of three words of a document is joined to
the places where it stands in a notice. A hit votes for its diagonal: its place
in the document less its place in the notice. A notice that stands word for word
in a text gives all its votes to one diagonal; words put in or left out move the
rest to a neighbouring one. So each diagonal is merged with its neighbours, and
what they cover of the notice decides.

Everything is a Spark expression. The notices are broadcast (some hundred rows);
of the documents, only hits and one row a document are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 3
#: How many words may be put in or left out between two parts of a notice.
DRIFT = 4
#: The share of a notice's words that must be found.
COVERED = 0.8

#: Phrases that name a license by themselves: (label, phrase). They count only word for word.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Usual wordings of license notices: (label, text).
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
]


def words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    # The Kelvin sign and the dotted capital I are the only other characters whose lower case holds an ASCII letter.
    small = F.when(
        text.rlike("[Kİ]"), F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    ).otherwise(F.lower(text))
    return F.array_remove(F.split(small, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


#: The columns that hold a run's words.
RUN = [f"w{k}" for k in range(GRAM)]


def grams(w: Column) -> Column:
    """The run of GRAM words that starts at each word, as RUN; words beyond the end are null and match nothing.

    Zipped slices share the words and run as compiled code; joining them to one string in a lambda function takes twice as long.
    """
    return F.arrays_zip(*[F.slice(w, k + 1, F.size(w)).alias(c) for k, c in enumerate(RUN)])


def notice_grams(spark: SparkSession, phrases: list[tuple], notices: list[tuple]) -> DataFrame:
    """(notice, label, exact, length, place, *RUN) for every full run of words in the phrases and notices."""
    known = [(label, True, text) for label, text in phrases] + [(label, False, text) for label, text in notices]
    rows = F.array(*[
        F.struct(F.lit(i).alias("notice"), F.lit(label).alias("label"), F.lit(exact).alias("exact"), F.lit(text).alias("text"))
        for i, (label, exact, text) in enumerate(known)
    ])
    split = spark.range(1).select(F.inline(rows)).withColumn("w", words(F.col("text")))
    return (
        split.select("notice", "label", "exact", F.size("w").alias("length"), F.posexplode(grams(F.col("w"))).alias("place", "gram"))
        .where(F.col("place") <= F.col("length") - GRAM)
        .select("notice", "label", "exact", "length", "place", "gram.*")
    )


def scan_licenses(docs: DataFrame, phrases: list[tuple] = PHRASES, notices: list[tuple] = NOTICES) -> DataFrame:
    """What licenses every row of `docs` (doc_id, text) names, one row each.

    n_words; n_base, first_word and last_word: how often a phrase occurs, and the
    first and last word at which one starts; base_labels: labels of those
    phrases; labels: those and the notices covered to COVERED or more; score: the
    largest share of any phrase or notice that was found.

    Null and empty texts have no words, labels or score. Repeated rows and ids
    are judged one by one. Texts of any length are read whole. An empty table
    gives an empty result. Other columns of `docs` are not read. Phrases and
    notices have GRAM words or more.
    """
    known = F.broadcast(notice_grams(docs.sparkSession, phrases, notices))
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
        words(F.coalesce("text", F.lit(""))).alias("w"),
    )
    runs = texts.select("row", "doc_id", F.size("w").cast("long").alias("n_words"), F.posexplode_outer(grams(F.col("w"))).alias("at", "gram"))
    hits = (
        runs.select("row", "doc_id", "n_words", "at", "gram.*").join(known, RUN, "left")
        .where(F.col("notice").isNotNull() | (F.coalesce("at", F.lit(0)) == 0))  # a document's first word stays, hit or not
        .select("row", "doc_id", "n_words", "notice", "label", "exact", "length", "place", (F.col("at") - F.col("place")).alias("diagonal"))
    )
    votes = (
        hits.repartition("row").groupBy("row", "notice", "diagonal")
        .agg(
            F.collect_list("place").alias("places"),
            *[F.first(c).alias(c) for c in ("doc_id", "n_words", "label", "exact", "length")],
        )
    )
    near = Window.partitionBy("row", "notice").orderBy("diagonal").rangeBetween(-DRIFT, DRIFT)
    around = F.when(~F.col("exact"), F.flatten(F.collect_list("places").over(near))).otherwise(F.col("places"))
    found = F.size(F.array_distinct(F.flatten(F.transform("around", lambda p: F.sequence(p, p + GRAM - 1)))))
    spans = votes.withColumn("around", around).withColumn("covered", found / F.col("length"))
    whole = F.col("exact") & (F.col("covered") == 1)
    taken = whole | (~F.col("exact") & (F.col("covered") >= COVERED))
    names = lambda which: F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")
    return (
        spans.groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.count_if(whole).alias("n_base"),
            F.min(F.when(whole, F.col("diagonal"))).cast("long").alias("first_word"),
            F.max(F.when(whole, F.col("diagonal"))).cast("long").alias("last_word"),
            names(whole).alias("base_labels"), names(taken).alias("labels"),
            F.coalesce(F.max("covered"), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
