"""License notices in documents, found by voting on diagonals.

Every run of three words of a text is joined to the runs of the known
notices. A hit at text word p and notice word q votes for the diagonal p - q:
the place where the notice would begin. Words inserted or left out shift a
copy to a neighbouring diagonal, so neighbours are merged before their votes
are weighed. The join compares the words themselves, so every vote is real.

A notice of a few words (a phrase) counts only where its words stand exactly.
Licenses of like wording are told apart by the few runs in which they differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.llm.common import documents

# Everything between words, once A-Z are lower-cased: all ASCII but digits and a-z.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words in a run. A phrase must have at least as many.
RUN = 3

# Short phrases that name a license, with its label.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# Opening sentences of license texts and file headers, and statements that name a license, with their label.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                 "compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("gpl", "is licensed under the GNU General Public License"),
    ("gpl", "under the terms of the GNU General Public License"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    ("lgpl", "is licensed under the GNU Lesser General Public License"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Affero General Public License as published by the Free Software Foundation"),
    ("agpl", "is licensed under the GNU Affero General Public License"),
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ncsa", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files, to deal with the Software without restriction"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives"),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nc-sa", "CC BY-NC-SA"),
    ("cc-by-nc-nd", "CC BY-NC-ND"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
            "to this work"),
    ("cc0", "to the public domain under CC0"),
    ("cc0", "under the Creative Commons CC0"),
    ("cc0", "under the CC0 1.0"),
]
# Runs that tell a license from others of like wording. A notice with such a label needs one marked True and has none
# marked False. Each stands where the notice has its first two words, which may be the notice's last.
MARKS = [
    ("apache-2", "the apache license", True),
    ("apache-2", "the apache software", True),
    ("gpl", "gnu general public", True),
    ("gpl", "the gnu gpl", True),
    ("lgpl", "gnu lesser general", True),
    ("lgpl", "the gnu lgpl", True),
    ("agpl", "gnu affero general", True),
    ("agpl", "the gnu agpl", True),
    ("mit", "to deal with", False),
    ("ncsa", "to deal with", True),
    ("cc-by-nc", "commons attribution noncommercial", True),
    ("cc-by-nc", "commons attribution non", True),
    ("cc-by-sa", "commons attribution sharealike", True),
    ("cc-by-sa", "commons attribution share", True),
    ("cc-by-nd", "commons attribution noderivatives", True),
    ("cc-by-nd", "commons attribution noderivs", True),
    ("cc-by-nd", "commons attribution no", True),
    ("cc-by-sa", "cc by sa", True),
    ("cc-by-nd", "cc by nd", True),
    ("cc-by-nc", "attribution noncommercial sharealike", False),
    ("cc-by-nc", "attribution noncommercial noderivatives", False),
    ("cc-by-nc-sa", "attribution noncommercial sharealike", True),
    ("cc-by-nc-sa", "by nc sa", True),
    ("cc-by-nc-nd", "attribution noncommercial noderivatives", True),
    ("cc-by-nc-nd", "by nc nd", True),
    ("cc0", "domain under cc0", True),
    ("cc0", "creative commons cc0", True),
    ("cc0", "under the cc0", True),
    ("cc0", "waived all copyright", True),
    *[("cc-by", f"commons attribution {other}", False)
      for other in ("noncommercial", "non", "sharealike", "share", "noderivatives", "noderivs", "no")],
]


def words(text: Column) -> Column:
    """The words of ``text`` in order, A-Z lower-cased; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def runs(word: Column) -> Column:
    """Every run of RUN words, by its first word; the last ones are shorter."""
    return F.transform(word, lambda w, i: F.concat_ws(" ", w, *[F.get(word, i + k) for k in range(1, RUN)]))


def template_runs(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]],
                  marks: list[tuple[str, str, bool]]) -> DataFrame:
    """One row per run of each phrase and notice: ``template, label, phrase, total, at, run_text, mark``.

    ``mark`` is true for runs of which a copy needs one, false for those it must not have, else null.
    """
    rows = [(i, label, i < len(phrases), text) for i, (label, text) in enumerate([*phrases, *notices])]
    table = (spark.createDataFrame(rows, "template int, label string, phrase boolean, text string")
             .withColumn("w", words(F.col("text"))).where(F.size("w") >= RUN))
    plain = (table.withColumn("total", F.size("w") - (RUN - 1))
             .select("template", "label", "phrase", "total",
                     F.posexplode(F.slice(runs(F.col("w")), 1, F.col("total") + 1)).alias("at", "run_text")))
    needy = [label for label, _, needed in marks if needed]
    marked = spark.createDataFrame(marks, "of string, mark_text string, mark boolean")
    same_place = F.substring_index("run_text", " ", 2) == F.substring_index("mark_text", " ", 2)
    return (plain.where("at < total").withColumn("mark", F.when(F.col("phrase") | ~F.col("label").isin(needy), True))
            .unionByName(plain.join(marked, ~F.col("phrase") & (F.col("label") == F.col("of")) & same_place)
                         .select("template", "label", "phrase", "total", "at", F.col("mark_text").alias("run_text"),
                                 "mark")))


def license_spans(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                  phrases: list[tuple[str, str]] | None = None, notices: list[tuple[str, str]] | None = None,
                  marks: list[tuple[str, str, bool]] | None = None,
                  max_shift: int = 4, min_share: float = 0.6) -> DataFrame:
    """For every row its ``id, text_key, n_words`` and ``spans`` of license notices.

    A span has ``label, phrase, first_word, last_word, share``: the words it
    covers and the share of the notice's runs found there. Phrases need all of
    them on one diagonal; longer notices ``min_share`` over diagonals at most
    ``max_shift`` words apart, and the runs that ``marks`` asks of their label;
    by default only the built-in notices have such. Repeated rows each get a
    row; a null or empty text has no words and no spans.
    """
    if marks is None:
        marks = MARKS if notices is None else []
    templates = template_runs(docs.sparkSession, PHRASES if phrases is None else phrases,
                              NOTICES if notices is None else notices, marks)
    # An empty run ends each text. It meets a row of its own, which keeps texts without hits, tells their length and
    # counts repeated rows.
    end = docs.sparkSession.range(1).select(
        F.lit(-1).alias("template"), F.lit(None).cast("string").alias("label"), F.lit(False).alias("phrase"),
        F.lit(1).alias("total"), F.lit(0).alias("at"), F.lit("").alias("run_text"), F.lit(True).alias("mark"))
    known = F.broadcast(templates.unionByName(end).withColumn("h", F.xxhash64("run_text")))
    split = docs.select(F.col(id_column).alias("id"), F.xxhash64(F.col(text_column)).alias("text_key"),
                        words(F.col(text_column)).alias("w"))
    found = (split.select("id", "text_key", F.posexplode(F.concat(runs(F.col("w")), F.array(F.lit(""))))
                          .alias("pos", "gram"))
             .join(known, (F.xxhash64("gram") == F.col("h")) & (F.col("gram") == F.col("run_text"))))
    diagonals = (found.groupBy("id", "text_key", "template", "label", "phrase", "total",
                               (F.col("pos") - F.col("at")).alias("diagonal"))
                 .agg(F.collect_set("at").alias("at"), F.min("pos").alias("first"), F.max("pos").alias("last"),
                      F.count(F.lit(1)).alias("hits"), F.max("mark").alias("some"), F.min("mark").alias("all")))
    # Diagonals of one text and notice, in order; a wide step starts a new copy. Phrases are never merged.
    row = Window.partitionBy("id", "text_key", "template").orderBy("diagonal")
    far = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(row) > max_shift, F.lit(True)) | F.col("phrase")
    copies = (diagonals.withColumn("copy", F.sum(far.cast("int")).over(row))
              .groupBy("id", "text_key", "template", "label", "phrase", "total", "copy")
              .agg(F.least(F.size(F.array_distinct(F.flatten(F.collect_list("at")))) / F.first("total"), F.lit(1.0))
                   .alias("share"),
                   F.min("first").alias("first"), F.max("last").alias("last"), F.sum("hits").alias("hits"),
                   (F.max("some") & F.min("all")).alias("told")))
    span = F.struct(F.col("first").cast("bigint").alias("first_word"),
                    (F.col("last") + RUN - 1).cast("bigint").alias("last_word"), "label", "phrase", "share")
    enough = F.col("share") >= F.when(F.col("phrase"), 1.0).otherwise(min_share)
    right = (F.col("template") >= 0) & F.col("told") & enough
    end_only = F.col("template") < 0
    return (copies.groupBy("id", "text_key")
            .agg(F.max(F.when(end_only, F.col("last"))).cast("bigint").alias("n_words"),
                 F.sort_array(F.collect_list(F.when(right, span))).alias("spans"),
                 F.max(F.when(end_only, F.col("hits"))).alias("rows"))
            .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows")))).drop("rows", "row"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names or quotes.

    ``base_labels`` come from the phrases alone, ``labels`` from phrases and
    notices; ``n_base``, ``first_word`` and ``last_word`` count and bound the
    places where phrases begin. ``score`` is the largest share of a notice
    that was found.
    """
    phrases = F.filter("spans", lambda s: s["phrase"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    starts = F.transform(phrases, lambda s: s["first_word"])
    return license_spans(documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "n_words", F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(phrases).alias("base_labels"), joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))
