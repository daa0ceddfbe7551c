"""License notices in texts, found by the diagonals on which their words meet a template's."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import read_table

#: Short names of licenses, searched word for word.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]
#: Sentences by which licenses are given or declared. A notice may leave out or change a few words.
NOTICES = [
    ("apache", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("cc-by", "cc by 4 0"),
    ("cc-by-nc", "cc by nc 4 0"),
    ("cc-by-sa", "cc by sa 4 0"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
            "the free software foundation"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
]
#: Consecutive words that are looked up together.
GRAM = 2
#: Words that a notice may have more or fewer than its template between two matching parts.
SLIP = 3
#: Least share of a template's grams in a notice.
SHARE = 0.8


def words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case; a null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def _template_grams(spark: SparkSession, templates: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per gram of each template, and an empty gram that keeps every text."""
    rows = [(-1, None, 0, 0, "")]
    for i, (label, text) in enumerate(templates):
        parts = text.split()
        if len(parts) < GRAM:
            raise ValueError(f"a template needs {GRAM} words at least: {text!r}")
        total = len(parts) - GRAM + 1
        rows += [(i, label, total, at, " ".join(parts[at:at + GRAM])) for at in range(total)]
    grams = spark.createDataFrame(rows, "template int, label string, grams int, place int, gram string")
    return grams.withColumn("hash", F.xxhash64("gram"))


def template_spans(documents: DataFrame, text: str, templates: Sequence[tuple[str, str]], share: float = SHARE,
                   slip: int = SLIP) -> DataFrame:
    """Where the texts hold the templates, given as (label, words in lower case).

    Returns the columns of ``documents`` but the text, and ``row`` (a number for each row), ``n_words``, and ``spans``: for each
    place the template's number, label, first word, number of words, share of the template found, and whether it
    stands there word for word. Columns of ``documents`` with those names are replaced. A text without any, be it null, empty or white space, has an empty list. Repeated rows count
    each for itself; an empty table gives no rows.

    Each pair of words is looked up among those of the templates by its hash, then compared itself. Each hit votes for
    the diagonal of its template, which is its place in the text less its place in the template. A diagonal with all votes is
    an exact copy. Others are merged with diagonals up to ``slip`` away and count from ``share`` of the grams on.
    Only hits are shuffled. The templates are broadcast; their number does not depend on the data.
    """
    others = [name for name in documents.columns if name not in (text, "row", "n_words", "spans")]
    split = documents.select(F.monotonically_increasing_id().alias("row"), F.struct(F.lit(0).alias("_"), *others).alias("rest"),
                             words(F.col(text)).alias("words"))
    pairs = F.transform("words", lambda word, i: F.concat_ws(" ", word, *[F.get("words", i + ahead) for ahead in range(1, GRAM)]))
    grams = split.select("row", "rest", F.posexplode(F.array_append(pairs, F.lit(""))).alias("at", "gram"))
    known = _template_grams(documents.sparkSession, templates)
    hits = (grams.withColumn("hash", F.xxhash64("gram")).join(F.broadcast(known), ["hash", "gram"])
            .withColumn("diagonal", F.col("at") - F.col("place")))
    template = ["row", "rest", "template", "label", "grams"]
    diagonals = hits.groupBy(*template, "diagonal").agg(
        F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"), F.collect_set("place").alias("places"))

    exact = F.col("votes") == F.col("grams")
    order = Window.partitionBy("row", "template", exact).orderBy("diagonal", "first")
    starts = exact | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > slip, F.lit(True))
    runs = diagonals.withColumn("exact", exact).withColumn("_starts", starts.cast("int")).withColumn("run", F.sum("_starts").over(order))
    merged = runs.groupBy(*template, "exact", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.flatten(F.collect_set("places")).alias("places"))
    found = F.size(F.array_distinct("places")) / F.col("grams")
    length = F.col("last") - F.col("first") + GRAM
    fits = F.col("exact") | ((found >= share) & (length <= F.col("grams") + GRAM - 1 + 2 * slip))
    span = F.struct("template", "label", F.col("first").cast("long").alias("first"), length.cast("long").alias("words"),
                    found.alias("share"), "exact")
    is_end = F.col("template") == -1  # the empty gram stands behind the last word
    return merged.groupBy("row").agg(
        F.first("rest").alias("rest"), F.max(F.when(is_end, F.col("first"))).cast("long").alias("n_words"),
        F.array_sort(F.collect_list(F.when(~is_end & fits, span))).alias("spans")).select(
        "row", *[F.col("rest")[name].alias(name) for name in others], "n_words", "spans")


def document_licenses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Names of licenses in every document, and the licenses that longer notices declare.

    The ``base`` columns and ``first_word`` and ``last_word`` are about the names alone. The score is the largest share of a
    template that was found, 0 without any.
    """
    documents = read_table(spark, table_dir, "documents").select("doc_id", "text")
    found = template_spans(documents, "text", PHRASES + NOTICES)
    base = F.filter("spans", lambda span: span["exact"] & (span["template"] < len(PHRASES)))
    starts = F.transform(base, lambda span: span["first"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda span: span["share"])), F.lit(0.0)).alias("score"))
