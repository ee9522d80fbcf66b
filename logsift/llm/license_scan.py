"""Find license names and notices in documents by diagonal voting.

Every run of a few words of every document is hashed and joined to the places in the templates that hold the
same run. Each match votes for a diagonal: the word where the template would have to start. Words that were put
in or left out shift the rest of a notice to a neighbouring diagonal, so near ones are merged, and a notice is
found when enough of its runs voted within a span of about its own length. All steps are built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, functions as F


class Template(NamedTuple):
    """A text to find, of two words or more, and the share of its word runs that must be there."""

    label: str
    text: str
    least: float = 0.75


#: Names of licenses, found word for word.
NAMES = (
    Template("gpl", "gnu general public license", 1.0),
    Template("apache", "apache license", 1.0),
    Template("cc-by", "cc by", 1.0),
    Template("mit", "mit license", 1.0),
)

#: Versions, which one word tells apart, and the opening words of permissions that often stand without a name.
NOTICES = (
    Template("apache-2.0", "apache license version 2.0", 1.0),
    Template("gpl-2.0", "gnu general public license version 2", 1.0),
    Template("gpl-3.0", "gnu general public license version 3", 1.0),
    Template("cc-by-4.0", "cc by 4.0", 1.0),
    Template("cc-by-sa-4.0", "cc by-sa 4.0", 1.0),
    Template("cc-by-nc-4.0", "cc by-nc 4.0", 1.0),
    Template("lgpl", "gnu lesser general public license", 1.0),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license"),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software"
        " and associated documentation files the software to deal in the software without restriction",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification"
        " are permitted provided that the following conditions are met",
    ),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
)

LONGEST_RUN = 4
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased runs of ASCII letters and digits and of any characters outside ASCII; none for null."""
    # The Kelvin sign is the one other character whose lower case is an ASCII letter.
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def run_hashes(words: Column, length: int) -> Column:
    """A hash for the run of ``length`` words from each word on, null where the text ends before."""
    run = lambda word, at: F.xxhash64(word, *(F.get(words, at + step) for step in range(1, length)))
    return F.transform(words, lambda word, at: F.when(at + length <= F.size(words), run(word, at)))


def template_runs(docs: DataFrame, names: Sequence[Template], notices: Sequence[Template]) -> tuple[DataFrame, list[int]]:
    """Each template's word runs with their places, and the lengths of run in use."""
    fields = ("template", "label", "text", "least", "is_name")
    rows = [(number, *template, number < len(names)) for number, template in enumerate([*names, *notices])]
    rows = [F.struct(*(F.lit(value).alias(field) for field, value in zip(fields, row))) for row in rows]
    table = docs.sparkSession.range(1).select(F.inline(F.array(*rows)))
    table = table.withColumn("words", words_of(F.col("text"))).withColumn("length", F.least(F.size("words"), F.lit(LONGEST_RUN)))
    lengths = sorted(row.length for row in table.select("length").distinct().collect())
    if lengths and lengths[0] < 2:
        raise ValueError("a template needs two words or more")
    hashes = reduce(lambda other, n: F.when(F.col("length") == n, run_hashes(F.col("words"), n)).otherwise(other), lengths, F.lit(None))
    runs = (F.size("words") - F.col("length") + 1).alias("runs")
    table = table.select("template", "label", "least", "is_name", runs, F.size("words").alias("span"), F.posexplode(hashes).alias("place", "run"))
    return table.where("run IS NOT NULL"), lengths


def license_labels(
    docs: DataFrame,
    names: Sequence[Template] = NAMES,
    notices: Sequence[Template] = NOTICES,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The licenses that each document names or quotes.

    Returns per document row ``doc_id, n_words, n_base`` (places of license names), ``first_word, last_word``
    (the first and the last of these places, counted in words from 0; null without any), ``base_labels`` (labels of the
    names), ``labels`` (those of names and notices) and ``score``, the greatest share of a template that stands in one
    place. Labels are sorted and joined by commas. Null and empty texts have no words and no labels.
    Repeated rows come back each; further columns are ignored.
    """
    runs, lengths = template_runs(docs, names, notices)
    # One more match for each document carries its word count, so that documents without a license stay.
    mark = docs.sparkSession.range(1).select(F.lit(-1).alias("template"), F.lit(0).cast("long").alias("run"))
    runs = F.broadcast(runs.unionByName(mark, allowMissingColumns=True))

    words = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("version"), words_of(F.col(text)).alias("words"))
    hashes = F.concat(F.array(F.lit(0).cast("long")), *(run_hashes(F.col("words"), length) for length in lengths))
    matches = (
        words.select("doc_id", "version", F.size("words").cast("long").alias("n_words"), F.posexplode(hashes).alias("nth", "run"))
        .join(runs, "run")
        .withColumn("word", F.when(F.col("template") >= 0, (F.col("nth") - 1) % F.greatest("n_words", F.lit(1))))
    )

    about = ["doc_id", "version", "n_words", "template", "label", "least", "is_name", "runs", "span"]
    votes = matches.groupBy(*about, (F.col("word") - F.col("place")).alias("diagonal")).agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("place").alias("places"), F.min("word").alias("first"), F.max("word").alias("last")
    )
    along = Window.partitionBy("doc_id", "version", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.floor(F.col("runs") / 4)
    spots = votes.withColumn("apart", apart.cast("int")).withColumn("spot", F.coalesce(F.sum("apart").over(along), F.lit(0)))
    spots = spots.select(*about, "spot", "n", "first", "last", F.explode_outer("places").alias("place"))
    spots = spots.groupBy(*about, "spot").agg(
        F.max("n").alias("copies"), (F.count_distinct("place") / F.col("runs")).alias("share"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    close = F.col("last") - F.col("first") <= 1.5 * F.col("span")
    found = (F.col("share") >= F.col("least")) & close
    name = found & F.col("is_name")
    joined = lambda where: F.concat_ws(",", F.sort_array(F.collect_set(F.when(where, F.col("label")))))
    scanned = spots.groupBy("doc_id", "version", "n_words").agg(
        F.max(F.when(F.col("template") < 0, F.col("copies"))).alias("copies"),
        F.count_if(name).alias("n_base"),
        F.min(F.when(name, F.col("first"))).alias("first_word"),
        F.max(F.when(name, F.col("first"))).alias("last_word"),
        joined(name).alias("base_labels"),
        joined(found).alias("labels"),
        F.coalesce(F.max(F.when(close, F.col("share"))), F.lit(0.0)).alias("score"),
    )
    each = scanned.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return each.drop("copy", "copies", "version")
