"""License texts inside documents, found by voting on diagonals.

Every run of two words of a document is hashed and joined to the places where
the same two words stand in a license template. Each match votes for a
diagonal: the document position minus the template position. A copied passage
puts all its votes on one diagonal, and an edited one on a few neighbouring
diagonals, which are merged. What share of a template's word pairs a cluster
of diagonals explains is the passage's score. A pair counts once for each place
it has in the template, however often the document repeats it.

Only word pairs that match a template leave the scan, so the data shuffled is
small however long the documents are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Short phrases that name a license. They must occur word for word.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

#: Opening passages of license texts and notices. They may be edited.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability"),
    ("apache", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc", "under a creative commons attribution international license"),
]

#: Word pairs made of these words alone are everywhere and don't vote for a notice.
COMMON = "a an and any are as at be by for in is it may not of on or that the this to under use with you".split()

#: Insertions and deletions shift a passage by this many words at most between two votes.
DRIFT = 4
#: Share of a notice's word pairs that a passage must explain to carry its label.
ENOUGH = 0.5

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def license_words(text: Column) -> Column:
    """Lower-case runs of letters, digits and non-ASCII characters, in order."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), "")


def _pairs(words: Column) -> Column:
    """Hashes of all rolling word pairs; one NULL for a text without any."""
    rolling = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1)))
    return F.when(F.size(words) > 1, rolling).otherwise(F.array(F.lit(None).cast("long")))


def template_pairs(spark: SparkSession) -> DataFrame:
    """(pair, template, label, exact, n_pairs, at, first, second): one row per voting word pair of a template."""
    templates = [(label, text, True) for label, text in PHRASES] + [(label, text, False) for label, text in NOTICES]
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"), F.lit(text).alias("text"))
            for n, (label, text, exact) in enumerate(templates)
        ]
    )
    common = F.array(*[F.lit(w) for w in COMMON])
    t = spark.range(1).select(F.inline(rows)).withColumn("words", license_words(F.col("text")))
    t = t.select("template", "label", "exact", "words", F.posexplode(_pairs(F.col("words"))).alias("at", "pair"))
    t = t.withColumn("first", F.get("words", F.col("at"))).withColumn("second", F.get("words", F.col("at") + 1))
    t = t.where(F.col("exact") | ~F.array_contains(common, F.col("first")) | ~F.array_contains(common, F.col("second")))
    return t.withColumn("n_pairs", F.count(F.lit(1)).over(Window.partitionBy("template"))).drop("words")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and passages of every row of ``docs``.

    Returns doc_id, n_words, n_base (places where a phrase of ``PHRASES``
    stands), first_word and last_word (the smallest and largest word position
    where one starts, NULL without any), base_labels (labels of those
    phrases), labels (those of edited notices as well; both distinct, sorted
    and joined by commas) and score (the largest share of a template found, 1
    for a phrase, 0 for nothing).

    Rows are scanned one by one: repeated rows repeat in the result, a NULL
    doc_id stays NULL, NULL and empty texts have no words. Other columns are
    ignored. An empty table gives no rows.
    """
    row = ["row", "doc_id", "n_words"]
    words = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", license_words(F.col("text").cast("string")).alias("words")
    )
    d = words.select(
        "row",
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "words",
        F.posexplode(_pairs(F.col("words"))).alias("start", "pair"),
    )
    # The templates are a fixed list of this module, a few hundred word pairs.
    t = F.broadcast(template_pairs(docs.sparkSession))
    same = (F.get("words", F.col("start")) == F.col("first")) & (F.get("words", F.col("start") + 1) == F.col("second"))
    votes = d.join(t, "pair", "left").where(F.coalesce(same, F.lit(False)) | (F.col("start") == 0))
    votes = votes.select(
        *row,
        F.when(same, F.struct("template", "label", "exact", "n_pairs")).alias("t"),
        F.when(same, F.col("start") - F.col("at")).alias("diagonal"),
        # One bit for each place in the template; templates have at most 64 words.
        F.when(same, F.expr("shiftleft(1L, at)")).alias("places"),
    )
    diagonals = votes.groupBy(*row, "t", "diagonal").agg(F.bit_or("places").alias("places"))

    # Diagonals closer than the drift belong to one passage, unless the template must match exactly.
    along = Window.partitionBy("row", "t").orderBy("diagonal")
    apart = F.col("t.exact") | (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(along) > DRIFT)
    passages = (
        diagonals.withColumn("passage", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(along))
        .groupBy(*row, "t", "passage")
        .agg(F.bit_or("places").alias("places"), F.min("diagonal").alias("start"))
    )
    share = F.bit_count("places") / F.col("t.n_pairs")
    base = F.col("t.exact") & (share == 1)
    found = base | (~F.col("t.exact") & (share >= ENOUGH))
    listed = lambda which: F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("t.label")))), ",")
    return (
        passages.groupBy(*row)
        .agg(
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
            listed(base).alias("base_labels"),
            listed(found).alias("labels"),
            F.coalesce(F.max(F.when(found | ~F.col("t.exact"), share)), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
