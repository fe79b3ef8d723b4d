"""Find licence names and notices in texts, with Spark SQL functions only.

Every run of ``gram`` words of a text is hashed and joined to the places where a
template has the same run. All hits of one copy of a template lie on one
diagonal, the difference of the two places; a word left out or added moves the
rest to a neighbouring diagonal. Hits are counted by diagonal, neighbours within
the template's ``slack`` are merged, and a span stands if it covers enough of
the template. Short names must be there in full on one diagonal.

Words are runs of ASCII digits, ASCII letters in lower case and any non-ASCII
characters, numbered from 0. Defined cases: a null or empty text has no words
and no spans. Repeated rows and rows without an id each get a result of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    gram: int = 4
    slack: int = 4
    cover: float = 0.6


#: Names of licences, which count only word for word.
NAMES = [
    Template(label, text, gram=2, slack=0, cover=1.0)
    for text, label in [
        ("gnu general public license", "gpl"),
        ("apache license", "apache"),
        ("cc by", "cc-by"),
        ("mit license", "mit"),
    ]
]

#: The opening words of well-known licence notices.
NOTICES = [
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    ),
    Template(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met",
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
]

BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    # The Kelvin sign is the one non-ASCII character whose lower case is an ASCII letter.
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.array_remove(F.split(lower, BREAKS), "")


def gram_hashes(words: str, gram: int) -> Column:
    """For each word the hash of the ``gram`` words from there on; the last ones, cut short, match no template."""
    return F.transform(words, lambda w, i: F.xxhash64(F.lit(gram), w, *(F.get(F.col(words), i + k) for k in range(1, gram))))


def template_grams(docs: DataFrame, templates: list[Template]) -> DataFrame:
    """(hash, gram, template, place) for every run of words of every template."""
    rows = [F.struct(F.lit(i).alias("template"), F.lit(t.gram).alias("gram"), F.split(F.lit(t.text), " ").alias("words")) for i, t in enumerate(templates)]
    table = docs.sparkSession.range(1).select(F.inline(F.array(*rows)))
    sized = [
        table.filter(F.col("gram") == g).select("template", "gram", "words", F.posexplode(gram_hashes("words", g)).alias("place", "hash"))
        for g in sorted({t.gram for t in templates})
    ]
    grams = sized[0]
    for more in sized[1:]:
        grams = grams.unionByName(more)
    return grams.filter(F.col("place") <= F.size("words") - F.col("gram")).select("hash", "gram", "template", "place")


def license_spans(docs: DataFrame, templates: list[Template]) -> DataFrame:
    """For every document its doc_id, n_words and ``spans``: (template, start, end, score), words from 0."""
    sizes = sorted({t.gram for t in templates})
    split = docs.select("doc_id", words_of(docs["text"]).alias("words"))
    # One hash that is in every document keeps those without a hit in the result.
    always = F.xxhash64(F.lit("every document"))
    hashed = split.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.concat(*(gram_hashes("words", g) for g in sizes), F.array(always)).alias("hashes"),
    )
    grams = template_grams(docs, templates)
    none = docs.sparkSession.range(1).select(always.alias("hash"), F.lit(sizes[0]).alias("gram"), F.lit(-1).alias("template"), F.lit(0).alias("place"))
    # The templates are a fixed list: a few hundred rows.
    hits = hashed.select("row", "doc_id", "n_words", F.posexplode("hashes").alias("at", "hash")).join(
        F.broadcast(grams.unionByName(none)), "hash"
    )
    order = F.array_position(F.array(*map(F.lit, sizes)), F.col("gram")) - 1
    start = F.when(F.col("template") < 0, 0).otherwise(F.col("at") - order * F.col("n_words"))
    votes = (
        hits.select("row", "doc_id", "n_words", "template", "place", (start - F.col("place")).alias("diagonal"))
        .groupBy("row", "doc_id", "n_words", "template", "diagonal")
        .agg(F.collect_set("place").alias("places"))
    )
    of = lambda f: F.element_at(F.array(*(F.lit(f(t)) for t in templates)), F.greatest(F.col("template"), F.lit(0)) + 1)
    one = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(one) > of(lambda t: t.slack), F.lit(True))
    merged = (
        votes.withColumn("apart", apart.cast("int"))
        .withColumn("copy", F.sum("apart").over(one))
        .groupBy("row", "doc_id", "n_words", "template", "copy")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("covered"),
            F.min(F.col("diagonal") + F.array_min("places")).alias("start"),
            F.max(F.col("diagonal") + F.array_max("places") + of(lambda t: t.gram)).alias("end"),
        )
    )
    score = F.col("covered") / of(lambda t: len(t.text.split()) - t.gram + 1)
    stands = (F.col("template") >= 0) & (score >= of(lambda t: t.cover))
    span = F.when(stands, F.struct("template", F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"), score.alias("score")))
    return merged.groupBy("row", "doc_id", "n_words").agg(F.array_sort(F.collect_list(span)).alias("spans")).drop("row")
