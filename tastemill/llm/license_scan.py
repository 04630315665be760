"""License scans: which texts carry a license notice, and where.

A table of short notices is indexed by its rarest words and their positions.
How rare a word is follows from the number of texts that hold it, over all
texts. The rare words of a text are looked up in the index; each posting
proposes a notice and the place where it would start. Proposals on which at
least two rare words agree are held against the notice word by word, and
confirmed if its mandatory phrase stands there. Short base phrases are also
found on their own, wherever their words stand consecutively.

Everything is built-in column expressions; the index has a fixed size.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that name a license by themselves.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@dataclass(frozen=True)
class Notice:
    """The wording of a license notice and the part of it that must be there as it stands."""

    label: str
    text: str
    mandatory: str


#: Opening or identifying sentences of common licenses.
NOTICES = (
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "free of charge, to any person obtaining a copy"),
    Notice("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License", "apache license version 2"),
    Notice("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", "gnu general public license"),
    Notice("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "gnu lesser general public license"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "distribute this software for any purpose with or without fee"),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", "creative commons attribution"),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", "unencumbered software released into the public domain"),
)

#: How many of a notice's rarest words are in the index.
INDEXED_WORDS = 6

#: What separates words: ASCII that is neither a letter nor a digit.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: str) -> list[str]:
    """The words of a notice or phrase, cut as in the texts."""
    return [word for word in re.split(BETWEEN, text.lower()) if word]


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), BETWEEN), "")


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def word_rarity(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, text: str = "text") -> dict[str, float]:
    """The inverse document frequency of each word of the notices over all texts; one small row for each word."""
    vocabulary = sorted({word for notice in notices for word in words_of(notice.text)})
    held = docs.select(F.explode(F.array_distinct(F.filter(_words(text), lambda word: word.isin(vocabulary)))).alias("word"))
    counts = {row["word"]: row["count"] for row in held.groupBy("word").count().collect()}
    total = docs.count()
    return {word: math.log((1 + total) / (1 + counts.get(word, 0))) for word in vocabulary}


def _postings(notices: tuple[Notice, ...], rarity: dict[str, float]) -> dict[str, list[tuple[int, int]]]:
    """The rarest words of each notice: word to (notice, position)."""
    postings: dict[str, list[tuple[int, int]]] = {}
    for number, notice in enumerate(notices):
        places = sorted(enumerate(words_of(notice.text)), key=lambda place: (-rarity[place[1]], place[0]))
        for at, word in places[:INDEXED_WORDS]:
            postings.setdefault(word, []).append((number, at))
    return postings


def _notice_table(notices: tuple[Notice, ...]) -> Column:
    """The notices as one literal array: label, words, mandatory phrase and where it stands."""
    rows = []
    for notice in notices:
        words, phrase = words_of(notice.text), words_of(notice.mandatory)
        offset = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
        rows.append(F.struct(F.lit(notice.label).alias("label"), _strings(words).alias("words"), _strings(phrase).alias("phrase"), F.lit(offset).alias("offset")))
    return F.array(*rows)


def _part(words: Column, at: Column, length: Column) -> Column:
    """``length`` words from position ``at``, which may lie outside."""
    return F.when(at >= 0, F.slice(words, F.greatest(at, F.lit(0)) + 1, length)).otherwise(F.array().cast("array<string>"))


def scan(docs: DataFrame, rarity: dict[str, float], text: str = "text", notices: tuple[Notice, ...] = NOTICES, phrases: dict[str, str] = BASE_PHRASES, output: str = "license") -> DataFrame:
    """Add a struct ``output`` with the license findings of a text to every row.

    All other columns stay as they are; one that is named like ``output`` is
    replaced. ``places`` holds the position (in words, from 0) and label of
    every base phrase, ``notices`` the label, start and share of matching words
    of every confirmed notice. A null text counts as an empty one, which has
    no words and no findings.
    """
    words, hits, proposed = F.col("words"), F.col("hits"), F.col("proposed")
    postings = _postings(notices, rarity)
    keys = sorted({*postings, *(words_of(phrase)[0] for phrase in phrases)})
    index = F.create_map(*(x for word, at in postings.items() for x in (F.lit(word), F.array(*(F.struct(F.lit(n).alias("notice"), F.lit(a).alias("at")) for n, a in at)))))
    nothing = F.array().cast("array<struct<notice:int,start:int>>")
    places = []
    for phrase, label in phrases.items():
        parts = words_of(phrase)
        stands = F.filter(hits, lambda i: _part(words, i, F.lit(len(parts))) == _strings(parts))
        places.append(F.transform(stands, lambda i: F.struct(i.alias("at"), F.lit(label).alias("label"))))

    def checked(x: Column) -> Column:
        notice = F.get(_notice_table(notices), x["notice"])
        here = _part(words, x["start"], F.size(notice["words"]))
        alike = F.size(F.filter(F.zip_with(here, notice["words"], lambda a, b: a == b), lambda same: same))
        confirmed = _part(words, x["start"] + notice["offset"], F.size(notice["phrase"])) == notice["phrase"]
        return F.struct(notice["label"].alias("label"), x["start"].alias("start"), (alike / F.size(notice["words"])).alias("share"), confirmed.alias("confirmed"))

    return (
        docs.drop(output)
        .select(F.struct("*").alias("row"), _words(text).alias("words"))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("hits", F.filter(F.transform(words, lambda word, i: F.when(word.isin(keys), i)), lambda i: i.isNotNull()))
        .withColumn("places", F.array_sort(F.concat(*places)))
        .withColumn("proposed", F.sort_array(F.flatten(F.transform(hits, lambda i: F.coalesce(F.transform(F.try_element_at(index, F.get(words, i)), lambda p: F.struct(p["notice"].alias("notice"), (i - p["at"]).alias("start"))), nothing)))))
        # Where rare words agree, equal proposals are neighbours; the second of each run stands for all.
        .withColumn("agreed", F.filter(proposed, lambda x, i: (x == F.get(proposed, i - 1)) & ~F.coalesce(x == F.get(proposed, i - 2), F.lit(False))))
        .withColumn("notices", F.filter(F.transform("agreed", checked), lambda x: x["confirmed"]))
        .select("row.*", F.struct("n_words", "places", "notices").alias(output))
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document.

    Returns doc_id, n_words, n_base (all places of base phrases), first_word
    and last_word (their smallest and largest position), base_labels and labels
    (of the phrases; of phrases and notices), and score: 1 for a text with a
    base phrase, else the best share of a confirmed notice's words, else 0.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    places, notices = F.col("license.places"), F.col("license.notices")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scan(docs, word_rarity(docs)).select(
        "doc_id",
        "license.n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places["at"]).cast("long").alias("first_word"),
        F.array_max(places["at"]).cast("long").alias("last_word"),
        joined(places["label"]).alias("base_labels"),
        joined(F.concat(places["label"], notices["label"])).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce(F.array_max(notices["share"]), F.lit(0.0))).alias("score"),
    )
