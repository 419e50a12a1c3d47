"""License notices in texts: fixed phrases, and notices that were reworded, cut or wrapped.

A text is cut into blocks of words that overlap by half, so that every stretch as
long as a notice lies whole in one of them. A block matches a notice if it contains
enough of its distinct words. To find these pairs without comparing every block with
every notice, the words of the notices are ordered by how many texts have them,
rarest first. A block with enough of a notice's words has one of its first few, so
blocks and notices are joined on these. What a pair can still share from there on,
by the places of the word in both, and the size of the block rule out most of the
rest. The others are compared in full.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerkit.llm.columns import with_value
from offerkit.session import shared_dir

#: What separates words: all of ASCII but letters and digits. A-Z are in lower case by then.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a license wherever their words stand in a row.
PHRASES: Mapping[str, str] = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: The customary words by which a work is put under a license.
NOTICES: Mapping[str, str] = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd-conditions": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0",
    "gpl-2.0": "Licensed under the GNU General Public License, version 2",
    "gpl-3.0": "Licensed under the GNU General Public License, version 3",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation",
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files, to deal in the Software without restriction",
    "mit-release": "Released under the MIT License",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
#: Share of a notice's distinct words that a block must contain.
LEAST_CONTAINED = 0.9
PLACES = "array<struct<start:long,label:string>>"


def _words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _places(words: Column, phrase: str, label: str) -> Column:
    """The places where the phrase starts, each with its label."""
    first, *rest = phrase.split()

    def place(word: Column, i: Column) -> Column:
        stands = word == first
        for k, other in enumerate(rest, 1):
            stands = stands & (F.get(words, i + k) == other)
        return F.when(stands, F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))

    # Few texts have the first word at all.
    found = F.when(F.array_contains(words, first), F.filter(F.transform(words, place), F.isnotnull))
    return F.coalesce(found, F.array().cast(PLACES))


def _split_notice(notice: str) -> list[str]:
    lowered = notice.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return [w for w in re.split(BETWEEN_WORDS, lowered) if w]


def _by_frequency(docs: DataFrame, text_col: str, vocabulary: list[str]) -> list[str]:
    """The words of the notices, those that stand in the fewest texts first."""
    known = F.array(*map(F.lit, vocabulary))
    found = docs.select(F.explode(F.array_intersect(_words(F.col(text_col)), known)).alias("word"))
    counts = {r["word"]: r["n"] for r in found.groupBy("word").agg(F.count("*").alias("n")).collect()}
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    least_contained: float = LEAST_CONTAINED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find license phrases and notices in every whole text.

    Returns the id column, ``n_words``, ``places`` (start, in words from 0, and
    label of every phrase, in order) and ``notices`` (label and contained, the
    largest share of the notice's words in a block, of each notice found, by label).
    ``notices`` maps labels to their wording; all of them together are held in
    memory. A null or empty text has no words and nothing in it. Rows that are
    repeated are each scanned, other columns are not read, and an empty table gives
    no rows.
    """
    shared_dir(docs.sparkSession)
    wordings = {label: list(dict.fromkeys(_split_notice(text))) for label, text in notices.items()}
    vocabulary = _by_frequency(docs, text_col, sorted({w for words in wordings.values() for w in words}))
    rank = {word: k for k, word in enumerate(vocabulary)}
    entries, first_words = [], set()
    for label, words in wordings.items():
        words.sort(key=rank.__getitem__)
        least = math.ceil(least_contained * len(words) - 1e-9)
        for place, word in enumerate(words[: len(words) - least + 1]):
            first_words.add(word)
            entries.append((word, place, label, words, least))
    schema = "word string, place int, label string, wording array<string>, least int"
    index = docs.sparkSession.createDataFrame(entries, schema)

    half = max((len(_split_notice(text)) for text in notices.values()), default=1)
    ordered, leading = (F.array(*map(F.lit, words)).cast("array<string>") for words in (vocabulary, sorted(first_words)))

    def blocks(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(half))
        found = F.filter(F.transform(starts, lambda s: F.slice(words, s, 2 * half)), lambda b: F.arrays_overlap(b, leading))
        # Of these blocks, only the notices' words count; they come in the notices' order.
        return F.when(F.arrays_overlap(words, leading), F.transform(found, lambda b: F.array_intersect(ordered, b)))

    def measure(words: Column) -> Column:
        places = F.concat(F.array().cast(PLACES), *(_places(words, *named) for named in phrases.items()))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.array_sort(places).alias("places"),
            F.array_distinct(blocks(words)).alias("blocks"),
        )

    scanned = docs.select(F.col(id_col).alias("id"), with_value(_words(F.col(text_col)), measure).alias("found"))
    # The rows' numbers hold once they are stored.
    scanned = scanned.select("id", "found.*", F.monotonically_increasing_id().alias("row")).checkpoint()

    block = scanned.select("row", F.explode("blocks").alias("block"))
    held = block.select("row", "block", F.posexplode("block").alias("at", "word"))
    left = F.least(F.size("wording") - F.col("place"), F.size("block") - F.col("at"))
    shared = F.size(F.array_intersect("block", "wording"))
    matched = (
        held.join(F.broadcast(index), "word")  # a row for each leading word of a notice
        .filter((F.size("block") >= F.col("least")) & (left >= F.col("least")))
        .select("row", "label", "least", shared.alias("shared"), (shared / F.size("wording")).alias("contained"))
        .filter("shared >= least")
        .groupBy("row", "label")
        .agg(F.max("contained").alias("contained"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("label", "contained"))).alias("notices"))
    )
    none = F.array().cast("array<struct<label:string,contained:double>>")
    return scanned.join(matched, "row", "left").select(
        F.col("id").alias(id_col), "n_words", "places", F.coalesce("notices", none).alias("notices")
    )
