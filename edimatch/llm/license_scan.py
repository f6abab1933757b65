"""License notices in documents: known phrases, and paragraphs that contain most of a notice.

Phrases are places where their words stand one after the other. For whole
notices, an exact set-similarity join compares the words of every paragraph
with those of license templates. The templates' words are ordered from rare to
common in the corpus. A paragraph that contains enough of a template has one of
its rarest words, so only such paragraphs are looked at; the length filter
drops those with too few words, and the positional filter those whose remaining
words no longer suffice. Long paragraphs have many words by chance, so the
template's words must also stand close together.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edimatch.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Java looks characters that are listed one by one up in a table, but tests ranges one after the other, many times slower.
_BREAKS = "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
#: Letters, digits and everything beyond ASCII.
WORD = f"[^{_BREAKS}]"
BREAK = f"[{_BREAKS}]"

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
TEMPLATES = {
    "apache": "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "gpl": "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

#: A notice may take this many times the words of its template, for marks and remarks in between.
SPREAD = 2


def words_of(text: Column) -> Column:
    """Lower-case words of a text, in order."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"{WORD}+"), F.lit(0))


def _places_of(words: Column, phrase: str, label: str) -> Column:
    """``place, label`` wherever the words of one phrase stand."""
    own = phrase.split()
    last = F.size(words) - len(own)
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    fits = F.filter(starts, lambda i: reduce(and_, [F.get(words, i + k) == word for k, word in enumerate(own)]))
    return F.transform(fits, lambda i: F.struct(i.cast("long").alias("place"), F.lit(label).alias("label")))


def _template_words(text: str) -> list[str]:
    return sorted(set(re.findall(r"[0-9a-z]+", text.lower())))


def _notices(docs: DataFrame, templates: Mapping[str, str], least: float) -> DataFrame:
    """``doc, label, share`` of every document with at least ``least`` of a template's words close together in a paragraph."""
    sets = {label: _template_words(text) for label, text in templates.items()}
    every = sorted({word for own in sets.values() for word in own})
    known = F.array(*map(F.lit, every))
    count = docs.select(F.explode(F.array_intersect(words_of(F.col("text")), known)).alias("word")).groupBy("word").count()
    frequency = {r["word"]: r["count"] for r in count.collect()}
    order = {word: k for k, word in enumerate(sorted(every, key=lambda w: (frequency.get(w, 0), w)))}
    need = {label: math.ceil(least * len(own)) for label, own in sets.items()}
    prefix = {label: sorted(own, key=order.get)[: len(own) - need[label] + 1] for label, own in sets.items()}
    rare = "|".join(sorted({word for own in prefix.values() for word in own}))
    # Notices are wrapped over lines; a paragraph ends at a line without words.
    paragraphs = docs.where(F.col("text").rlike(rf"(?i)(?<!{WORD})({rare})(?!{WORD})")).select(
        "doc", F.explode(F.split("text", rf"\n{BREAK}*\n")).alias("paragraph")
    )
    # The templates' words in a paragraph, rarest first, as numbers of their order.
    ranks = F.create_map(*[F.lit(x) for word, k in order.items() for x in (word, k)])
    own = F.array_sort(F.transform(F.array_intersect(words_of(F.col("paragraph")), known), lambda w: ranks[w]))
    paragraphs = paragraphs.select("doc", "paragraph", F.explode(F.array(own)).alias("own")).where(F.size("own") >= min(need.values()))
    starts = [
        (order[word], label, place, len(sets[label]), need[label], sorted(order[w] for w in sets[label]), sets[label], SPREAD * len(re.findall(r"[0-9a-z]+", templates[label].lower())))
        for label, ws in prefix.items()
        for place, word in enumerate(ws)
    ]
    index = docs.sparkSession.createDataFrame(
        starts, "rank int, label string, place int, size int, need int, words array<int>, spelled array<string>, spread int"
    )
    common = F.array_intersect("own", "words")
    pairs = (
        paragraphs.select("doc", "paragraph", "own", F.posexplode("own").alias("at", "rank"))
        .join(F.broadcast(index), "rank")
        .where(F.least(F.size("own") - F.col("at"), F.col("size") - F.col("place")) + F.least("at", "place") >= F.col("need"))
        # A paragraph meets a template once, at the rarest word they share.
        .where((F.size(common) >= F.col("need")) & (F.get(common, F.lit(0)) == F.col("rank")))
    )
    # Generators keep the words and their places from being worked out again for each place.
    spelled = pairs.select("doc", "label", "size", "spelled", "spread", F.explode(F.array(words_of(F.col("paragraph")))).alias("all"))
    places = F.filter(F.sequence(F.lit(1), F.size("all")), lambda i: F.array_contains("spelled", F.get("all", i - 1)))
    close = F.transform(places, lambda i: F.size(F.array_intersect(F.slice("all", i, F.col("spread")), "spelled")))
    share = F.array_max(close) / F.col("size")
    return spelled.select("doc", "label", share.alias("share")).where(F.col("share") >= least).groupBy("doc", "label").agg(F.max("share").alias("share"))


def scan(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Licenses that each document names.

    Returns ``doc_id``, the number of words, the number of phrases with the
    first word of the first and of the last one (from 0, else null), their
    labels, these with the labels of templates found, and as ``score`` the
    largest share of a template in one place, 1 where a phrase was found and 0
    where nothing was. Null texts are empty. Rows that repeat a ``doc_id``, or
    lack one, are told apart by their text. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    docs = docs.withColumn("doc", F.struct("doc_id", F.xxhash64("text").alias("content")))
    notices = _notices(docs, templates, least).groupBy("doc").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    spelled = "|".join(rf"{f'{BREAK}+'.join(phrase.split())}" for phrase in phrases)
    named = F.col("text").rlike(rf"(?i)(?<!{WORD})({spelled})(?!{WORD})")
    none = F.array().cast("array<struct<place:bigint,label:string>>")
    places = F.concat(*[_places_of(F.col("words"), phrase, label) for phrase, label in phrases.items()])
    found = stored(
        docs.select(
            "doc_id",
            "doc",
            F.regexp_count("text", F.lit(f"{WORD}+")).cast("long").alias("n_words"),
            F.when(named, words_of(F.col("text"))).alias("words"),
        ).select("doc_id", "doc", "n_words", F.when(F.col("words").isNotNull(), places).otherwise(none).alias("places")),
        "license-phrases",
    )
    base = F.array_distinct(F.col("places.label"))
    return found.join(notices, "doc", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.place").alias("first_word"),
        F.array_max("places.place").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
