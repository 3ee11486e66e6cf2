"""Find license notices in texts, word for word and by similarity.

Exact phrases are counted wherever their words stand consecutively.  On top of
that, texts are compared with license notices by a set-similarity join: a notice is
found where as many consecutive words as it has hold at least ``CONTAINMENT`` of its distinct
words, among them all that tell it from similar notices, and none that belong to another.

Texts with a telling word are cut into overlapping blocks, so that every such place
lies whole in one.  Notice words are ordered by how many blocks
hold them.  A block that matches must hold one of the notice's rarest words (its prefix), so only
those are joined; blocks with too few words and those whose first shared prefix word leaves too
few to come are dropped before the places in them are compared.

Words are ASCII letters and digits, with A-Z in lower case, and everything beyond
ASCII.  Null and empty texts have no words and no labels.  Each of several equal
rows is labelled by itself.  Everything runs on built-in functions.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import written

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}



@dataclass(frozen=True)
class Notice:
    """A notice as it stands in files and on pages; ``telling`` words must be there, ``foreign`` ones must not."""

    label: str
    text: str
    telling: str
    foreign: str = ""


NOTICES = (
    Notice("mit", "Released under the MIT License", "mit"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "hereby charge"),
    Notice("apache-2", "Licensed under the Apache License, Version 2.0", "apache 2"),
    Notice("gpl-3", "Licensed under the GNU General Public License, version 3", "gnu 3", "lesser affero"),
    Notice("gpl-3", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3", "gnu 3", "lesser affero"),
    Notice("gpl-2", "Licensed under the GNU General Public License, version 2", "gnu 2", "lesser affero"),
    Notice("gpl-2", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2", "gnu 2", "lesser affero"),
    Notice("lgpl-3", "Licensed under the GNU Lesser General Public License, version 3", "gnu lesser 3"),
    Notice("agpl-3", "Licensed under the GNU Affero General Public License, version 3", "gnu affero 3"),
    Notice("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla 2"),
    Notice("bsd", "Use of this source code is governed by a BSD-style license", "bsd"),
    Notice("bsd", "Released under the BSD License", "bsd"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "redistribution binary"),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc nc"),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc sa"),
    Notice("cc-by", "Licensed under CC BY 4.0", "cc by", "nc sa nd"),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", "creative attribution", "noncommercial sharealike noderivatives"),
    Notice("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "creative noncommercial"),
    Notice("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "creative sharealike"),
    Notice("cc0", "To the extent possible under law, the author has waived all copyright and related rights to this work", "waived copyright"),
)
CONTAINMENT = 0.8

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced_words(text: Column) -> Column:
    """The words of a text, each between two blanks of its own; empty without words."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = F.trim(F.regexp_replace(lower, _SEPARATORS, "  "))
    return F.when(F.length(words) > 0, F.concat(F.lit(" "), words, F.lit(" "))).otherwise("")


def _between(phrase: str) -> str:
    return "".join(f" {w} " for w in phrase.split())


def _places(words: Column, phrase: str) -> Column:
    return (F.length(words) - F.length(F.replace(words, F.lit(_between(phrase)), F.lit("")))) / len(_between(phrase))


def _count(words: Column) -> Column:
    """Number of words: each pair of neighbours has two blanks between them."""
    return F.when(F.length(words) == 0, 0).otherwise((F.length(words) - F.length(F.replace(words, F.lit("  "), F.lit("")))) / 2 + 1).cast("long")


def phrase_columns(words: Column, phrases: dict[str, str] = PHRASES) -> dict[str, Column]:
    """Places of the phrases in ``words`` (from ``spaced_words``), and their labels.

    A phrase may not overlap with itself.
    """
    firsts, lasts, labels, total = [], [], [], F.lit(0)
    for phrase, label in phrases.items():
        own, there = _between(phrase), F.contains(words, F.lit(_between(phrase)))
        before, after = F.substring_index(words, own, 1), F.substring_index(words, own, -1)
        firsts.append(F.when(there, _count(before)))
        lasts.append(F.when(there, _count(words) - _count(after) - len(phrase.split())))
        labels.append(F.when(there, F.lit(label)))
        total = total + F.when(there, _places(words, phrase)).otherwise(0)
    return {
        "n_words": _count(words), "n_base": total.cast("long"), "first_word": F.least(*firsts), "last_word": F.greatest(*lasts),
        "base_labels": F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))),
    }


def _notice_words(notice: str) -> list[str]:
    return re.sub(_SEPARATORS, " ", notice.lower()).split()


def _needed(words: int, containment: float) -> int:
    return math.ceil(containment * words - 1e-9)


def _strings(values: Iterable[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def notice_blocks(words: Column, notices: Sequence[Notice] = NOTICES) -> Column:
    """Blocks of ``words`` (from ``spaced_words``) that hold all telling words of a notice, as ``block`` and ``words``; null if there is none.

    Each block reaches half into the next, and half of one is as long as the longest notice.
    """
    half = max(len(_notice_words(n.text)) for n in notices)
    telling = sorted({n.telling for n in notices})
    # Plain searches are many times faster than a pattern of alternatives, and most texts end here.
    first = reduce(or_, (F.contains(words, F.lit(f" {w} ")) for w in sorted({t.split()[0] for t in telling})))
    tells = lambda x: reduce(or_, (reduce(and_, (F.array_contains(x["words"], w) for w in t.split())) for t in telling))

    def cut(every: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(every) - 1) / half).cast("int"))
        return F.filter(F.transform(numbers, lambda k: F.struct(k.alias("block"), F.slice(every, k * half + 1, F.lit(2 * half)).alias("words"))), tells)

    # As the element of an array the text is split once, not once for each of its blocks.
    return F.when(first, F.transform(F.array(F.split(F.trim(words), "  ")), cut)[0])


def _containment(words: Column, notice: Column, length: Column, telling: Column, foreign: Column) -> Column:
    """The most distinct notice words in any ``length`` consecutive ``words`` with all ``telling`` and no ``foreign`` ones."""
    places = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1))), lambda k: F.slice(words, k, length))
    fits = lambda place: (F.size(F.array_except(telling, place)) == 0) & ~F.arrays_overlap(foreign, place)
    return F.coalesce(F.array_max(F.transform(places, lambda place: F.when(fits(place), F.size(F.array_intersect(notice, place))))), F.lit(0))


def notice_matches(blocks: DataFrame, notices: Sequence[Notice] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """``row``, ``block``, ``label`` and ``containment`` of every notice found in ``row``, ``block``, ``words``."""
    known = sorted(set().union(*(_notice_words(n.text) for n in notices)))
    blocks = blocks.withColumn("shared", F.array_intersect("words", _strings(known)))
    held = dict(blocks.select(F.explode("shared").alias("word")).groupBy("word").count().collect())  # notice words only
    rows = []  # one for each prefix word of each notice
    for number, notice in enumerate(notices):
        every = _notice_words(notice.text)
        words = sorted(set(every), key=lambda w: (held.get(w, 0), w))
        needed = _needed(len(words), containment)
        rows += [
            F.struct(
                F.lit(word).alias("word"), F.lit(number).alias("number"), F.lit(notice.label).alias("label"), F.lit(k).alias("place"), F.lit(needed).alias("needed"), F.lit(len(every)).alias("length"),
                _strings(words).alias("notice"), _strings(notice.telling.split()).alias("telling"), _strings(notice.foreign.split()).alias("foreign"),
            )
            for k, word in enumerate(words[: len(words) - needed + 1])
        ]
    prefixes = blocks.sparkSession.range(1).select(F.inline(F.array(*rows)))
    pairs = blocks.withColumn("word", F.explode("shared")).join(F.broadcast(prefixes), "word")  # as many rows as the notices have prefix words
    # Only the first prefix word that both have counts; at most the words from there on can be common.
    earlier = F.arrays_overlap(F.slice("notice", F.lit(1), F.col("place")), "shared")
    pairs = pairs.where((F.size("notice") - F.col("place") >= F.col("needed")) & (F.size("shared") >= F.col("needed")) & ~earlier)
    common = _containment(*map(F.col, ("words", "notice", "length", "telling", "foreign")))
    found = pairs.select("row", "block", "label", "needed", common.alias("common"), F.size("notice").alias("size")).where("common >= needed")
    return found.groupBy("row", "block", "label").agg(F.max(F.col("common") / F.col("size")).alias("containment"))


def license_labels(docs: DataFrame) -> DataFrame:
    """For each document its words, exact phrases and license labels; ``score`` is 1 for an exact phrase, else the best containment."""
    spaced = docs.select("doc_id", spaced_words(F.coalesce("text", F.lit(""))).alias("words"))
    words = F.col("words")
    base = spaced.select(F.monotonically_increasing_id().alias("row"), "doc_id", notice_blocks(words).alias("blocks"), *[c.alias(n) for n, c in phrase_columns(words).items()])
    base = written(base, "license-phrases")
    blocks = base.select("row", F.inline("blocks"))
    similar = notice_matches(blocks).groupBy("row").agg(F.collect_set("label").alias("similar"), F.max("containment").alias("containment"))
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("similar", F.array().cast("array<string>"))))
    return base.join(similar, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.concat_ws(",", "base_labels").alias("base_labels"), F.concat_ws(",", labels).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
