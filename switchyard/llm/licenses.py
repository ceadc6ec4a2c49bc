"""Licence statements in texts, by Dice coefficient with licence templates over word bigrams."""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.llm.quality_rules import bind

LEAST_DICE = 0.8

# The wording by which each licence is commonly declared, or its standard notice.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]

GNU_NOTICE = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published by "
              "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
# Longer notices and whole licences, which run over many lines.
PASSAGES = [
    ("GPL-2.0", GNU_NOTICE.format("General Public", "2")),
    ("GPL-3.0", GNU_NOTICE.format("General Public", "3")),
    ("LGPL-2.1", GNU_NOTICE.format("Lesser General Public", "2.1")),
    ("LGPL-3.0", GNU_NOTICE.format("Lesser General Public", "3")),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    *((path.stem, path.read_text(encoding="utf-8")) for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))),
]
# A template moves over a text in steps of this share of its length, or word by word if it is short.
STEPS = 32


def bigrams_of(text: str) -> list[str]:
    """The distinct word pairs of a template, normalised like the texts."""
    words = "".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split()
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:], strict=False)))


def _words(text: str) -> str:
    return f"split(trim(regexp_replace(lower({text}), '[^a-z0-9]+', ' ')), ' ')"


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body``, in which ``name`` stands for ``value``, computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def passages(templates: list[tuple[str, str]], least: float) -> Column:
    """An array of (license, dice, line): the closest stretch of the column ``text`` for each licence, across line breaks.

    Only bigrams that occur in a template are looked at. A stretch as long as the
    template can be close enough only if it holds ``least / (2 - least)`` of the
    template's bigrams, so most texts are compared with none. Where stretches of
    several licences overlap, the one that shares most with its template counts.
    """
    known, tried = set(), []
    for order, (name, text) in enumerate(templates):
        grams = bigrams_of(text)
        if not grams:
            continue
        known.update(grams)
        length = len("".join(c if c.isascii() and c.isalnum() else " " for c in text).split()) - 1
        needed, step = math.ceil(least / (2 - least) * len(grams)), max(1, length // STEPS)
        own = ", ".join(f"'{g}'" for g in grams)
        near = (f"filter(zip_with(slice(p, 1, size(p) - {needed - 1}), slice(p, {needed}, size(p)), (a, z) -> "
                f"if(z.i - a.i < {length}, named_struct('s', a.i div {step} * {step}, 'k', a.k), null)), a -> a is not null)")
        # Hits are in order, so the same start comes only in a row, and those of one stretch lie side by side.
        starts = _let("q", near, "filter(q, (a, n) -> n = 0 or a.s != get(q, n - 1).s)")
        beside = f"slice(p, greatest(1, a.k - {step - 2}), {length + step})"
        shared = f"size(array_distinct(transform(filter({beside}, x -> x.i >= a.s and x.i < a.s + {length}), x -> x.g)))"
        size = f"size(array_distinct(slice(grams, cast(a.s + 1 as int), {length})))"
        scored = _let("n", shared, f"named_struct('dice', 2D * n / ({size} + {len(grams)}), 'shared', n, 'order', {-order}, 'license', '{name}', 'at', a.s, 'length', {length})")
        best = f"if(size(p) < {needed}, null, array_max(transform({starts}, a -> {scored})))"
        placed = f"transform(filter(hits, x -> x.g in ({own})), (x, k) -> named_struct('i', x.i, 'g', x.g, 'k', k))"
        tried.append(f"if(size(hits) < {needed}, null, {_let('p', placed, best)})")
    everything = ", ".join(f"'{g}'" for g in sorted(known))
    hits = f"filter(transform(grams, (g, i) -> if(g in ({everything}), named_struct('i', i, 'g', g), null)), x -> x is not null)"
    better = "(o.shared > m.shared or o.shared = m.shared and (o.dice > m.dice or o.dice = m.dice and o.order > m.order))"
    # Of one licence only the best stretch is told, of overlapping ones only that with most in common.
    chosen = f"filter(found, m -> not exists(found, o -> {better} and (o.license = m.license or o.at < m.at + m.length and m.at < o.at + o.length)))"
    told = f"transform({chosen}, m -> named_struct('license', m.license, 'dice', m.dice, 'line', array_join(slice(words, cast(m.at + 1 as int), m.length + 1), ' ')))"
    found = _let("found", f"filter(array({', '.join(tried)}), m -> m.dice >= {least}D)", told)
    grams = "zip_with(words, slice(words, 2, size(words)), (a, b) -> concat_ws(' ', a, b))"
    return F.expr(_let("words", _words("coalesce(text, '')"), _let("grams", grams, _let("hits", hits, found))))


def license_scan(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_DICE) -> DataFrame:
    """``documents`` with ``licenses``: an array of (license, dice, line), one entry for each line of the text that
    states a licence, in order, and then one for each other licence that a stretch of the text states: within a
    longer line, or over several. Its line is that stretch in lower case, without punctuation.

    Lines are lower-cased and stripped of all but ASCII letters and digits. Two
    bigram sets of sizes a and b can reach a Dice coefficient d only if
    ``a >= b * d / (2 - d)`` and the reverse, so a line is compared only with
    templates of a fitting size, and most lines with none. The best template of a line
    is reported, the first listed among equals. A text without licences,
    null or empty, has an empty array.
    """
    sized = [(name, bigrams_of(text)) for name, text in templates]
    sized = [(name, grams) for name, grams in sized if grams]
    known = sorted({g for _, grams in sized for g in grams})
    smallest, largest = min(len(g) for _, g in sized), max(len(g) for _, g in sized)
    bound = least / (2 - least)

    def best(grams: Column) -> Column:
        size = F.size(grams)

        def compared(shared: Column) -> Column:
            found = []
            for order, (name, template) in enumerate(sized):
                b = len(template)
                dice = 2.0 * F.size(F.array_intersect(shared, F.array(*map(F.lit, template)))) / (size + b)
                fits = (size >= b * bound) & (size <= b / bound) & (2 * F.size(shared) >= least * (size + b))
                found.append(F.when(fits, F.struct(dice.alias("dice"), F.lit(-order).alias("order"), F.lit(name).alias("license"))))
            return F.array_max(F.array(*found))

        return bind(F.filter(grams, lambda g: g.isin(known)), compared)

    def pairs(words: Column) -> Column:
        near = F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
        return F.array_distinct(near)

    # A line with more words than this has more bigrams than any template allows, unless they repeat; it is measured all the same.
    def matched(line: Column) -> Column:
        words = F.split(F.trim(F.regexp_replace(F.lower(line), "[^a-z0-9]+", " ")), " ")
        found = bind(words, lambda w: F.when(F.size(w) > smallest * bound, bind(pairs(w), lambda g: F.when(F.size(g) <= largest / bound, best(g)))))
        return bind(found, lambda m: F.when(m["dice"] >= least, F.struct(m["license"].alias("license"), m["dice"].alias("dice"), line.alias("line"))))

    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\r?\n")
    stated = F.filter(F.transform(lines, matched), lambda m: m.isNotNull())
    wide = passages([*templates, *PASSAGES], least)
    return documents.withColumn("licenses", bind(stated, lambda own: F.concat(
        own, F.filter(wide, lambda m: ~F.array_contains(own["license"], m["license"])))))
