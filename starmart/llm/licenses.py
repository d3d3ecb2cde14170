"""Licence scan: known licence sentences in a text, and the licences their order amounts to.

Texts are cut into sentences, sentences are normalised and looked up in a table of known licence
sentences.  What is found, in text order, is matched against rules: a rule is an ordered sequence of
sentence identifiers, and the longest rule that matches at a place wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sentences by identifier, as the licences and their usual notices write them.
SENTENCES = {
    "apache-2.0-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0-notice-long": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-title": "Apache License, Version 2.0",
    "mit-notice": "Released under the MIT License.",
    "mit-notice-licensed": "Licensed under the MIT License.",
    "mit-title": "The MIT License (MIT)",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "mit-condition": (
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "gpl-3.0-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-redistribute": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version."
    ),
    "gpl-2-redistribute": (
        "This program is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License, or (at your option) any later version."
    ),
    "bsd-conditions": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer."
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution."
    ),
    "bsd-endorse": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission."
    ),
    "mpl-2.0-notice": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ),
    "cc-by-nc-4.0-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-4.0-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-4.0-notice": "Licensed under CC BY-SA 4.0.",
    "cc0-notice": "This work is released under CC0 1.0.",
    "all-rights": "All rights reserved.",
}

# Ordered sentence identifiers and the licence they stand for.
RULES = (
    (("apache-2.0-notice-long", "apache-compliance", "apache-copy"), "Apache-2.0"),
    (("apache-2.0-notice-long", "apache-compliance"), "Apache-2.0"),
    (("apache-2.0-notice",), "Apache-2.0"),
    (("apache-title",), "Apache-2.0"),
    (("mit-title", "mit-grant", "mit-condition"), "MIT"),
    (("mit-grant", "mit-condition"), "MIT"),
    (("mit-notice",), "MIT"),
    (("mit-notice-licensed",), "MIT"),
    (("gpl-3.0-notice",), "GPL-3.0"),
    (("gpl-redistribute",), "GPL-3.0-or-later"),
    (("gpl-2-redistribute",), "GPL-2.0-or-later"),
    (("bsd-conditions", "bsd-source", "bsd-binary", "bsd-endorse"), "BSD-3-Clause"),
    (("bsd-conditions", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("mpl-2.0-notice",), "MPL-2.0"),
    (("cc-by-nc-4.0-notice",), "CC-BY-NC-4.0"),
    (("cc-by-4.0-notice",), "CC-BY-4.0"),
    (("cc-by-sa-4.0-notice",), "CC-BY-SA-4.0"),
    (("cc0-notice",), "CC0-1.0"),
    (("all-rights",), "all rights reserved"),
)

_WORDS = re.compile(r"[^\W_]+(?:[.\-+][^\W_]+)*")
# Every piece of a known sentence holds one of these; texts without them are passed over quickly.
_ANCHORS = re.compile(
    r"licen[sc]e|cc by|cc0|permi(?:t|ss)|copyright|redistribut|rights|free\W+software|2\.0", re.I
)
_SENTENCE_END = re.compile(r"[.;:!?]+[\"')\]]*(?=\s|$)|\n\s*\n")


def normalise(sentence: str) -> str:
    """Lower-case words with one space between; punctuation goes, but not inside versions."""
    return " ".join(_WORDS.findall(sentence.lower()))


def _pieces(sentence: str) -> tuple[str, ...]:
    """The normalised pieces that the sentence ends found in a text leave of a known sentence."""
    ends = [m.end() for m in _SENTENCE_END.finditer(sentence)]
    cut = (sentence[a:b] for a, b in zip([0, *ends], [*ends, len(sentence)], strict=True))
    return tuple(piece for piece in map(normalise, cut) if piece)


_KNOWN = {_pieces(sentence): name for name, sentence in SENTENCES.items()}
_LONGEST = max(map(len, _KNOWN))
_PIECES = {piece for pieces in _KNOWN for piece in pieces}
_BY_FIRST = {
    first: sorted((rule for rule in RULES if rule[0][0] == first), key=lambda r: -len(r[0]))
    for first in {rule[0][0] for rule in RULES}
}


class Found(NamedTuple):
    """A licence and the code points of the text that say so."""

    license: str
    start: int
    end: int


def _known_pieces(text: str) -> list[tuple[str, int, int]]:
    """Pieces of known licence sentences in text order, with their places.

    A piece starts after the previous sentence end or at the start of a line, and may run over
    several lines, as notices in source files do.  A line may also be a piece without a full stop.
    """
    found, at = [], 0
    ends = [m.end() for m in _SENTENCE_END.finditer(text)]
    for end in [*ends, len(text)]:
        sentence = text[at:end]
        if _ANCHORS.search(sentence):
            starts = [0, *(m.end() for m in re.finditer("\n", sentence))]
            for start, after in zip(starts, [*starts[1:], len(sentence)], strict=True):
                if (whole := normalise(sentence[start:])) in _PIECES:
                    found.append((whole, at + start, end))
                    break
                if (line := normalise(sentence[start:after])) in _PIECES:
                    found.append((line, at + start, at + after))
        at = end
    return found


def known_sentences(text: str) -> list[tuple[str, int, int]]:
    """Identifiers of the known licence sentences in text order, with their places.

    Some known sentences hold marks that end a sentence, as in "free software; you can"; their
    pieces must follow one another without anything between.
    """
    found, at = [], 0
    if not _ANCHORS.search(text):
        return found
    pieces = _known_pieces(text)
    while at < len(pieces):
        run = 1
        while run < _LONGEST and at + run < len(pieces) and (
            pieces[at + run - 1][2] == pieces[at + run][1]
        ):
            run += 1
        while run and not (name := _KNOWN.get(tuple(p[0] for p in pieces[at : at + run]))):
            run -= 1
        if run:
            found.append((name, pieces[at][1], pieces[at + run - 1][2]))
        at += run or 1
    return found


def find_licenses(text: str | None) -> list[Found]:
    """Licences that a text states, in order; a null text states none."""
    sentences = known_sentences(text or "")
    names = tuple(name for name, _, _ in sentences)
    found, at = [], 0
    while at < len(names):
        for sequence, license_name in _BY_FIRST.get(names[at], ()):
            if names[at : at + len(sequence)] == sequence:
                last = at + len(sequence) - 1
                found.append(Found(license_name, sentences[at][1], sentences[last][2]))
                at = last
                break
        at += 1
    return found


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every licence statement in the documents: the id, ``license``, ``start`` and ``end``.

    ``start`` and ``end`` are code points of the text.  Texts without a known licence, null and
    empty ones included, give no row; repeated rows repeat their results.  Other columns are not
    read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [
                (row, *found)
                for row, text in enumerate(batch.column(1))
                for found in find_licenses(text.as_py())
            ]
            if hits:
                rows, names, starts, ends = zip(*hits, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows)),
                        pa.array(names),
                        pa.array(starts, pa.int64()),
                        pa.array(ends, pa.int64()),
                    ],
                    names=["id", "license", "start", "end"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    done = rows.mapInArrow(scan, f"id {kind}, license string, start long, end long")
    return done.withColumnRenamed("id", id_col)
