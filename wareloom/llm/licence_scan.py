"""Finding licence names and notices by their rarest words.

The words of all templates form a small positional index.  In a text only the
places of each template's rarest words are looked at; each says where the
template would have to begin, and beginnings that enough rare words agree on
are compared word by word.  A notice also has phrases that must stand there
exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.llm.hashing import xxh64
from wareloom.llm.words import LETTERS_DIGITS, chunks, find_words


@dataclass(frozen=True)
class Template:
    """A run of lower-case words that points to ``label``.  ``phrases`` are
    parts of it that must stand word for word; ``similarity`` is the share of
    the words, weighted by rarity, that must stand in place."""

    label: str
    text: str
    phrases: tuple[str, ...] = ()
    similarity: float = 0.8


#: Names that are matched in full.
NAMES = (
    Template("mit", "mit license", similarity=1.0),
    Template("apache", "apache license", similarity=1.0),
    Template("gpl", "general public license", similarity=1.0),
)

#: Opening words of common notices, and names beyond those above.
NOTICES = (
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction",
        ("permission is hereby granted free of charge", "without restriction"),
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
        ("except in compliance with the license",),
    ),
    Template(
        "gpl",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by"
        " the free software foundation",
        ("gnu general public license",),
    ),
    Template(
        "lgpl",
        "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published"
        " by the free software foundation",
        ("gnu lesser general public license",),
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the"
        " following conditions are met",
        ("redistribution and use in source and binary forms",),
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
        " granted provided that the above copyright notice and this permission notice appear in all copies",
        ("permission to use copy modify", "with or without fee is hereby granted"),
    ),
    Template(
        "mpl",
        "this source code form is subject to the terms of the mozilla public license",
        ("mozilla public license",),
    ),
    Template(
        "boost",
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and"
        " accompanying documentation covered by this license",
        ("any person or organization obtaining a copy",),
    ),
    Template(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        ("free and unencumbered software",),
    ),
    Template("cc-by-nc", "licensed under cc by nc", ("cc by nc",), 0.9),
    Template("mpl", "mozilla public license", similarity=1.0),
)

#: Further names that are matched in full: label and wordings.
OTHER_NAMES = {
    "agpl": ("gnu affero general public license", "gnu agpl"),
    "boost": ("boost software license",),
    "bsd": ("bsd license", "bsd 2 clause license", "bsd 3 clause license", "bsd 2 clause", "bsd 3 clause"),
    "cc-by": ("creative commons attribution 4 0", "creative commons attribution 3 0", "cc by 4 0", "cc by 3 0"),
    "cc-by-nc": (
        "creative commons attribution noncommercial", "creative commons attribution non commercial", "cc by nc 4 0", "cc by nc 3 0",
    ),
    "cc-by-nc-sa": ("cc by nc sa", "creative commons attribution noncommercial sharealike"),
    "cc-by-nd": ("cc by nd", "creative commons attribution noderivatives", "creative commons attribution noderivs"),
    "cc-by-sa": ("cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike"),
    "cc0": ("cc0 1 0", "creative commons zero"),
    "epl": ("eclipse public license",),
    "gpl": ("gnu gpl", "gpl v2", "gpl v3", "gplv2", "gplv3"),
    "isc": ("isc license",),
    "lgpl": ("gnu lesser general public license", "gnu library general public license", "gnu lgpl"),
    "zlib": ("zlib license",),
}

#: What follows "SPDX-License-Identifier:" for each label, as words.
SPDX_IDENTIFIERS = {
    "agpl": ("agpl 3 0",),
    "apache": ("apache 2 0",),
    "boost": ("bsl 1 0",),
    "bsd": ("bsd 2 clause", "bsd 3 clause"),
    "cc-by": ("cc by 4 0", "cc by 3 0"),
    "cc-by-nc": ("cc by nc 4 0", "cc by nc 3 0"),
    "cc-by-nc-sa": ("cc by nc sa 4 0", "cc by nc sa 3 0"),
    "cc-by-nd": ("cc by nd 4 0", "cc by nd 3 0"),
    "cc-by-sa": ("cc by sa 4 0", "cc by sa 3 0"),
    "cc0": ("cc0 1 0",),
    "epl": ("epl 1 0", "epl 2 0"),
    "gpl": ("gpl 2 0", "gpl 3 0"),
    "isc": ("isc",),
    "lgpl": ("lgpl 2 1", "lgpl 3 0"),
    "mit": ("mit",),
    "mpl": ("mpl 2 0",),
    "unlicense": ("unlicense",),
    "zlib": ("zlib",),
}

TEMPLATES = (
    NAMES
    + NOTICES
    + tuple(Template(label, text, similarity=1.0) for label, texts in OTHER_NAMES.items() for text in texts)
    + tuple(
        Template(label, f"spdx license identifier {text}", similarity=1.0) for label, texts in SPDX_IDENTIFIERS.items() for text in texts
    )
)


class RareWordIndex:
    """Positional postings of all template words, with the rarest of each."""

    def __init__(self, templates: Sequence[Template], rare: int = 4):
        self.templates = templates
        split = [t.text.split() for t in templates]
        spread = Counter(w for words in split for w in set(words))
        vocabulary = sorted(spread)
        raw = [w.encode() for w in vocabulary]
        ends = np.cumsum([len(w) for w in raw])
        hashes = xxh64(np.frombuffer(b"".join(raw), np.uint8), ends - [len(w) for w in raw], ends)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], order
        number = {w: i for i, w in enumerate(vocabulary)}
        self.words = [np.array([number[w] for w in words]) for words in split]
        self.weights = [np.array([log(1 + len(templates) / spread[w]) for w in words]) for words in split]
        # places of the rarest words, and of the words of phrases, in each template
        self.rarest = [np.argsort(-w, kind="stable")[:rare] for w in self.weights]
        self.fixed = []
        for t, words in zip(templates, split):
            places: list[int] = []
            for phrase in t.phrases:
                p = phrase.split()
                at = next(i for i in range(len(words)) if words[i : i + len(p)] == p)
                places += range(at, at + len(p))
            self.fixed.append(np.array(sorted(set(places)), np.int64))

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hashed word in the index, or -1."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.ids[at], -1)

    def postings(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of all indexed words, word by word, and where each word's
        places begin."""
        places = np.flatnonzero(known >= 0)
        places = places[np.argsort(known[places], kind="stable")]
        return places, np.searchsorted(known[places], np.arange(len(self.hashes) + 1))

    def places(self, known: np.ndarray, postings: tuple[np.ndarray, np.ndarray], k: int, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where template ``k`` begins and how similar each place is; a place
        must not run past ``last``, the last word of the text it is in."""
        words, weights = self.words[k], self.weights[k]
        at, begin = postings
        votes = np.concatenate([at[begin[words[r]] : begin[words[r] + 1]] - r for r in self.rarest[k]])
        start, agreed = np.unique(votes, return_counts=True)
        start = start[(start >= 0) & (2 * agreed >= len(self.rarest[k]))]
        inside = start + len(words) - 1 < len(known)
        start = start[inside]
        start = start[start + len(words) - 1 <= last[start]]
        same = known[start[:, None] + np.arange(len(words))] == words
        similarity = same @ weights / weights.sum()
        good = (similarity >= self.templates[k].similarity - 1e-9) & same[:, self.fixed[k]].all(axis=1)
        return start[good], similarity[good]


PLACES = "array<struct<template:int,label:string,word:bigint,similarity:double>>"


def scan(docs: DataFrame, templates: Sequence[Template] = TEMPLATES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``n_words``, ``places``) per row of ``docs``.

    Words are runs of ASCII letters and digits and of characters beyond
    ASCII, A-Z lower-cased, numbered from 0 in each text.  ``places`` lists
    every place where a template stands, by its number in ``templates``, the
    first word it covers and its similarity.  NULL and empty texts have no
    words and no places; texts may have any length, repeated rows are scanned one
    by one, other columns are ignored, and an empty table gives no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RareWordIndex(templates)
        kind = pa.list_(
            pa.struct([("template", pa.int32()), ("label", pa.string()), ("word", pa.int64()), ("similarity", pa.float64())])
        )
        for batch in batches:
            for part in chunks(batch, "text"):
                words = find_words(part.column("text"), LETTERS_DIGITS, lower=True)
                counts = words.counts()
                # a word as long as none in the index needs no hash
                known = np.full(len(words.start), -1)
                short = np.flatnonzero(words.end - words.start <= max(len(w) for t in templates for w in t.text.split()))
                known[short] = index.known(xxh64(words.data, words.start[short], words.end[short]))
                last = np.repeat(words.first[1:] - 1, counts)
                postings = index.postings(known)
                found: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for k, template in enumerate(templates):
                    start, similarity = index.places(known, postings, k, last)
                    owner = np.searchsorted(words.first, start, side="right") - 1
                    for t, s, v in zip(owner.tolist(), start.tolist(), similarity.tolist()):
                        place = {"template": k, "label": template.label, "word": s - int(words.first[t]), "similarity": min(v, 1.0)}
                        found[t].append(place)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(counts), pa.array(found, kind)], ["id", "n_words", "places"]
                )

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_words long, places {PLACES}").withColumnRenamed("id", key)
