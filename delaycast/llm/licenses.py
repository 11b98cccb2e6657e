"""Find licence notices in documents by MinHash over overlapping text windows.

Templates are grouped by length.  For each group, texts are cut into windows
twice as long as the templates, overlapping by half, so that every notice lies
whole in some window.  A window that shares any of its minimum hashes with a
template is a candidate; the template's exact shingle containment around the
window decides.  Many notices differ in a word or two only, so the words that
name licence and version must be there as well.  Each minimum hash is a band of its own.  A window has less than
four times a template's shingles, so its similarity to a template of which it
holds ``CONTAINED`` is 0.19 at least, and all ``HASHES`` bands miss such a window
with a chance below 1 in 4,000 (whole notices: 1 in 90,000).
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .corpus import text_slices
from .shingles import byte_map, mix, shingle

WORDS = 5
CONTAINED = 0.8
HASHES = 40

_GNU = "free software: you can redistribute it and/or modify it under the terms of the {{{0}}} as published by the Free Software Foundation"


def _gnu(name: str, version: str, subject: str = "This program") -> tuple[str, ...]:
    """The usual notices of a GNU licence; ``version`` ends with the word after the number in a file header."""
    number = version.removesuffix(" of")
    return (f"This work is licensed under the {{{name}}}, {{version {number}}}.", f"Licensed under the {{{name}}}, {{version {number}}}.",
            f"{subject} is {_GNU.format(name)}, either {{version {version}}} the License",
            f"{subject} is {_GNU.format(f'{name}}} {{version {number}')}")


def _creative_commons(code: str, name: str) -> dict[str, tuple[str, ...]]:
    return {f"CC-{code}-{version}": (f"Licensed under CC {code} {version}.",
                                     f"licensed under a Creative Commons {{{name} {version}}} {kind} License")
            for version, kind in (("4.0", "International"), ("3.0", "Unported"))}


#: Short notices as authors put them into files and pages.  Braces mark what names licence and version, up to ``WORDS`` words each.
NOTICES = {
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files (the \"Software\"), to deal in the Software without restriction"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Unless required by applicable law or agreed to in writing, software distributed under the License is"
                   " distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"),
    "GPL-3.0": _gnu("GNU General Public License", "3 of"),
    "GPL-2.0": _gnu("GNU General Public License", "2 of"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3 of", "This library"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "2.1 of", "This library"),
    "LGPL-2.0": _gnu("GNU Library General Public License", "2 of", "This library"),
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3 of"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the {Mozilla Public License}, {v. 2.0}.",
                "Licensed under the {Mozilla Public License}, {version 2.0}."),
    "EPL-2.0": ("made available under the terms of the {Eclipse Public License 2.0}",
                "made available under the terms of the {Eclipse Public License v2.0}"),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
            " following conditions are met",),
    "ISC": ("Released under the ISC License.", "Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
            " {granted, provided that} the above copyright notice and this permission notice appear in all copies"),
    "0BSD": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
             " {granted. THE SOFTWARE} IS PROVIDED \"AS IS\"",),
    "Zlib": ("Permission is granted to anyone to use this software for any purpose, including commercial applications, and to"
             " alter it and redistribute it freely",),
    "BSL-1.0": ("Distributed under the {Boost Software License}, {Version 1.0}.",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    **_creative_commons("BY", "Attribution"),
    **_creative_commons("BY-SA", "Attribution-ShareAlike"),
    **_creative_commons("BY-ND", "Attribution-NoDerivatives"),
    **_creative_commons("BY-NC", "Attribution-NonCommercial"),
    **_creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    **_creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}

_TABLE = byte_map(bytes(set(range(33, 127)) - set(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")))
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)  # permute hashes that are already even


def _shingles(texts: pa.Array):
    for rows, data, offsets in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
        found = shingle(data, offsets, WORDS, _TABLE)
        yield found.hashes, found.offsets, found.words


@dataclass
class _Template:
    licence: str
    own: np.ndarray  # its shingles, sorted
    order: np.ndarray  # their places in the template; -1 for repeated ones
    named: list[np.ndarray]  # of each of these groups of shingles one must be there

    def parts(self, hashes: np.ndarray):
        """Places in ``hashes`` of each occurrence that holds enough of the template, and the share held."""
        place = np.minimum(np.searchsorted(self.own, hashes), len(self.own) - 1)
        hits = np.flatnonzero(self.own[place] == hashes)
        order = self.order[place[hits]]
        once = np.flatnonzero(order >= 0)
        again = once[1:][np.diff(order[once]) <= (1 - len(self.own)) / 2]  # back to the beginning: the next notice
        for part in np.split(hits, np.union1d(again, np.flatnonzero(np.diff(hits) > 2 * len(self.own)) + 1)):
            share = len(np.unique(hashes[part])) / len(self.own)
            if share >= CONTAINED and all(np.isin(group, hashes[part]).any() for group in self.named):
                yield part, share


class _Templates:
    """Templates of one length class, with windows of two blocks of ``block`` shingles."""

    def __init__(self, block: int, templates: list[_Template]):
        self.block, self.templates = block, templates
        self.minima = np.array([[(each.own * factor).min() for each in templates] for factor in _FACTORS])
        self.endings = np.zeros((HASHES, 1 << 16), bool)  # the last 16 bits of the minima, to pass over most windows
        for endings, minima in zip(self.endings, self.minima):
            endings[minima & np.uint64(0xFFFF)] = True


class _Windows:
    """The windows of one length class over some texts."""

    def __init__(self, templates: _Templates, offsets: np.ndarray):
        self.templates, self.offsets, block = templates, offsets, templates.block
        counts = -(-np.diff(offsets) // block)
        at = np.concatenate([[0], np.cumsum(counts)])
        self.starts = np.repeat(offsets[:-1] - at[:-1] * block, counts) + np.arange(at[-1]) * block
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.last = np.flatnonzero(np.append(self.text[1:] != self.text[:-1], True))
        self.alike = np.zeros((len(templates.templates), len(self.starts)), bool)

    def compare(self, number: int, values: np.ndarray) -> None:
        """Note windows whose least value is that of a template under hash ``number``."""
        least = np.minimum.reduceat(values, self.starts) if self.templates.block > 1 else values
        window = np.append(np.minimum(least[:-1], least[1:]), least[-1])
        window[self.last] = least[self.last]
        maybe = np.flatnonzero(self.templates.endings[number][window.astype(np.uint16)])
        template, at = np.nonzero(self.templates.minima[number][:, None] == window[maybe])
        self.alike[template, maybe[at]] = True

    def candidates(self):
        """Template, text, and the range of shingles around each window that is alike."""
        block, offsets = self.templates.block, self.offsets
        for template, window in zip(*np.nonzero(self.alike)):
            own, start = self.text[window], self.starts[window]
            yield self.templates.templates[template], own, max(offsets[own], start - block), min(offsets[own + 1], start + 3 * block)


def _length_classes(notices: Mapping[str, tuple[str, ...]]) -> list[_Templates]:
    groups: dict[int, list[_Template]] = {}
    for licence, texts in notices.items():
        for text in texts:
            hashes = next(_shingles(pa.array([text])))[0]
            count = lambda part: len(re.findall(r"[0-9A-Za-z\u0080-\U0010ffff]+", part))
            named = [hashes[max(0, count(text[:x.end()]) - WORDS):count(text[:x.start()]) + 1] for x in re.finditer(r"\{[^}]*\}", text)]
            own, order, times = np.unique(hashes, return_index=True, return_counts=True)
            groups.setdefault(1 << int(len(own) - 1).bit_length(), []).append(_Template(licence, own, np.where(times == 1, order, -1), named))
    return [_Templates(block, templates) for block, templates in sorted(groups.items())]


def _best(found: list[tuple]) -> list[tuple]:
    """Of matches that share words of the text, the best; in text order."""
    taken: set[int] = set()
    kept = []
    for share, _, first, licence, last, places in sorted(found, key=lambda x: (-x[0], -x[1], x[2], x[3])):
        if taken.isdisjoint(places):
            taken.update(places)
            kept.append((first, licence, last, share))
    return sorted(kept)


def licences_in(text: Column, notices: Mapping[str, tuple[str, ...]] = NOTICES) -> Column:
    """Licence notices in each whole text, as an array of structs in text order.

    Each has ``licence``, ``first_word`` and ``last_word`` (places of the matched
    part among the text's words, from 0) and ``containment``, the share of the
    template's ``WORDS``-word shingles found there, at least ``CONTAINED``.  Case
    and punctuation don't matter.  Repeated notices are all listed; of several
    templates that match the same words, the best match is.  Parts of a template
    in braces must be in the text unchanged.  Null, empty and unmatched texts get
    an empty array.
    """
    classes = _length_classes(notices)
    kind = pa.struct([("licence", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("containment", pa.float64())])

    @F.arrow_udf("array<struct<licence string, first_word long, last_word long, containment double>>")
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for hashes, offsets, words in _shingles(texts):
            found: list[list[tuple]] = [[] for _ in words]
            windows = [_Windows(templates, offsets) for templates in classes] if len(hashes) else []
            for number, factor in enumerate(_FACTORS if windows else ()):
                values = hashes * factor
                for each in windows:
                    each.compare(number, values)
            for each in windows:
                for template, row, start, stop in each.candidates():
                    for part, share in template.parts(hashes[start:stop]):
                        places = (part + (start - offsets[row])).tolist()
                        last = min(places[-1] + WORDS, int(words[row])) - 1
                        found[row].append((share, len(places), places[0], template.licence, last, places))
            out += [[{"licence": licence, "first_word": first, "last_word": last, "containment": share}
                     for first, licence, last, share in _best(x)] for x in found]
        return pa.array(out, pa.list_(kind))

    return scan(text)
