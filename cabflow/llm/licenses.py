"""Find licence notices in texts.

Full licence texts and the usual one-line notices and file headers are known by their
five-word runs.  A notice is found where a stretch of text, up to twice as long as the
notice, holds most of its runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cabflow.llm.words import LOOSE, blocks, bound_batches, flat_bytes, shingle_hashes, word_hashes
from cabflow.sources.tables import read_table

#: The most common short notice of some licences.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "Licensed under a Creative Commons Attribution 4.0 International License.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
_GNU_HEADER = (
    "{} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
    "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
_CC = "licensed under {} Creative Commons Attribution{} 4.0 International"
#: Other short notices and file headers, by licence. {} stands for words that differ, such as a name.
HEADERS = {
    "Apache-2.0": ["under the terms of the Apache License, Version 2.0",
                   "under the Apache License 2.0", "licensed under the Apache 2.0 license", "released under the Apache 2.0 license",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"],
    "MIT": ["licensed under the MIT License", "distributed under the MIT License",
            "available under the MIT License", "provided under the MIT License", "published under the MIT License",
            "under the terms of the MIT License", "governed by an MIT-style license", "licensed under the MIT-style license",
            "subject to the MIT License", "Use of this source code is governed by an MIT-style license"],
    "BSD-2-Clause": ["under the BSD 2-Clause License", "under the 2-Clause BSD License", "under the Simplified BSD License"],
    "BSD-3-Clause": ["under the BSD 3-Clause License", "under the 3-Clause BSD License", "under the New BSD License",
                     "under the Modified BSD License", "Use of this source code is governed by a BSD-style license"],
    "ISC": ["licensed under the ISC License", "released under the ISC License", "distributed under the ISC License",
            "under the terms of the ISC License"],
    "GPL-2.0": [_GNU_HEADER.format("{}", "{}", "", "2"), "GNU General Public License, version 2", "GNU General Public License v2.0",
                "GNU General Public License version 2 as published by the Free Software Foundation"],
    "GPL-3.0": [_GNU_HEADER.format("{}", "{}", "", "3"),
                "GNU General Public License, version 3", "GNU General Public License v3.0"],
    "LGPL-2.1": [_GNU_HEADER.format("{}", "{}", "Lesser ", "2.1"), "GNU Lesser General Public License, version 2.1",
                 "GNU Lesser General Public License v2.1"],
    "LGPL-3.0": [_GNU_HEADER.format("{}", "{}", "Lesser ", "3"), "GNU Lesser General Public License, version 3",
                 "GNU Lesser General Public License v3.0"],
    "AGPL-3.0": [_GNU_HEADER.format("{}", "{}", "Affero ", "3"), "GNU Affero General Public License, version 3",
                 "GNU Affero General Public License v3.0"],
    "MPL-2.0": ["under the Mozilla Public License 2.0", "under the Mozilla Public License, version 2.0"],
    "CC-BY-4.0": [_CC.format("{}", ""), "Licensed under CC BY 4.0.", "available under CC BY 4.0", "released under CC BY 4.0"],
    "CC-BY-SA-4.0": [_CC.format("{}", "-ShareAlike"), "under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": [_CC.format("{}", "-NonCommercial"), "under CC BY-NC 4.0"],
    "CC0-1.0": ["To the extent possible under law, {} has waived all copyright and related rights to this work.",
                "To the extent possible under law, {} has waived all copyright and related or neighboring rights to {}",
                "To the extent possible under law, {} have waived all copyright and related or neighboring rights to {}",
                "To the extent possible under law, {} have dedicated all copyright and related and neighboring rights to this software to the public domain",
                "under the CC0 1.0 Universal", "dedicated to the public domain under CC0"],
}


def known_notices() -> dict[str, list[str]]:
    """Short notices and full text of every licence that is looked for."""
    out = {name: [text] for name, text in NOTICES.items()}
    for name, texts in HEADERS.items():
        out.setdefault(name, []).extend(texts)
    for file in files("cabflow.llm").joinpath("notices").iterdir():
        out.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return out


#: Share of a notice's five-word runs that a stretch of text must hold.
CONTAINMENT = 0.8
#: Words that may stand for each {} without making the stretch too long.
BLANK = 12
_FILTER_BITS = 20


@dataclass
class NoticeIndex:
    """The five-word runs of all notices, and the notices that hold each."""

    names: list[str]
    #: Per notice: its number of different runs, and half the length of the stretch it is looked for in.
    sizes: np.ndarray
    steps: np.ndarray
    #: Sorted runs; the notices that hold run k are owners[first[k]:first[k + 1]].
    keys: np.ndarray
    first: np.ndarray
    owners: np.ndarray
    filter: np.ndarray

    @classmethod
    def build(cls, notices: dict[str, list[str]]) -> NoticeIndex:
        names, runs, steps = [], [], []
        for name in sorted(notices):
            for text in notices[name]:
                data, starts = flat_bytes(pa.array(text.split("{}")))
                words, bounds = word_hashes(data, starts, LOOSE)
                hashes, ends = shingle_hashes(words, bounds)
                # A part of fewer than five words has no run that a longer text could share.
                whole = np.repeat(np.diff(bounds) >= 5, np.diff(ends))
                if whole.any():
                    names.append(name)
                    runs.append(np.unique(hashes[whole]))
                    steps.append(len(words) + BLANK * text.count("{}"))
        keys = np.concatenate([*runs, np.zeros(0, np.uint64)])
        owners = np.repeat(np.arange(len(runs)), [len(own) for own in runs])
        order = np.argsort(keys, kind="stable")
        unique, first = np.unique(keys[order], return_index=True)
        known = np.zeros(1 << _FILTER_BITS, bool)
        known[unique >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(names, np.array([len(own) for own in runs], np.int64), np.array(steps, np.int64), unique,
                   np.append(first, len(keys)), owners[order], known)

    def find(self, data: np.ndarray, starts: np.ndarray) -> list[list[dict]]:
        """For each text the licences in it: name, share of the notice found, first word of it."""
        hashes, bounds = shingle_hashes(*word_hashes(data, starts, LOOSE))
        found: list[dict[str, dict]] = [{} for _ in starts[1:]]
        hits = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
        if not len(hits) or not len(self.keys):
            return [[] for _ in found]
        key = np.minimum(np.searchsorted(self.keys, hashes[hits]), len(self.keys) - 1)
        exact = self.keys[key] == hashes[hits]
        hits, key = hits[exact], key[exact]
        if not len(hits):
            return [[] for _ in found]
        times = self.first[key + 1] - self.first[key]
        owner = self.owners[np.arange(times.sum()) + np.repeat(self.first[key] - np.cumsum(times) + times, times)]
        place, key = np.repeat(hits, times), np.repeat(key, times)
        # Steps restart with every text; two steps make a stretch, so a notice lies inside one.
        begin = bounds[np.searchsorted(bounds, place, side="right") - 1]
        begin = begin + (place - begin) // self.steps[owner] * self.steps[owner]
        before = begin - self.steps[owner]
        inside = before >= bounds[np.searchsorted(bounds, place, side="right") - 1]
        stretch = np.concatenate(((owner << 40) + begin, ((owner << 40) + before)[inside]))
        place, key = np.concatenate((place, place[inside])), np.concatenate((key, key[inside]))
        order = np.lexsort((place, key, stretch))
        stretch, place, key = stretch[order], place[order], key[order]
        fresh = np.append(True, stretch[1:] != stretch[:-1])
        groups = np.flatnonzero(fresh)
        held = np.add.reduceat((fresh | np.append(True, key[1:] != key[:-1])).astype(np.int64), groups)
        ends, owner = np.append(groups[1:], len(stretch)), stretch[groups] >> 40
        share = held / self.sizes[owner]
        # Licences share passages: each passage counts for the notice that holds most of it.
        taken = np.zeros(len(hashes), bool)
        good = np.flatnonzero(share >= CONTAINMENT)
        for g in good[np.lexsort((groups[good], -share[good], -held[good]))].tolist():
            own = place[groups[g]:ends[g]]
            if taken[own].mean() > 0.5:
                continue
            taken[own] = True
            at, name = int(own.min()), self.names[owner[g]]
            row = int(np.searchsorted(bounds, at, side="right")) - 1
            new = {"license": name, "containment": float(share[g]), "first_word": at - int(bounds[row])}
            best = found[row].get(name)
            if best is None or (-new["containment"], new["first_word"]) < (-best["containment"], best["first_word"]):
                found[row][name] = new
        return [[own[k] for k in sorted(own)] for own in found]


def license_notices(text: Column, notices: dict[str, list[str]] | None = None) -> Column:
    """Array of the licence notices in each whole text, one entry per licence.

    Case and punctuation do not count.  Null and empty texts have none; of repeated
    notices the best match, then the first, is reported.
    """
    index = NoticeIndex.build(known_notices() if notices is None else notices)

    @F.arrow_udf("array<struct<license: string, containment: double, first_word: bigint>>")
    def find(column: pa.Array) -> pa.Array:
        rows = [row for part in blocks(pa.RecordBatch.from_arrays([column], ["text"]))
                for row in index.find(*flat_bytes(part.column("text")))]
        return pa.array(rows, pa.list_(pa.struct([("license", pa.string()), ("containment", pa.float64()),
                                                  ("first_word", pa.int64())])))
    return find(text)


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and licence whose notice it carries."""
    bound_batches(spark)
    return (read_table(spark, folder, "documents")
            .select("doc_id", F.explode(license_notices(F.col("text"))).alias("found"))
            .select("doc_id", "found.*"))
