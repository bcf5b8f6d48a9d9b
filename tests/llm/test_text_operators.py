"""Text operators against brute force on small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter
from importlib import resources

import pytest
from pyspark.sql import functions as F

from cabflow.llm import fingerprints, language, leaks, licenses, mixing, quality, repeats, similar, urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, root string"


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def odd_texts() -> list[tuple]:
    """(doc_id, text): copies, near copies, shared passages, periodic, empty, null and long texts."""
    base, passage = prose(1, 300), prose(2, 60)
    near = base.split()
    near[150] = "changed"
    return [(1, base), (2, base), (3, " ".join(near)), (4, prose(3, 50) + " " + passage), (5, passage + " " + prose(4, 50)),
            (6, "Des. " * 80), (7, ""), (8, None), (9, "é" * 90), (10, "one two"), (10, "one two"), (None, prose(5, 40)),
            (None, prose(6, 40)), (11, prose(7, 20_000)), (12, " \n\t "), (13, prose(8, 30))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx", "s", 0, "clash", "clash") for i, t in odd_texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def runs_of_five(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_texts_equal_brute_force(docs):
    rows, sets = similar.join_similar(docs)
    got = Counter((r.doc_id, r.class_id, r.n_links) for r in rows.join(sets, "set").collect())
    texts = [(i, runs_of_five(t)) for i, t in odd_texts()]
    alike = [[j for j, (_, b) in enumerate(texts) if a == b or len(a & b) >= 0.8 * len(a | b)] for _, a in texts]
    want = Counter((i, min((texts[j][0] for j in near if texts[j][0] is not None), default=None), len(near) - 1)
                   for (i, _), near in zip(texts, alike))
    assert got == want


def test_a_large_group_of_near_copies_keeps_all_links(spark):
    words = prose(9, 400).split()
    rows = [(i, " ".join([*words[:200], f"x{i}", *words[200:]])) for i in range(similar.BLOCK + 200)]
    found, sets = similar.join_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    got = found.join(sets, "set").groupBy("class_id", "n_links").count().collect()
    assert [tuple(r) for r in got] == [(0, len(rows) - 1, len(rows))]


def test_one_document_of_each_class_stays(docs, nothing):
    kept = similar.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 1, 4, 5, 6, 7, 9, 10, 11, 13]
    assert similar.keep_one_of_each(nothing).count() == 0


def without_repeats(rows: list[tuple[int, str]]) -> dict:
    """n_removed, n_spans and what is left of each text, by looking at every string."""
    seen, want = set(), {}
    for i, text in sorted(rows):
        data = text.encode()
        gone = set()
        for k in range(len(data) - repeats.LENGTH + 1):
            string = data[k:k + repeats.LENGTH]
            if string in seen:
                gone.update(range(k, k + repeats.LENGTH))
            seen.add(string)
        want[i] = (len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(data) if k not in gone))
    return want


def removed(frame) -> dict:
    return {r.doc_id: (r.n_removed, r.n_spans, None if r.kept is None else bytes(r.kept)) for r in repeats.remove_repeats(frame).collect()}


def test_repeated_strings_equal_brute_force(docs, nothing):
    want = without_repeats(sorted({(i, t) for i, t in odd_texts() if i is not None and t is not None and i != 11}))
    got = removed(docs)
    assert {i: got[i] for i in want} == want
    assert got[8] == (0, 0, None)
    assert repeats.remove_repeats(nothing).count() == 0


def test_short_overlaps_and_common_phrases_equal_brute_force(spark):
    rng = random.Random(12)
    source, phrase = prose(30, 2000), prose(31, 12)[:60]
    rows = []
    for i in range(400):
        # Copied passages of about the least length that counts, and one phrase that most texts hold.
        at = rng.randrange(len(source) - 200)
        rows.append((i, prose(100 + i, 8) + source[at:at + rng.randrange(90, 130)] + prose(900 + i, 8) + phrase * rng.choice([0, 1, 1, 3])))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    want = without_repeats(rows)
    assert removed(frame) == want and sum(n > 0 for n, _, _ in want.values()) > 100


def test_leaks_survive_small_edits(spark):
    item = prose(20, 40)
    edited = item[:60] + "Z" + item[61:120] + item[121:]
    texts = [(1, prose(21, 50) + item + prose(22, 9)), (2, prose(23, 50) + edited), (3, prose(24, 90)), (4, None), (5, "")]
    indexes = leaks.build_indexes(spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string"))
    found = spark.createDataFrame(texts, "doc_id long, text string").select("doc_id", F.explode(
        leaks.leaked_items(indexes, F.col("text"))).alias("leak")).select("doc_id", "leak.item_id", "leak.edits")
    assert sorted(map(tuple, found.collect())) == [(1, 7, 0), (2, 7, 2)]


def test_leaks_survive_upper_case_in_all_scripts(spark):
    item = prose(24, 40, "aéößñжλ")
    before = "İ" * 9 + prose(25, 50)
    texts = [(1, before + item.upper() + prose(26, 50)), (2, before + item + prose(26, 50)), (3, prose(27, 90, "aéößñжλ").upper())]
    indexes = leaks.build_indexes(spark.createDataFrame([(7, item)], "item_id long, text string"))
    found = spark.createDataFrame(texts, "doc_id long, text string").select("doc_id", F.explode(
        leaks.leaked_items(indexes, F.col("text"))).alias("leak")).select("doc_id", "leak.*")
    ends = [len((before + copy).encode()) for copy in (item.upper(), item)]
    assert sorted(map(tuple, found.collect())) == [(1, 7, 0, ends[0]), (2, 7, 0, ends[1])]


def test_license_notices_are_found_anywhere(spark):
    rows = [(name, prose(i, 700) + " " + notice + " " + prose(i + 50, 30)) for i, (name, notice) in enumerate(licenses.NOTICES.items())]
    found = spark.createDataFrame([*rows, ("none", prose(99, 500)), ("null", None)], "name string, text string").select(
        "name", licenses.license_notices(F.col("text")).alias("found"))
    for row in found.collect():
        assert [f.license for f in row.found] == ([row.name] if row.name in licenses.NOTICES else [])


def test_usual_licence_wordings_are_found(spark):
    files = resources.files("cabflow.llm") / "notices"
    full = {file.name.removesuffix(".txt"): file.read_text() for file in files.iterdir()}
    bsd = full["BSD-3-Clause"].replace("{}", "THE EXAMPLE GROUP")
    rows = [(name, text.replace("{}", "the copyright holder")) for name, text in full.items()] + [
        ("MIT", "Copyright (c) 2020 Ann Example\n\n" + full["MIT"]), ("MIT", "This tool is licensed under the MIT license."),
        ("GPL-2.0", "// This program is free software; you can redistribute it and/or modify\n// it under the terms of the GNU General "
         "Public License as published by\n// the Free Software Foundation; either version 2 of the License, or\n// (at your option) any later version."),
        ("GPL-3.0", "Foo is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
         "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
        ("BSD-3-Clause", bsd), ("CC0-1.0", "To the extent possible under law, Ann B. Example has waived all copyright and related "
                                "or neighboring rights to this work."),
        ("CC-BY-4.0", "This work is licensed under the Creative Commons Attribution 4.0 International License.")]
    texts = [(name, prose(i, 300) + "\n" + text + "\n" + prose(i + 60, 40)) for i, (name, text) in enumerate(rows)]
    texts.append(("BSD-3-Clause,MIT", bsd + prose(98, 400) + " " + full["MIT"]))
    found = spark.createDataFrame(texts, "want string, text string").select(
        "want", F.array_join(F.array_sort(licenses.license_notices(F.col("text"))["license"]), ",").alias("got"))
    assert [(r.want, r.got) for r in found.collect() if r.want != r.got] == []


def test_mix_meets_its_targets(spark, nothing):
    rows = [(i, prose(i, 5 + i % 40), "abc"[min(i % 10, 2)] if i % 11 else None) for i in range(600)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(mixed) == len(rows)
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(r.taken <= 3 * r.size for r in own)
    assert mixing.mix_sources(nothing).count() == 0


def test_url_rules(spark):
    addresses = {"http://A.Example.org/es/x?q": ("example.org/es/", "block"), "https://example.org/en/12": ("example.org/en/1", "block"),
                 "x://example.org/en/2": ("org/", "allow"), "http://b.com/de/#a": ("com/de/", "block"), "http://notexample.org/es/": ("org/", "allow"),
                 "http://b.com": (None, "allow"), "no scheme": (None, "allow"), None: (None, "allow")}
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    judged = urls.judge_urls(spark.createDataFrame([(u, "clash") for u in addresses] * 2, "url string, rule string"), rules).collect()
    assert len(judged) == 2 * len(addresses)
    assert {r.url: (r.rule, r.verdict) for r in judged} == addresses


def test_fingerprints_estimate_likeness(spark):
    words = prose(30, 1000).split()
    half = " ".join([*words[:500], *prose(31, 500).split()])
    rows = [(" ".join(words), " ".join(words), 1.0), (" ".join(words), half, 1 / 3), (" ".join(words), prose(32, 900), 0.0),
            ("", None, 1.0), ("", "word", 0.0), ("one two", "one two", 1.0)]
    got = spark.createDataFrame(rows, "a string, b string, want double").select("want", fingerprints.likeness(
        fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))).alias("got")).collect()
    assert all(abs(r.got - r.want) < 0.12 for r in got)


def test_languages_are_told_apart(spark, nothing):
    rows = [(i, prose(i, 60, "aeioulmn" if i % 2 else "kztrgpae"), "x" if i % 2 else "y") for i in range(80)]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(train)
    trial = [(prose(i + 500, 8, "aeioulmn" if i % 2 else "kztrgpae"), "x" if i % 2 else "y") for i in range(40)]
    trial += [(None, "und"), ("", "und"), ("12 34!", "und")]
    got = spark.createDataFrame(trial, "text string, want string").select("want", language.identify_language(model, F.col("text"))["lang_pred"].alias("got"))
    assert got.where("want != got").count() == 0
    assert language.fit_language_model(nothing.where("lang is null")).languages == []


def test_quality_model_learns_from_document_labels(spark):
    def text(i: int) -> str:
        return prose(i, 500) + (" $$ ## @@ %% && ** " * 60 if i % 2 else "") + prose(i + 1, 300)
    model = quality.fit_quality_model(spark.createDataFrame([(text(i), 1 - i % 2) for i in range(200)], "text string, quality int"))
    trial = spark.createDataFrame([(text(i), 1 - i % 2) for i in range(900, 940)], "text string, quality int")
    assert trial.withColumn("s", quality.quality_score(model, F.col("text"))).where("(s >= 0.5) != (quality = 1)").count() <= 2
