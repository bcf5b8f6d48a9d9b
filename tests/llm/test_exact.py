"""Exact deduplication against plain grouping, in one batch and in several. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from cabflow.llm.exact import mark_copies, open_index

ROWS = [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, ""), (6, "A"), (7, "a "), (None, "b"), (None, "only null ids"),
        (8, "x" * 3_000_000), (9, "x" * 3_000_000), (3, "a")] + [(100 + i, "hot") for i in range(4000)]
SCHEMA = "doc_id bigint, text string, digest string, keep_id string"


def plain(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    newest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(((i, newest[t or ""], len(groups[t or ""]), i == newest[t or ""], hashlib.sha256((t or "").encode()).hexdigest())
                   for i, t in rows), key=str)


def frame(spark, rows):
    return spark.createDataFrame([(*r, "clash", None) for r in rows], SCHEMA).repartition(5)


def test_one_batch_equals_plain_grouping(spark, scratch):
    index = open_index(spark, f"{scratch}/index", 4)
    got = sorted((tuple(r) for r in mark_copies(frame(spark, ROWS), index, 4).collect()), key=str)
    assert got == plain(ROWS)
    assert spark.table(index).count() == len({t or "" for _, t in ROWS})


def test_later_batches_keep_only_new_texts(spark, scratch):
    index = open_index(spark, f"{scratch}/index", 4)
    mark_copies(frame(spark, [(1, "a"), (2, "b")]), index, 4)
    # An index that is opened again, as after a restart, still knows its texts.
    spark.sql(f"DROP TABLE {index}")
    assert open_index(spark, f"{scratch}/index", 4) == index
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in mark_copies(frame(spark, [(3, "a"), (4, "c"), (5, "c")]), index, 4).collect()}
    assert got == {(3, 1, 1, False), (4, 5, 2, False), (5, 5, 2, True)}
    assert {(r.keep_id) for r in spark.table(index).collect()} == {1, 2, 5}


def test_no_documents(spark, scratch):
    index = open_index(spark, f"{scratch}/index", 4)
    assert mark_copies(frame(spark, []), index, 4).collect() == []


def test_the_index_is_joined_without_being_shuffled(spark, scratch):
    index = open_index(spark, f"{scratch}/index", 4)
    mark_copies(frame(spark, ROWS), index, 4)
    new = frame(spark, ROWS).selectExpr("unhex(sha2(text, 256)) as digest").repartition(4, "digest")
    plan = new.join(spark.table(index).hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1
