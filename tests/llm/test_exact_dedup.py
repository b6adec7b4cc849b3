"""Tests that block-based exact deduplication matches full-text comparison."""

import random
import re
from collections import defaultdict

from tests.compare import assert_same_table, by_key, physical_plan, sorted_tuples
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    run_sql,
    with_conflicting_columns,
)
from tillstream.llm import queries, sql
from tillstream.llm.exact_dedup import drop_copies, mark_copies
from tillstream.scratch import materialize

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_groups_match_full_text_comparison_regardless_of_partitioning(
    spark, fragmented
):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aAÉé", k=rng.randrange(6))) for _ in range(300)]
    texts += ["aaaaaaaaaab"] * 150 + ["a" * length for length in range(13)]
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[ascii_lower(text)].append(doc_id)
    expected = [
        (i, max(ids), len(ids), i == max(ids))
        for ids in ids_by_text.values()
        for i in ids
    ]

    marked_df = mark_copies(make_documents_df(spark, enumerate(texts)), block_bytes=3)
    assert sorted_tuples(marked_df.select(*RESULT_COLUMNS)) == sorted(expected)
    repartitioned_df = mark_copies(
        make_documents_df(spark, enumerate(texts)).repartition(2), block_bytes=3
    )
    assert by_key(repartitioned_df, "doc_id", "identity") == by_key(
        marked_df, "doc_id", "identity"
    )


def test_handles_edge_case_rows(spark):
    long_text = "x" * 300_000
    rows = [(1, None), (2, ""), (3, "a"), (3, "a"), (3, "b"), (None, "B"), (None, "c")]
    rows += [
        (4, long_text + "y"),
        (5, long_text + "z"),
        (6, long_text + "Y"),
        (7, "a\0"),
        (8, "a "),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "kept", "identity")
    marked_df = mark_copies(docs, block_bytes=100_000)
    assert sorted_tuples(marked_df.select(*RESULT_COLUMNS)) == [
        (None, None, 1, True),
        (None, 3, 2, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 2, False),
        (3, 3, 2, True),
        (3, 3, 2, True),
        (4, 6, 2, False),
        (5, 5, 1, True),
        (6, 6, 2, True),
        (7, 7, 1, True),
        (8, 8, 1, True),
    ]
    expected_df = with_conflicting_columns(
        marked_df.where("kept").select("doc_id", "text"), "kept", "identity"
    )
    assert_same_table(drop_copies(docs, block_bytes=100_000), expected_df)


def test_empty_input_returns_no_rows(spark):
    assert mark_copies(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, export_dir):
    expected = run_sql(sql.EXACT_COPIES, export_dir)
    assert_same_table(queries.exact_copies(spark, export_dir), expected)


def test_unselected_text_column_is_pruned_before_join(spark):
    docs = materialize(make_documents_df(spark, [(1, "a"), (2, "A")]))
    plan = physical_plan(mark_copies(docs).select(*RESULT_COLUMNS))
    assert not re.search(r"Project \[.*(?<!xxhash64\()text#", plan), plan
