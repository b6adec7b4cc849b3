"""Tests for the corpus pipeline, end to end and stage by stage."""

import random

import pytest

import corpus_pipeline
from tests.compare import sorted_tuples, tuples
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    random_prose,
    with_conflicting_columns,
)
from tests.test_lost_work import fail_first_attempt
from tillstream.llm.queries import read_table
from tillstream.scratch import materialize
from tillstream.session import run_concurrently


def run_stages(spark, docs, data_dir: str) -> list:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    return results


def test_stages_filter_rows_without_modifying_them(spark, export_dir):
    clean_text = random_prose(random.Random(1), 3000)
    # The injected duplicates and low-quality documents are synthetic.
    injected = [
        (-1, None),
        (-2, "BUY!! " * 90),
        (-4, clean_text),
        *[(-3, clean_text.lower())] * 2,
    ]
    injected += [
        (-5, clean_text + " Postscript."),
        (None, random_prose(random.Random(2), 90)),
    ]
    docs = read_table(spark, export_dir, "documents")
    docs = docs.unionByName(
        make_documents_df(spark, injected), allowMissingColumns=True
    )
    *stage_dfs, pieces_df = run_stages(
        spark, with_conflicting_columns(docs), export_dir
    )

    stage_rows = [set(tuples(df)) for df in stage_dfs]
    assert all(after < before for before, after in zip(stage_rows, stage_rows[1:]))
    remaining_injected_ids = [
        {row[0] for row in rows if row[3] is None} for rows in stage_rows[1:4]
    ]
    assert remaining_injected_ids == [{-3, -4, -5, None}, {-3, -5, None}, {-5, None}]
    assert stage_dfs[2].count() == len({ascii_lower(row[1]) for row in stage_rows[1]})
    first_pieces_df = pieces_df.where("piece = 0").select("doc_id")
    assert sorted_tuples(first_pieces_df) == sorted_tuples(
        stage_dfs[-1].select("doc_id")
    )


def test_each_stage_handles_edge_case_rows_in_isolation(spark, export_dir):
    duplicate_text, unique_text = (
        random_prose(random.Random(seed), 60) for seed in (4, 5)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (None, unique_text),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    results = run_concurrently(
        spark,
        lambda stage: [
            row[0] for row in sorted_tuples(stage[1](spark, docs, export_dir))
        ],
        corpus_pipeline.STAGES,
    )
    filtered, exact_deduped, near_deduped, mixed, packed = results
    assert (filtered, exact_deduped, near_deduped) == (
        [None, 3, 3],
        [None, 2, 3],
        [None, 1, 3],
    )
    assert mixed in ([], [None], [3, 3], [None, 3, 3]) and packed == [None, 1, 2, 3, 3]


def test_empty_corpus_returns_no_sequences(spark, export_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, export_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("name", ["simhash_near_dedup", "best_fit_packing"])
def test_task_retries_do_not_change_results(spark, export_dir, name):
    rng = random.Random(3)
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = make_documents_df(
        spark, enumerate([random_prose(rng, 40) for _ in range(20)] * 2)
    )
    baseline, retried = (
        sorted_tuples(stage(spark, df, export_dir).drop("sequence_id", "offset"))
        for df in (docs, fail_first_attempt(docs))
    )
    assert retried == baseline
