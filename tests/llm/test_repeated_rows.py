"""Data skew tests: fully identical rows (a third of the corpus) must not land in one task."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import physical_plan, sorted_tuples, tuples
from tests.llm.corpus import make_documents_df, random_prose
from tillstream.llm import exact_dedup, mixing, simhash
from tillstream.scratch import materialize
from tillstream.session import temporary_settings

OTHERS, COPIES = 600, 300


@pytest.fixture
def docs(spark, fragmented):
    rng = random.Random(1)
    rows = [(n, random_prose(rng, 30)) for n in range(OTHERS)] + [
        (None, random_prose(rng, 30))
    ] * COPIES
    rng.shuffle(rows)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield materialize(make_documents_df(spark, rows).repartition(4))


def count_duplicates_per_task(df) -> list[int]:
    partitions_df = df.select("doc_id", spark_partition_id())
    return list(
        Counter(
            partition_id
            for doc_id, partition_id in tuples(partitions_df)
            if doc_id is None
        ).values()
    )


def test_mark_copies_keeps_one_duplicate_and_avoids_skew(docs):
    marked_df = exact_dedup.mark_copies(docs)
    assert Counter(tuples(marked_df.select("group_size", "kept"))) == {
        (1, True): OTHERS,
        (COPIES, True): 1,
        (COPIES, False): COPIES - 1,
    }
    assert max(count_duplicates_per_task(marked_df)) < 0.6 * COPIES


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, simhash.drop_near_copies])
def test_removes_duplicates_with_broadcast_join(docs, drop):
    deduped_df = drop(docs)
    assert sorted_tuples(deduped_df) == sorted_tuples(docs.distinct())
    assert "BroadcastHashJoin" in physical_plan(deduped_df)


def test_mixing_preserves_duplicates_and_avoids_skew(docs):
    labelled_df = docs.selectExpr("text", "'all' as domain")
    for operator in (mixing.plan_mix, mixing.mix):
        counts = count_duplicates_per_task(operator(docs, labelled_df, {"all": 1.0}))
        assert sum(counts) == COPIES and max(counts) < 0.6 * COPIES
