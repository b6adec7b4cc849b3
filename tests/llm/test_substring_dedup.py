"""Tests that suffix automaton deduplication removes exactly the words in repeated n-grams."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_table, sorted_tuples, tuples
from tests.llm.corpus import (
    make_documents_df,
    run_sql,
    split,
    with_conflicting_columns,
    words,
)
from tillstream.llm import queries, sql
from tillstream.llm.automaton import SuffixAutomaton
from tillstream.llm.substring_dedup import remove_repeats

RESULT_COLUMNS = ["doc_id", "text", "n_words", "n_removed"]


def brute_force_dedup(rows: list[tuple], ngram_size: int) -> Counter:
    tokenized = [split(text) for _, text in rows]
    doc_ngrams = [
        [tuple(tokens[n : n + ngram_size]) for n in range(len(tokens) - ngram_size + 1)]
        for tokens in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    result = Counter()
    for (doc_id, _), tokens, ngrams in zip(rows, tokenized, doc_ngrams):
        removed = {
            n + offset
            for n, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(ngram_size)
        }
        deduped_text = " ".join(
            word for index, word in enumerate(tokens) if index not in removed
        )
        result[doc_id, deduped_text, len(tokens), len(removed)] += 1
    return result


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=12), max_size=4),
    st.text("abc", max_size=14),
)
def test_matching_statistics_return_longest_repeated_suffix_lengths(passages, query):
    def count_occurrences(substring: str) -> int:
        return sum(
            text.startswith(substring, n) for text in passages for n in range(len(text))
        )

    expected = [
        max(
            (end - n for n in range(end) if count_occurrences(query[n:end]) > 1),
            default=0,
        )
        for end in range(1, len(query) + 1)
    ]
    automaton = SuffixAutomaton(Counter(map(" ".join, passages)))
    assert list(automaton.matching_statistics(query)) == expected


@pytest.mark.parametrize(
    "broadcast_words", [0, 2000, 10**6], ids=["none", "some", "all"]
)
def test_matches_brute_force_for_any_broadcast_limit(
    spark, fragmented, broadcast_words
):
    rng = random.Random(2)
    short_phrase = words(rng, 20)
    boilerplate = words(rng, 60)
    original = words(rng, 1500)
    edge_cases = [words(rng, size) for size in (34, 35, 36)]
    texts = [words(rng, 30) + short_phrase + words(rng, 30) for _ in range(45)]
    texts += [
        words(rng, 9) + boilerplate + rng.choices(["so", "tu"], k=5) for _ in range(120)
    ]
    texts += [words(rng, 5) + shared + words(rng, 5) for shared in edge_cases * 2]
    texts += [original, original[:700] + ["edit"] + original[700:], texts[0][15:65]]
    texts += [
        ["la"] * 35,
        ["mi"] * 36,
        ["do"] * 2500,
        words(rng, 7) * 9,
        words(rng, 40) * 2,
    ]
    rows = list(enumerate(rng.choice([" ", "\n", " \t"]).join(text) for text in texts))

    deduped_df = remove_repeats(
        make_documents_df(spark, rows), 35, 200, broadcast_words
    )
    assert Counter(tuples(deduped_df.select(*RESULT_COLUMNS))) == brute_force_dedup(
        rows, 35
    )


def test_matches_brute_force_with_short_ngrams_and_small_vocabulary(spark):
    rng = random.Random(3)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(40)))) for n in range(60)]
    deduped_df = remove_repeats(make_documents_df(spark, rows), min_words=8)
    assert Counter(tuples(deduped_df.select(*RESULT_COLUMNS))) == brute_force_dedup(
        rows, 8
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(400_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b c d"),
        (4, "a b c d"),
        (4, "A b c e"),
    ]
    rows += [(None, "x 7 8 9 y\xa0z 20 21 22"), (5, long_text)]
    deduped_df = remove_repeats(
        with_conflicting_columns(make_documents_df(spark, rows), "spans"), min_words=3
    )
    actual = tuples(deduped_df.select(*RESULT_COLUMNS, "spans"))
    assert Counter(row[:-1] for row in actual) == brute_force_dedup(rows, 3)
    [spans] = [row[-1] for row in actual if row[0] is None]
    assert spans == [{"start": 1, "end": 4}, {"start": 5, "end": 8}]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_removes_nothing_from_input_without_words(spark, rows):
    deduped_df = remove_repeats(make_documents_df(spark, rows)).select(*RESULT_COLUMNS)
    assert sorted_tuples(deduped_df) == [(1, "", 0, 0)] * len(rows)


def test_query_matches_reference_sql(spark, export_dir):
    expected = run_sql(sql.REPEATED_PASSAGES, export_dir)
    assert_same_table(queries.repeated_passages(spark, export_dir), expected)
