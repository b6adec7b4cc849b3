"""Exact substring deduplication of a corpus, using one suffix automaton per shard.

The corpus is matched against itself. Streaming every document through every shard would take
quadratic time, so it is partitioned such that each passage is matched against a single shard:

1. The *anchor* of a window of words is its minimizer: the n-gram with the smallest hash. Equal
   windows have equal anchors, so a window whose anchor occurs once is unique. The remaining
   windows are routed to their anchor's shard.
2. Windows with a hot anchor are re-anchored on all their words. Two occurrences of each are
   indexed and the rest only probe the index, so boilerplate doesn't inflate a shard.
3. A suffix automaton is built for each shard and computes the matching statistics of its passages.
   It compares words as text, so a hash collision never causes a false removal.
"""

import pickle
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillstream.llm import tasks
from tillstream.llm.automaton import SuffixAutomaton
from tillstream.llm.tables import lean_scratch, row_key, sanitize_text
from tillstream.llm.tasks import Batches, Columns, numbers
from tillstream.llm.words import Words
from tillstream.operators.groups import Groups
from tillstream.scratch import materialize, materialize_with_metrics

MIN_WORDS = 35
SHARD_WORDS = 50_000
BROADCAST_WORDS = 1_000_000

_ANCHOR_WORDS = 12
_HOT_ANCHOR_THRESHOLD = 32
# Anchors in a block of this many words share a routing key, so a long duplicate stays one passage.
_ROUTING_BLOCK_WORDS = 1024
_SPAN_SCHEMA = "start long, end long"


@lean_scratch
def remove_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shard_words: int = SHARD_WORDS,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Remove all duplicated sequences of at least `min_words` words from (`doc_id`, `text`) rows.

    Returns `doc_id`, `text` (the remaining words, joined by single spaces), `n_words`, `n_removed`
    and the maximal removed `spans` as word positions [`start`, `end`). Every occurrence is removed,
    including the first and those within one document. All matching is done on the original input.

    Each shard indexes about `shard_words` words. The most heavily probed automata are broadcast,
    up to a total of `broadcast_words` indexed words, at about 35 bytes per word. For the other
    shards, passages are shuffled and the receiving tasks build the automata, with the same result.

    Null text is treated as empty, texts shorter than `min_words` keep all their words, and long
    texts are searched in full. Duplicate rows match each other. IDs may be null or non-unique.
    Empty input returns no rows, and other columns are ignored.
    """
    if min_words < 1 or shard_words < 1:
        raise ValueError("min_words and shard_words must be positive")
    texts = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    passages = _shard_passages(texts, min_words, shard_words)
    spans = _find_repeated_spans(passages, min_words, shard_words, broadcast_words)
    doc_spans = spans.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    joined = texts.join(materialize(doc_spans), "key", "left").select(
        "key.doc_id", "text", "spans"
    )
    schema = "text string, n_words long, n_removed long, spans array<struct<start:long,end:long>>"
    return tasks.map_batches(joined, _remove_spans, schema, carry=["doc_id"])


def _shard_passages(texts: DataFrame, min_words: int, shard_words: int) -> DataFrame:
    """Return all candidate duplicate passages with their `shard` and `indexed` flag."""
    indexed_words = F.sum(when(col("indexed"), col("words")).otherwise(0))
    full_texts = texts.withColumn("start", lit(0).cast("long"))
    first_pass = _route_passages(full_texts, min_words, min(_ANCHOR_WORDS, min_words))
    first_pass, first_pass_words = materialize_with_metrics(first_pass, indexed_words)
    second_pass = _route_passages(first_pass.where("crowded"), min_words, min_words)
    second_pass, second_pass_words = materialize_with_metrics(
        second_pass, indexed_words
    )
    num_shards = ((first_pass_words or 0) + (second_pass_words or 0)) // shard_words + 1
    return (
        first_pass.where("not crowded")
        .union(second_pass)
        .withColumn("shard", pmod("home", num_shards))
    )


def _route_passages(
    segments: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Extract from (`key`, `start`, `text`) the passages whose windows have a recurring anchor.

    All windows with the same anchor get the same routing key, `home`, which is the block hash of
    one of the anchor's occurrences.
    """
    segments = segments.select("key", "start", "text")
    schema = "anchor long, first int, last int, stretch int, times int"
    find_anchors = partial(_find_anchors, min_words, anchor_words)
    runs = materialize(
        tasks.map_batches(segments, find_anchors, schema, carry=["key", "start"])
    )

    block_hash = xxhash64("key", "start", "stretch")
    is_frequent = col("occurrences") > _HOT_ANCHOR_THRESHOLD
    aggs = [F.sum("times").alias("occurrences"), F.min(block_hash).alias("home")]
    if anchor_words < min_words:
        is_hot, is_indexed = is_frequent, ~is_frequent
    else:
        aggs.append(F.max(block_hash).alias("witness"))
        is_hot = lit(False)
        is_indexed = block_hash.isin(col("home"), col("witness"))
    anchors = Groups.of(runs, ["anchor"], *aggs, having=col("occurrences") > 1)

    routing_key = when(is_hot, 0).otherwise(col("home")).alias("home")
    route = struct(
        "first",
        "last",
        routing_key,
        is_hot.alias("crowded"),
        is_indexed.alias("indexed"),
    )
    routes = anchors.join_to(runs).groupBy("key", "start")
    routes = materialize(routes.agg(sort_array(collect_set(route)).alias("routes")))
    schema = "start long, text string, words long, home long, crowded boolean, indexed boolean"
    routed = segments.join(routes, ["key", "start"])
    return tasks.map_batches(
        routed, partial(_extract_passages, min_words), schema, carry=["key"]
    )


def _find_anchors(
    min_words: int, anchor_words: int, batches: Batches
) -> Iterator[Columns]:
    """Yield runs of windows [`first`, `last`] that share an `anchor`, with its count in `times`."""
    for batch in tasks.rebatch_by_text_size(batches):
        words = Words(batch["text"])
        windows = words.phrase_starts(min_words)
        if not len(windows):
            continue
        hashes = words.phrase_hashes(anchor_words).view(np.int64)
        anchor_positions = _sliding_argmin(hashes, min_words - anchor_words + 1)[
            windows
        ]
        row_indices = words.owners[windows]
        anchors = hashes[anchor_positions]
        row_offsets = words.offsets[row_indices]
        blocks = (anchor_positions - row_offsets) // _ROUTING_BLOCK_WORDS
        run_starts, run_ends = _run_bounds(
            tasks.change_mask(row_indices, blocks, anchors)
        )
        yield {
            "key": batch["key"].take(row_indices[run_starts]),
            "start": batch["start"].take(row_indices[run_starts]),
            "anchor": anchors[run_starts],
            "first": windows[run_starts] - row_offsets[run_starts],
            "last": windows[run_ends] - row_offsets[run_ends],
            "stretch": blocks[run_starts],
            "times": np.add.reduceat(
                tasks.change_mask(anchor_positions), run_starts, dtype=np.int64
            ),
        }


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of `width` values."""
    indices, current_width = np.arange(len(values)), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_width += step
    return indices


def _run_bounds(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.append(run_starts[1:], len(is_run_start)) - 1


def _extract_passages(min_words: int, batches: Batches) -> Iterator[Columns]:
    """Merge adjacent runs with the same route into a single passage."""
    for batch in tasks.rebatch_by_text_size(batches):
        words = Words(batch["text"])
        row_indices = tasks.parent_indices(numbers(batch["routes"].value_lengths()))
        first, last, *route_fields = map(numbers, batch["routes"].flatten().flatten())
        first_runs, last_runs = _run_bounds(
            tasks.change_mask(row_indices, *route_fields)
            | (first != np.roll(last, 1) + 1)
        )
        rows = row_indices[first_runs]
        counts = last[last_runs] - first[first_runs] + min_words
        yield {
            "key": batch["key"].take(rows),
            "start": numbers(batch["start"])[rows] + first[first_runs],
            "text": words.joined(
                tasks.concat_ranges(words.offsets[rows] + first[first_runs], counts),
                counts,
            ),
            "words": counts,
        } | {
            name: values[first_runs]
            for name, values in zip(("home", "crowded", "indexed"), route_fields)
        }


def _find_repeated_spans(
    passages: DataFrame, min_words: int, shard_words: int, broadcast_words: int
) -> DataFrame:
    """Return the repeated spans that the automata find for each `key`."""
    shards = Groups.of(
        passages,
        ["shard"],
        F.sum(when(col("indexed"), col("words"))).alias("size"),
        F.sum("words").alias("demand"),
    )
    hot_shards = shards.totals.orderBy(desc("demand"), "shard").head(
        broadcast_words // shard_words
    )
    fits_budget = np.cumsum([shard["size"] for shard in hot_shards]) <= broadcast_words
    is_broadcast = col("shard").isin(
        [shard["shard"] for shard in hot_shards[: fits_budget.sum()]]
    )
    shuffle_shards = replace(shards, totals=shards.totals.where(~is_broadcast))
    return _match_by_broadcast(
        passages.where(is_broadcast), int(fits_budget.sum()), min_words
    ).union(
        _match_by_shuffle(
            passages.where(~is_broadcast), shuffle_shards, min_words, shard_words
        )
    )


def _match_by_broadcast(
    passages: DataFrame, num_shards: int, min_words: int
) -> DataFrame:
    """Broadcast the automata and match passages within their existing partitions."""

    def build_automata(batches: Batches) -> Iterator[Columns]:
        for group in _iter_groups(batches, ["shard"]):
            yield {
                "shard": group["shard"][:1],
                "automaton": [pickle.dumps(_build_automaton(group))],
            }

    indexed = passages.where("indexed").repartition(max(num_shards, 1), "shard")
    indexed = indexed.select("shard", "text", "indexed").sortWithinPartitions("shard")
    automata_df = tasks.map_batches(
        indexed, build_automata, "automaton binary", carry=["shard"]
    )
    automata = passages.sparkSession.sparkContext.broadcast(dict(automata_df.collect()))

    def match_partition(batches: Batches) -> Iterator[Columns]:
        @lru_cache(maxsize=1)
        def get_span_finder(shard: int) -> Callable:
            return _make_span_finder(pickle.loads(automata.value[shard]), min_words)

        for batch in batches:
            for group in _iter_groups(iter([batch]), ["shard"]):
                yield _find_spans(group, get_span_finder(group["shard"][0].as_py()))

    probes = passages.select("shard", "key", "start", "text").sortWithinPartitions(
        "shard"
    )
    return tasks.map_batches(probes, match_partition, _SPAN_SCHEMA, carry=["key"])


def _match_by_shuffle(
    passages: DataFrame, shards: Groups, min_words: int, shard_words: int
) -> DataFrame:
    """Shuffle passages by shard and match them. Hot shards are salted, one automaton per salt."""
    words_per_salt = 16 * shard_words
    keys = ["shard", "lane"]

    def match_partition(batches: Batches) -> Iterator[Columns]:
        for group in _iter_groups(batches, keys):
            finder = _make_span_finder(_build_automaton(group), min_words)
            yield _find_spans(group.filter(group["visits"]), finder)

    num_salts = ceil(col("demand") / words_per_salt)
    probe_salt = pmod(xxhash64("key", "start"), num_salts)
    salts = when(col("indexed"), sequence(lit(0), num_salts - 1)).otherwise(
        array(probe_salt)
    )
    salted = shards.join_to(passages).withColumn("lane", explode(salts))
    is_probe = (col("lane") == probe_salt).alias("visits")
    salted = salted.select(*keys, "key", "start", "text", "indexed", is_probe)
    total_words = shards.totals.agg(F.sum("demand")).first()[0] or 0
    salted = salted.repartition(
        total_words // words_per_salt + 1, *keys
    ).sortWithinPartitions(*keys)
    return tasks.map_batches(salted, match_partition, _SPAN_SCHEMA, carry=["key"])


def _iter_groups(batches: Batches, keys: list[str]) -> Batches:
    for batch in tasks.rebatch_by_group(batches, keys):
        for first, last in zip(
            *_run_bounds(tasks.change_mask(*batch.select(keys).columns))
        ):
            yield batch.slice(first, last - first + 1)


def _build_automaton(shard: pa.RecordBatch) -> SuffixAutomaton:
    return SuffixAutomaton(Counter(shard["text"].filter(shard["indexed"]).to_pylist()))


def _make_span_finder(
    automaton: SuffixAutomaton, min_words: int
) -> Callable[[str], list[list[int]]]:
    """Return an LRU-cached function that finds the maximal repeated spans in a passage."""

    @lru_cache(maxsize=256)
    def find(passage: str) -> list[list[int]]:
        spans: list[list[int]] = []
        for end, length in enumerate(
            automaton.matching_statistics(passage.split(" ")), 1
        ):
            if length < min_words:
                continue
            if spans and end - length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - length, end])
        return spans

    return find


def _find_spans(
    passages: pa.RecordBatch, finder: Callable[[str], list[list[int]]]
) -> Columns:
    matches = [
        (row, *span)
        for row, text in enumerate(passages["text"])
        for span in finder(str(text))
    ]
    rows, starts, ends = np.array(matches, np.int64).reshape(-1, 3).T
    offsets = numbers(passages["start"])[rows]
    return {
        "key": passages["key"].take(rows),
        "start": starts + offsets,
        "end": ends + offsets,
    }


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    for batch in tasks.rebatch_by_text_size(batches):
        words, spans = Words(batch["text"]), batch["spans"]
        row_offsets = np.repeat(
            words.offsets[:-1], numbers(spans.value_lengths().fill_null(0))
        )
        start_counts, end_counts = (
            np.bincount(row_offsets + numbers(bound), minlength=len(words.words) + 1)
            for bound in spans.flatten().flatten()
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
        n_removed = np.diff(tasks.lengths_to_offsets(is_removed)[words.offsets])

        run_starts, run_ends = _run_bounds(tasks.change_mask(is_removed, words.owners))
        removed_runs = np.flatnonzero(is_removed[run_starts])
        row_indices = words.owners[run_starts[removed_runs]]
        bounds = (
            np.array([run_starts[removed_runs], run_ends[removed_runs] + 1])
            - words.offsets[row_indices]
        )
        yield {
            "doc_id": batch["doc_id"],
            "text": words.joined(np.flatnonzero(~is_removed), words.counts - n_removed),
            "n_words": words.counts,
            "n_removed": n_removed,
            "spans": pa.ListArray.from_arrays(
                tasks.lengths_to_offsets(
                    np.bincount(row_indices, minlength=len(batch))
                ),
                pa.StructArray.from_arrays(list(bounds), ["start", "end"]),
            ),
        }
