"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from xxhash import xxh64_intdigest

from tillstream.llm import tasks
from tillstream.llm.components import with_component_minimum
from tillstream.llm.pigeonhole import find_near_duplicate_edges
from tillstream.llm.tables import (
    deduplicate_by_key,
    lean_scratch,
    row_key,
    sanitize_text,
)
from tillstream.llm.tasks import Batches, Columns
from tillstream.llm.words import Words
from tillstream.operators.groups import Groups
from tillstream.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@lean_scratch
def near_copy_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each (`doc_id`, `text`) row.

    A fingerprint is a signed 64-bit integer. Each bit is set if it is set in more than half of the
    XXH64 hashes of the full text's word shingles, after ASCII lowercasing. A text shorter than
    `shingle_words` forms a single shingle. Null, empty and blank texts have fingerprint 0 and are
    matched like any other text.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id`
    is the minimum ID in the connected component, and is null only if all of its IDs are null.
    Duplicate rows are preserved, empty input returns no rows, and other columns are ignored.
    """
    fingerprints, groups = _group_near_duplicates(docs, shingle_words, max_distance)
    return groups.join_to(fingerprints).selectExpr(
        "key.doc_id as doc_id",
        "node as fingerprint",
        "first.key.doc_id as component_id",
    )


@lean_scratch
def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per `near_copy_groups` group, by lowest ID."""
    fingerprints, groups = _group_near_duplicates(docs, shingle_words, max_distance)
    representative_keys = groups.totals.where("first.node = node").select("first.key")
    key_counts = fingerprints.groupBy("key").agg(count("*").alias("copies"))
    return deduplicate_by_key(
        docs, key_counts.join(representative_keys, "key", "left_semi")
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, Groups]:
    """Return each row's fingerprint (`node`) and each distinct one's group representative (`first`)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batches(batches: Batches) -> Iterator[Columns]:
        for batch in tasks.rebatch_by_text_size(batches):
            yield {
                "key": batch["key"],
                "node": _compute_fingerprints(batch["text"], shingle_words),
            }

    texts = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    fingerprints = materialize(
        tasks.map_batches(texts, fingerprint_batches, "node long", carry=["key"])
    )
    representative = F.min(
        struct(col("key.doc_id").isNull().alias("unnamed"), "key", "node")
    )
    groups = Groups.of(fingerprints, ["node"], representative.alias("first"))
    edges = find_near_duplicate_edges(groups.totals, max_distance)
    return fingerprints, replace(
        groups, totals=with_component_minimum(groups.totals, edges, "first")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    doc_idx = tasks.parent_indices(shingle_counts)
    start_idx = tasks.concat_ranges(words.offsets[:-1], shingle_counts)

    # Join all words with single spaces so that every shingle is a slice of one buffer.
    [joined] = words.joined(np.arange(words.offsets[-1]), words.offsets[-1:])
    buffer = joined.as_buffer().to_pybytes()
    byte_offsets = tasks.lengths_to_offsets(
        tasks.numbers(pc.binary_length(words.words)) + 1
    )
    bounds = zip(
        memoryview(byte_offsets[start_idx]),
        memoryview(byte_offsets[start_idx + widths[doc_idx]] - 1),
    )
    hash_iter = (
        xxh64_intdigest(buffer[start:end], _HASH_SEED) for start, end in bounds
    )
    hashes = np.fromiter(hash_iter, "<u8", len(start_idx))

    bin_offsets = doc_idx * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
