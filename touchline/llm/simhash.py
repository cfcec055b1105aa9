"""Near-duplicate detection with SimHash (Charikar 2002), linking documents by fingerprint Hamming distance.

Texts are read once, and all later steps use 16 bytes per document. Identical fingerprints are deduplicated with
map-side aggregation before comparison, so a group of exact duplicates costs the same as one document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from xxhash import xxh64_intdigest

from touchline.llm.arrays import (
    lengths_to_offsets,
    to_ragged_bytes,
    lower_ascii,
    ranges,
    join_words_with_spaces,
    slice_text_batches,
    word_spans,
)
from touchline.llm.hamming_join import cluster_fingerprints
from touchline.llm.pigeonhole import BITS
from touchline.llm.tables import (
    join_aggregate,
    materialize,
    materialize_with_cleanup,
    select_texts,
)

SHINGLE_WORDS = 5
RADIUS = 4
HASH_SEED = 42


def fingerprint_documents(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's ``doc_id`` and SimHash ``fingerprint``, the bitwise majority of its shingle hashes.

    Shingles are ``width`` words, ASCII-lowercased, joined by spaces and hashed with XXH64; every occurrence counts.
    Shorter texts form a single shingle. Null, empty and blank texts have fingerprint 0. Tied bits resolve to 0.
    """
    if width < 1:
        raise ValueError(f"a shingle cannot have {width} words")
    return select_texts(docs).mapInArrow(
        partial(_fingerprint_batches, width=width), "doc_id long, fingerprint long"
    )


def simhash_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    All fingerprint pairs within Hamming distance ``radius`` are linked, with no false negatives. Texts without words
    share fingerprint 0 and therefore a component. Long texts are not truncated. There is one output row per input
    row, including duplicates, so empty input gives no rows. Rows that share an id are clustered by their own texts,
    and a component with only null ids has a null ``component_id``. Other columns are ignored.
    """

    def build_groups() -> DataFrame:
        fingerprints = materialize(fingerprint_documents(docs, width), "fingerprints")
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
            "distinct",
        )
        clustered = distinct.join(
            cluster_fingerprints(distinct, radius), "fingerprint", "left"
        )
        with_roots = clustered.withColumn("root", coalesce("root", "fingerprint"))
        component_ids = with_roots.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        assignments = join_aggregate(with_roots, component_ids, "root").select(
            "fingerprint", "component_id"
        )
        return fingerprints.join(assignments, "fingerprint").select(
            "doc_id", "fingerprint", "component_id"
        )

    return materialize_with_cleanup(docs.sparkSession, "simhash-groups", build_groups)


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        data, text_bounds = to_ragged_bytes(batch["text"])
        starts, lengths = word_spans(data, text_bounds)
        normalized, offsets = join_words_with_spaces(lower_ascii(data), starts, lengths)
        word_bounds = np.searchsorted(starts, text_bounds)
        n_words = np.diff(word_bounds)
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        shingle_starts = ranges(word_bounds[:-1], n_shingles)
        shingle_ends = shingle_starts + np.minimum(n_words, width).repeat(n_shingles)
        text, spans = normalized.tobytes(), zip(
            offsets[shingle_starts].data, (offsets[shingle_ends] - 1).data, strict=True
        )
        hashes = np.fromiter(
            (xxh64_intdigest(text[start:end], HASH_SEED) for start, end in spans),
            np.uint64,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": _majority_bits(hashes, n_shingles),
            }
        )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the strict bitwise majority of each row's hashes. ``counts`` is the number of hashes per row."""
    nonempty_rows = np.flatnonzero(counts)
    result = np.zeros(len(counts), np.int64)
    starts = lengths_to_offsets(counts)[nonempty_rows]
    signed_hashes = hashes.view(np.int64)
    for bit in range(BITS):
        votes = np.add.reduceat(signed_hashes >> bit & 1, starts)
        result[nonempty_rows] |= (2 * votes > counts[nonempty_rows]).astype(
            np.int64
        ) << bit
    return result
