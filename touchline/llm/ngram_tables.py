"""Distributed counting and lookup between token chunks and a sharded n-gram table.

A chunk sends each distinct n-gram once to the shard for its key and saves the returned *entry*: the n-gram's count
and its index in the shard. The shard either looks up the key or aggregates counts while responding, in which case it
also assigns one chunk as the n-gram's *owner*. Entries give a chunk the count of each n-gram's suffix and the index
of its context, so aggregating over a context's continuations needs no join, and later shuffles use indices, not keys.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.llm.arrays import factorise_hashes, representative_indices
from touchline.llm.shards import (
    BucketedTable,
    pack,
    split_keys_by_shard,
    concat_column_sets,
    unpack,
    unpack_ragged,
)
from touchline.llm.tables import get_parallelism, text_or_empty
from touchline.llm.token_chunks import (
    CHUNK_BYTES,
    TOKENS_SCHEMA,
    Chunk,
    build_token_chunks,
)
from touchline.workspace import scratch_folder

# Bytes of input text per bucket, for both the chunk table and the n-gram table.
BUCKET_BYTES = 32 << 20

# Per-context aggregates: ``freed`` is the count that discounting removes from the context's continuations, and
# ``below`` is the discounted count of the same continuations at the next lower order.
MASSES = ("freed", "below")


def _build_schema(*packed_columns: str, **extra_fields: pa.DataType) -> pa.Schema:
    """Build a schema for rows keyed by ``shard`` and n-gram order ``n``."""
    return pa.schema(
        {
            "shard": pa.int64(),
            "n": pa.int64(),
            **dict.fromkeys(packed_columns, pa.binary()),
            **extra_fields,
        }
    )


# One row stores the keys, the counts and a histogram of low counts. Another stores the masses in the same key order.
_NGRAMS_SCHEMA = _build_schema(
    "key", "count", *MASSES, frequencies=pa.list_(pa.int64()), tokens=pa.int64()
)
_REQUESTS_SCHEMA = _build_schema("key", "count", chunk=pa.int64())
# ``tally`` is the count shifted left by one bit, with the low bit set for the owner.
_ENTRIES_SCHEMA = _build_schema("tally", "place", chunk=pa.int64())
_COUNTED_SCHEMA = pa.unify_schemas([_NGRAMS_SCHEMA, _ENTRIES_SCHEMA])
_CONTRIBUTIONS_SCHEMA = _build_schema("place", *MASSES)
_FETCHED_SCHEMA = _build_schema(*MASSES, chunk=pa.int64())

Masses = Mapping[str, np.ndarray]


def open_ngram_table(
    spark: SparkSession, folder: str, num_buckets: int
) -> BucketedTable:
    """Return a handle to the n-gram table in ``folder``."""
    return BucketedTable(spark, folder, _NGRAMS_SCHEMA, "shard", num_buckets)


class NgramEntries:
    """The entries for a chunk's distinct n-grams of order ``n``, sorted by key."""

    def __init__(self, rows: pa.Table, n: int):
        self._rows = _filter_by_order(rows.select(_ENTRIES_SCHEMA.names), n)
        self._tallies, self._bounds = unpack_ragged(self._rows["tally"], np.int64)

    @cached_property
    def counts(self) -> np.ndarray:
        """Each n-gram's count in the table."""
        return self._tallies >> 1

    @property
    def owned(self) -> np.ndarray:
        """The indices of the n-grams owned by this chunk. Every counted n-gram has exactly one owner."""
        return np.flatnonzero(self._tallies & 1)

    def shares(self, masses: Masses) -> dict:
        """Pack the nonzero mass contributions into one row per shard, along with their target indices."""
        nonzero = np.flatnonzero(sum(masses.values()) > 0)
        offsets = np.searchsorted(nonzero, self._bounds)
        nonempty = np.flatnonzero(np.diff(offsets))
        columns = {"place": unpack(self._rows["place"], np.uint64), **masses}
        packed = {
            name: pack(values.take(nonzero), np.unique(offsets))
            for name, values in columns.items()
        }
        return {
            name: self._rows[name].take(nonempty) for name in ("shard", "n")
        } | packed


@dataclass(frozen=True)
class ChunkedCorpus:
    """Token chunks covering ``size`` bytes of text in total, and the ``table`` that stores them with their entries."""

    chunks: DataFrame
    table: BucketedTable
    size: int

    @classmethod
    @contextmanager
    def of(
        cls, docs: DataFrame, training: Column, chunk_bytes: int = CHUNK_BYTES
    ) -> Iterator["ChunkedCorpus"]:
        """Build a corpus from ``docs`` in a scratch folder that is deleted when the context exits."""
        size = docs.agg(F.sum(octet_length(text_or_empty()) + 8)).first()[0] or 0
        schema = pa.unify_schemas([TOKENS_SCHEMA, _ENTRIES_SCHEMA])
        num_buckets = max(get_parallelism(docs), size // BUCKET_BYTES + 1)
        with scratch_folder(docs.sparkSession, "chunks") as folder:
            table = BucketedTable(
                docs.sparkSession, folder, schema, "chunk", num_buckets
            )
            table.append(build_token_chunks(docs, training, chunk_bytes))
            yield cls(table.read(), table, size)

    def count_into(self, ngrams: BucketedTable, order: int, histogram_cap: int) -> None:
        """Write the training texts' n-gram counts to an empty table, and save the entries for all texts.

        The last bin of the ``frequencies`` histogram, ``histogram_cap``, also includes all higher counts. The highest
        order is processed first, so that the largest shuffle runs while the disk is still empty.
        """
        for n in range(order, 0, -1):
            self._count(ngrams, n, n < order, histogram_cap)

    def look_up(self, ngrams: BucketedTable, order: int) -> None:
        """Look up the n-grams of all texts in an existing table and save the resulting entries."""
        for n in range(order, 0, -1):
            stored = (
                ngrams.read()
                .where(f"n = {n} AND tokens > 0")
                .select("shard", "key", "count")
                .groupBy("shard")
            )
            cogrouped = (
                self._questions(n, ngrams.buckets).groupBy("shard").cogroup(stored)
            )
            self.table.append(
                self.table.gather(
                    cogrouped.applyInArrow(
                        _lookup_entries, from_arrow_schema(_ENTRIES_SCHEMA)
                    )
                )
            )

    def sum_masses(
        self,
        ngrams: BucketedTable,
        contributions_fn: Callable[[pa.Table], Iterator[dict]],
    ) -> None:
        """Sum the mass contributions (:meth:`NgramEntries.shares`) of all chunks and append the totals to the table."""
        chunks = self.table.read().groupBy("chunk")
        contributions = chunks.applyInArrow(
            lambda rows: concat_column_sets(
                _CONTRIBUTIONS_SCHEMA, contributions_fn(rows)
            ),
            from_arrow_schema(_CONTRIBUTIONS_SCHEMA),
        )
        ngrams.append(
            ngrams.gather(contributions)
            .groupBy("shard")
            .applyInArrow(_sum_contributions, from_arrow_schema(_NGRAMS_SCHEMA))
        )

    def with_masses(
        self,
        ngrams: BucketedTable,
        order: int,
        chunk_filter: Column,
        chunk_fn: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``chunk_fn`` to each chunk matching ``chunk_filter``, with its per-order entries and context masses."""

        def process_chunk(rows: pa.Table, fetched: pa.Table) -> pa.Table:
            entries = [NgramEntries(rows, n) for n in range(1, order + 1)]
            masses = []
            for n, order_entries in enumerate(entries[:-1], 1):
                columns = _filter_by_order(fetched, n)
                masses.append(
                    {
                        name: unpack(columns[name], np.float64)
                        * (order_entries.counts > 0)
                        for name in MASSES
                    }
                )
            return chunk_fn(Chunk.of(rows), entries, masses)

        chunks = self.table.read().where(chunk_filter)
        requests = (
            chunks.where(col("n") < order)
            .select("shard", "n", "chunk", "place")
            .groupBy("shard")
        )
        stored = (
            ngrams.read()
            .where("tokens IS NULL")
            .select("shard", "n", *MASSES)
            .groupBy("shard")
        )
        fetched = requests.cogroup(stored).applyInArrow(
            _fetch_masses, from_arrow_schema(_FETCHED_SCHEMA)
        )
        return (
            chunks.groupBy("chunk")
            .cogroup(fetched.groupBy("chunk"))
            .applyInArrow(process_chunk, schema)
        )

    def _count(
        self, ngrams: BucketedTable, n: int, include_indices: bool, histogram_cap: int
    ) -> None:
        shards = ngrams.gather(self._questions(n, ngrams.buckets)).groupBy("shard")
        counted = shards.applyInArrow(
            lambda rows: _count_shard(rows, include_indices, histogram_cap),
            from_arrow_schema(_COUNTED_SCHEMA),
        )
        with scratch_folder(ngrams.spark, "counted") as folder:
            staging_table = replace(ngrams, folder=folder, schema=_COUNTED_SCHEMA)
            staging_table.append(counted)
            staged = staging_table.read()
            self.table.append(
                self.table.gather(
                    staged.where("chunk IS NOT NULL").select(_ENTRIES_SCHEMA.names)
                )
            )
            ngrams.append(staged.where("chunk IS NULL"))

    def _questions(self, n: int, num_buckets: int) -> DataFrame:
        def build_requests(rows: pa.Table) -> pa.Table:
            chunk = Chunk.of(rows)
            keys, ngram_ids = chunk.grams(n)
            counts = np.bincount(ngram_ids[chunk.trains], minlength=len(keys))[
                : len(keys)
            ]
            shards, offsets = split_keys_by_shard(keys, num_buckets)
            routing = {
                "shard": shards,
                "n": np.full(len(shards), n),
                "chunk": pa.repeat(rows["chunk"][0], len(shards)),
            }
            return concat_column_sets(
                _REQUESTS_SCHEMA,
                [
                    routing
                    | {"key": pack(keys, offsets), "count": pack(counts, offsets)}
                ],
            )

        return self.chunks.groupBy("chunk").applyInArrow(
            build_requests, from_arrow_schema(_REQUESTS_SCHEMA)
        )


def _filter_by_order(rows: pa.Table, n: int) -> pa.Table:
    return rows.filter(pc.equal(rows["n"], n)).sort_by("shard")


def _routing_columns(questions: pa.Table) -> dict:
    return {name: questions[name] for name in ("shard", "n", "chunk")}


def _count_shard(
    questions: pa.Table, include_indices: bool, histogram_cap: int
) -> pa.Table:
    """Aggregate a shard's requests into a row of counts, and return it with the entries for each request."""
    requested_keys, offsets = unpack_ragged(questions["key"], np.uint64)
    keys, key_ids = factorise_hashes(requested_keys)
    partial_counts = unpack(questions["count"], np.int64)
    counts = np.bincount(key_ids, partial_counts).astype(np.int64)
    known = counts > 0
    owner_candidates = np.flatnonzero(partial_counts)
    tallies = 2 * counts.take(key_ids)
    tallies[
        owner_candidates.take(
            representative_indices(key_ids.take(owner_candidates), len(keys))[known]
        )
    ] += 1
    parts = [_routing_columns(questions) | {"tally": pack(tallies, offsets)}]
    if include_indices:
        parts[0]["place"] = pack(
            (known.cumsum() - known).take(key_ids).view(np.uint64), offsets
        )
    if known.any():
        keys, counts = keys[known], counts[known]
        summary = {
            "frequencies": [np.bincount(np.minimum(counts, histogram_cap))],
            "tokens": [counts.sum()],
        }
        routing = {name: questions[name][:1] for name in ("shard", "n")}
        parts.append(routing | {"key": pack(keys), "count": pack(counts)} | summary)
    return concat_column_sets(_COUNTED_SCHEMA, parts)


def _lookup_entries(questions: pa.Table, stored: pa.Table) -> pa.Table:
    requested_keys, offsets = unpack_ragged(questions["key"], np.uint64)
    keys = unpack(stored["key"], np.uint64)
    counts = unpack(stored["count"], np.int64)
    indices = keys.searchsorted(requested_keys)
    tallies = (
        2
        * np.append(counts, 0).take(indices)
        * (np.append(keys, np.uint64(0)).take(indices) == requested_keys)
    )
    response = {
        "tally": pack(tallies, offsets),
        "place": pack(indices.view(np.uint64), offsets),
    }
    return concat_column_sets(_ENTRIES_SCHEMA, [_routing_columns(questions) | response])


def _sum_contributions(shares: pa.Table) -> pa.Table:
    parts = []
    for n in shares["n"].unique().to_pylist():
        contributions = _filter_by_order(shares, n)
        indices = unpack(contributions["place"], np.uint64).view(np.int64)
        sums = {
            name: pack(np.bincount(indices, unpack(contributions[name], np.float64)))
            for name in MASSES
        }
        parts.append({"shard": contributions["shard"][:1], "n": [n], **sums})
    return concat_column_sets(_NGRAMS_SCHEMA, parts)


def _fetch_masses(questions: pa.Table, stored: pa.Table) -> pa.Table:
    parts = []
    for n in questions["n"].unique().to_pylist():
        requests, masses = _filter_by_order(questions, n), _filter_by_order(stored, n)
        indices, offsets = unpack_ragged(requests["place"], np.uint64)
        columns = {
            name: np.append(unpack(masses[name], np.float64), 0) for name in MASSES
        }
        response = {
            name: values.take(indices.view(np.int64), mode="clip")
            for name, values in columns.items()
        }
        parts.append(
            _routing_columns(requests)
            | {name: pack(values, offsets) for name, values in response.items()}
        )
    return concat_column_sets(_FETCHED_SCHEMA, parts)
