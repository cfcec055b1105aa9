"""Pre-tokenized corpus format for jobs that make multiple passes over n-grams.

A *chunk* stores a few megabytes of complete documents in one row, as a vocabulary (``spellings``) sorted by hash
and a stream of token IDs. The empty token marks the end of a document and, when used as context, its start.
Every stream begins with it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.llm.arrays import (
    lengths_to_offsets,
    to_ragged_bytes,
    chain,
    hash_spans,
    to_list_column,
    lower_ascii,
    ranges,
    factorise_hashes,
    join_words_with_spaces,
    slice_text_batches,
    representative_indices,
    word_spans,
)
from touchline.llm.shards import pack, unpack
from touchline.llm.spelling import count_bytes, spelling_bounds
from touchline.llm.tables import row_key, spread, text_or_empty

CHUNK_BYTES = 4 << 20

_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "text_hash": pa.int64(), "trains": pa.bool_()}
)
TOKENS_SCHEMA = pa.schema(
    {"documents": pa.list_(_DOCUMENT_TYPE), "byte_counts": pa.list_(pa.int64())}
    | dict.fromkeys(("sizes", "stream", "spellings"), pa.binary())
)


def build_token_chunks(
    docs: DataFrame, is_training: Column, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Tokenize documents into chunks with the :data:`TOKENS_SCHEMA` columns and a ``chunk`` ID.

    The ID is only stable once the table is materialized. ``byte_counts`` only covers tokens from rows where
    ``is_training`` is true.
    """
    document = row_key().withField("trains", coalesce(is_training, lit(False)))
    texts = spread(
        docs.select(document.alias("document"), text_or_empty().alias("text"))
    )
    chunks = texts.mapInArrow(
        partial(_encode_chunks, chunk_bytes), from_arrow_schema(TOKENS_SCHEMA)
    )
    return chunks.withColumn("chunk", monotonically_increasing_id())


def get_chunk_spellings(table: pa.Table) -> np.ndarray:
    """Return the decompressed vocabulary bytes of the single chunk in ``table``."""
    return np.frombuffer(
        zstandard.decompress(table["spellings"].drop_null()[0].as_buffer()), np.uint8
    )


@dataclass(frozen=True)
class Chunk:
    """A decoded chunk. The token IDs of document ``i`` are ``stream[1:][bounds[i]:bounds[i + 1]]``."""

    documents: pa.StructArray
    bounds: np.ndarray
    stream: np.ndarray
    spellings: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Chunk":
        """Decode the single chunk in ``table``. All other rows are expected to be null in the chunk columns."""
        sizes, stream = (
            unpack(table[name].drop_null(), np.int64) for name in ("sizes", "stream")
        )
        return cls(
            table["documents"].drop_null()[0].values,
            lengths_to_offsets(sizes),
            stream,
            get_chunk_spellings(table),
        )

    @cached_property
    def trains(self) -> np.ndarray:
        """Boolean mask of the stream positions that belong to training documents."""
        is_training = self.documents.field("trains").to_numpy(zero_copy_only=False)
        return np.append(False, is_training.repeat(np.diff(self.bounds)))

    @cached_property
    def _word_keys(self) -> np.ndarray:
        offsets = spelling_bounds(self.spellings)
        return hash_spans(self.spellings, offsets[:-1], np.diff(offsets) - 1)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram keys and the ID of the n-gram ending at each stream position.

        Each key is a hash of the context and suffix keys. N-grams that would cross a document boundary get a
        sentinel ID, one past the last valid ID.
        """
        if n == 1:
            return self._word_keys, self.stream
        word_keys = self._word_keys.take(self.stream)
        keys = reduce(
            lambda acc, _: chain(np.roll(acc, 1), acc), range(n - 1), word_keys
        )
        invalid_positions = ranges(
            self.bounds[:-1] + 1, np.minimum(np.diff(self.bounds), n - 2)
        )
        keys[0] = keys[invalid_positions] = np.iinfo(np.uint64).max
        distinct_keys, ngram_ids = factorise_hashes(keys)
        return distinct_keys[:-1], ngram_ids


def _encode_chunks(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, chunk_bytes):
        data, byte_offsets = to_ragged_bytes(batch["text"])
        spans = word_spans(data, byte_offsets)
        word_offsets = np.searchsorted(spans[0], byte_offsets)
        starts, lengths = (np.insert(values, word_offsets, 0) for values in spans)
        data = np.append(lower_ascii(data), np.uint8(0))
        keys, stream = factorise_hashes(hash_spans(data, starts, lengths))
        vocab_positions = representative_indices(stream, len(keys))
        spellings, _ = join_words_with_spaces(
            data, starts.take(vocab_positions), lengths.take(vocab_positions)
        )
        sizes = np.diff(word_offsets) + 1
        chunk = Chunk(
            batch["document"].cast(_DOCUMENT_TYPE),
            lengths_to_offsets(sizes),
            stream,
            spellings,
        )
        list_values = chunk.documents, count_bytes(
            spellings, np.bincount(stream[chunk.trains], minlength=len(keys))
        )
        binary_columns = (
            pack(sizes),
            pack(stream),
            [zstandard.compress(spellings.data, 1)],
        )
        yield pa.record_batch(
            [
                *(to_list_column(values, [0, len(values)]) for values in list_values),
                *binary_columns,
            ],
            schema=TOKENS_SCHEMA,
        )
