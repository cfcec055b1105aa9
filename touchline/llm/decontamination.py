"""Finds and drops documents that contain benchmark passages, verbatim or lightly edited.

The benchmark is split into blocks, which tasks load from the shared directory. Each block requires one scan of the
corpus, which is never shuffled. See :mod:`touchline.llm.qgram_filter` for the search and the match criteria.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    collect_set,
    count,
    flatten,
    length,
    size,
)

from touchline.llm.arrays import to_list_column, find_run_offsets, slice_text_batches
from touchline.llm.qgram_filter import MatchRule, QGramIndex
from touchline.llm.tables import (
    materialize,
    row_key,
    new_step_path,
    select_texts,
    exclude_keys,
)
from touchline.workspace import child, glob_paths, distribute_file

BLOCK_CHARS = 1_000_000

_MATCH_FIELDS = ["item_id", "start", "end", "edits"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return each document's ``doc_id`` and its ``matches`` against the ``benchmark`` (``item_id``, ``text``).

    A match merges overlapping passages of one item. It has the ``item_id``, the ``start`` and exclusive ``end`` in
    code points, and the minimum edit distance among those passages (``edits``). Null text in either table is treated
    as empty and matches nothing. Null ids are preserved, duplicate rows count once, and other columns are ignored.
    An empty benchmark produces no matches. Very long texts are searched in full, in overlapping chunks.
    """
    return _find_matches(docs, benchmark, rule, block_chars).select(
        "row.doc_id", "matches"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` finds no match, preserving all columns."""
    matches = _find_matches(docs, benchmark, rule, block_chars)
    return exclude_keys(
        docs, row_key(), matches.filter(size("matches") > 0).select("row")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> DataFrame:
    texts = select_texts(docs).select(row_key().alias("row"), "text")
    match_ddl = ",".join(f"{name}:long" for name in _MATCH_FIELDS)
    schema = (
        f"row struct<doc_id:long,text_hash:long>, matches array<struct<{match_ddl}>>"
    )
    results = [
        texts.mapInArrow(partial(_search, block, rule), schema)
        for block in _blocks(benchmark, block_chars)
    ]
    merged_matches = array_sort(array_distinct(flatten(collect_set("matches"))))
    return (
        reduce(DataFrame.union, results)
        .groupBy("row")
        .agg(merged_matches.alias("matches"))
    )


def _blocks(benchmark: DataFrame, block_chars: int) -> list[str]:
    """Repartition the items evenly into one or more files averaging at most ``block_chars`` characters."""
    items = benchmark.select(
        col("item_id").cast("long"), col("text").cast("string")
    ).dropna(subset="text")
    n_items, n_chars = items.agg(count("*"), F.sum(length("text"))).fillna(0).first()
    spark = benchmark.sparkSession
    n_blocks = max(min(math.ceil(n_chars / block_chars), n_items), 1)
    output_dir = new_step_path(spark, "benchmark")
    materialize(items.toDF("item_id", "text").repartition(n_blocks), path=output_dir)
    files = glob_paths(spark, child(output_dir, "part-*"))
    if not files:
        raise FileNotFoundError(f"{output_dir} holds no block of the benchmark")
    return [distribute_file(spark, file) for file in files]


def _search(
    block: str, rule: MatchRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with pq.ParquetFile(SparkFiles.get(block)) as file:
        items = file.read(use_threads=False)
    index = QGramIndex(items["text"].to_pylist(), rule)
    item_ids = items["item_id"].combine_chunks()
    for batch in slice_text_batches(batches):
        text_idx, item_idx, *spans = _merge_overlapping(index.search(batch["text"]))
        matches = pa.StructArray.from_arrays(
            [item_ids.take(item_idx), *map(pa.array, spans)], _MATCH_FIELDS
        )
        match_offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
        yield pa.record_batch(
            {"row": batch["row"], "matches": to_list_column(matches, match_offsets)}
        )


def _merge_overlapping(passages: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge overlapping passages into arrays of text, item, start, end and minimum edit distance, sorted by text."""
    text, item, start, end, edits = passages[np.lexsort(passages.T[::-1])].T
    offset = np.cumsum(
        (np.diff(text, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0)
    ) * (end.max(initial=0) + 1)
    running_end = np.maximum.accumulate(end + offset)
    run_starts = find_run_offsets(
        np.cumsum(start + offset > np.append(-1, running_end)[:-1])
    )[:-1]
    max_end = np.maximum.reduceat(end, run_starts)
    min_edits = np.minimum.reduceat(edits, run_starts)
    return text[run_starts], item[run_starts], start[run_starts], max_end, min_edits
