"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Documents with identical shingle sets are deduplicated to one representative.
2. A set with too many shingles unique to it cannot match. Probing a sample of the hashes prunes most such sets.
3. Among the remaining sets, similar ones share one of their rarest shingles (prefix filtering). The connected
   components formed by these shingles are called *neighbourhoods*, and no match crosses neighbourhoods.
4. Each neighbourhood is partitioned into bands by set size, and each band into blocks of bounded weight. One or two
   blocks form a *tile*, which one task filters by bitmap and verifies exactly (:mod:`touchline.llm.jaccard_tiles`).
5. Templates can connect dissimilar sets into one very large neighbourhood. When it is cheaper, such a band is split
   into overlapping *candidate groups*: sets with a prefix shingle that has the same ``holder`` (the smallest set id
   containing the shingle). Blocks are only compared within a candidate group.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes. Nothing else is approximate.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    zeroifnull,
)

from touchline.llm.arrays import lengths_to_offsets, to_list_column, slice_text_batches
from touchline.llm.components import connected_components
from touchline.llm.jaccard_tiles import Tile, shingle_sets
from touchline.llm.tables import (
    broadcast_if_small,
    join_aggregate,
    materialize,
    select_texts,
    exclude_keys,
)

# Target shingle count per block. Each set counts as at least MIN_SET_WEIGHT, which also bounds rows per block.
SHINGLES_PER_BLOCK = 1_000_000
MIN_SET_WEIGHT = 500
BAND_RATIO = 2.0

# Target set count for blocks that are replicated only a few times, where a larger block has no benefit.
SMALL_BLOCK_SETS = 64

# Fraction of the hash space probed for unique shingles, on top of the minimum needed to prune a set.
# This only affects how many sets reach the exact count.
PROBE_SLACK = 0.15

_CELL_KEY = ["neighbourhood", "band"]
_CANDIDATE_GROUP_KEY = [*_CELL_KEY, "is_split", "holder"]
_DETAIL_TYPES = {
    "fingerprint": "binary",
    "probes": "array<long>",
    "shingles": "array<long>",
}


class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace, with only A-Z lowercased. A text of fewer than ``width`` words forms a
    single shingle. Null or blank texts have an empty set and never match; rows with a null id never match either.
    Duplicate rows count once. Different texts with the same id each get a row and share a component.
    A very long text remains a single set, which may fill a block. Columns other than ``doc_id`` and ``text`` are
    ignored, and empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        block_shingles: int = SHINGLES_PER_BLOCK,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError("width must be positive and threshold within (0, 1]")
        self._texts = select_texts(docs)
        self._width = width
        self._block_shingles = block_shingles
        self._threshold = Fraction(threshold).limit_denominator(10**6)

    @cached_property
    def members(self) -> DataFrame:
        """Each document's ``doc_id``, ``n_shingles``, ``set_id`` and ``representative`` (smallest id with that set)."""
        sets = materialize(
            self._describe(self._texts, "fingerprint").distinct(), "sets"
        )
        min_doc_ids = (
            sets.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("first"))
        )
        representative = when(
            col("doc_id").isNotNull(), coalesce("first", "doc_id")
        ).alias("representative")
        joined = join_aggregate(sets, min_doc_ids, "fingerprint", "left")
        return materialize(
            joined.select("doc_id", "n_shingles", "set_id", representative), "members"
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected component.

        The first pass compares each block only with the next block and with its band's smallest id, the likely
        original. This connects a large cluster of near-duplicates in linear time. The second pass compares sets
        outside a candidate group's largest component with all of the group's blocks, so no connection is missed.
        """
        blocks = self._blocks
        tile_index = expr(
            "explode(IF(doc_id = hub, sequence(0, blocks), sequence(block - 1, block)))"
        )
        adjacent_tiles = blocks.withColumns(
            {"group": col("doc_id"), "tile": tile_index}
        )
        edges = self._connect(
            adjacent_tiles.filter("tile BETWEEN 0 AND greatest(blocks - 2, 0)"), "tile"
        )
        components = connected_components(
            edges.union(self.members.select("doc_id", "representative"))
        )
        large_bands = blocks.filter("blocks > 2")
        if not large_bands.isEmpty():
            tiles = self._tiles_between_groups(
                _with_component(large_bands, components, "group")
            ).filter("low < high")
            components = connected_components(
                self._connect(tiles, "holder", "low", "high").union(components)
            )
        return _with_component(
            self.members.select("doc_id", "n_shingles"), components, "component_id"
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``jaccard`` for all matching representatives; see :attr:`members`.

        The number of pairs is quadratic in the size of a near-duplicate cluster. :meth:`groups` avoids enumerating them.
        """
        threshold = self._threshold
        tiles = self._tiles_between_groups(
            self._blocks.withColumn("group", col("doc_id"))
        )
        tiles = self._filled(tiles, "holder", "low", "high")
        schema = "left_id long, right_id long, shared long, total long"
        matches = tiles.applyInArrow(
            lambda rows: Tile.of(rows, threshold).all_links(), schema
        ).distinct()
        return matches.filter("left_id != right_id").selectExpr(
            "left_id", "right_id", "shared / total AS jaccard"
        )

    def link_counts(self) -> DataFrame:
        """Return ``doc_id`` and ``n_links``, the number of other documents it matches, including exact duplicates."""
        copy_counts = (
            self.members.dropna()
            .groupBy("representative")
            .agg(count("*").alias("copies"))
        )
        directed_edges = self.pairs().selectExpr(
            "stack(2, left_id, right_id, right_id, left_id) AS (own, representative)"
        )
        match_counts = directed_edges.join(copy_counts, "representative").select(
            col("own").alias("representative"), "copies"
        )
        totals = (
            match_counts.union(copy_counts)
            .groupBy("representative")
            .agg((F.sum("copies") - 1).alias("n_links"))
        )
        return (
            self.members.join(totals, "representative", "left")
            .select("doc_id", "n_links")
            .fillna(0, "n_links")
        )

    def _describe(self, texts: DataFrame, detail: str) -> DataFrame:
        schema = f"doc_id long, n_shingles long, set_id long, {detail} {_DETAIL_TYPES[detail]}"
        return texts.mapInArrow(
            partial(_describe_sets, self._width, self._threshold, detail), schema
        )

    def _least_overlap(self) -> Column:
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return expr(f"(n_shingles * {numerator} + {denominator - 1}) DIV {denominator}")

    @cached_property
    def _sets(self) -> DataFrame:
        """The ``shingles`` of the representatives that remain candidates after probe-based pruning."""
        probes = self._describe(self._texts, "probes").select(
            "set_id", explode("probes").alias("shingle")
        )
        unique_counts = (
            _count_shingle_frequencies(probes)
            .filter("uses = 1")
            .groupBy(col("holder").alias("set_id"))
            .agg(count("*").alias("own"))
        )
        sets = self.members.filter("doc_id = representative AND n_shingles > 0").join(
            unique_counts, "set_id", "left"
        )
        candidates = sets.filter(
            col("n_shingles") - zeroifnull("own") >= self._least_overlap()
        )
        candidates = broadcast_if_small(
            materialize(candidates.select("doc_id", "set_id"), "wanted")
        )
        texts = self._texts.join(candidates, "doc_id", "left_semi").distinct()
        return materialize(
            self._describe(texts, "shingles").join(candidates, ["doc_id", "set_id"]),
            "shingles",
        )

    @cached_property
    def _holders(self) -> DataFrame:
        """Each ``set_id`` with the ``holder`` of each of its shared prefix shingles. Matching sets have one in common."""
        min_overlap = self._least_overlap().alias("needed")
        set_shingles = self._sets.select(
            "set_id", min_overlap, explode("shingles").alias("shingle")
        )
        shared_shingles = set_shingles.join(
            materialize(
                _count_shingle_frequencies(set_shingles).filter("uses > 1"),
                "shared-shingles",
            ),
            "shingle",
        )
        # In this ordering, at least ``needed - 1`` shared shingles precede the rarest one common to two matching sets.
        # Tied shingles have the same holder, so no further tiebreaker is required.
        frequency_rank = row_number().over(
            Window.partitionBy("set_id").orderBy(desc("uses"), "holder")
        )
        prefix_shingles = shared_shingles.withColumn("place", frequency_rank).filter(
            "place >= needed"
        )
        return materialize(
            prefix_shingles.select("set_id", "holder").distinct(), "holders"
        )

    def _neighbours(self) -> DataFrame:
        """Assign a neighbourhood to every set that shares a prefix shingle with another set."""
        components = connected_components(self._holders)
        components = components.union(
            components.select("component", "component").distinct()
        ).toDF("set_id", "neighbourhood")
        return self._sets.drop("shingles").join(components, "set_id")

    @cached_property
    def _blocks(self) -> DataFrame:
        """Block assignments for each set, in its primary size band and any lower band that could contain a match."""
        primary_band, min_band = (
            floor(log(BAND_RATIO, size))
            for size in (col("n_shingles"), self._least_overlap())
        )
        banded = self._neighbours().withColumn(
            "band", explode(sequence(min_band, primary_band))
        )
        banded = banded.withColumns(
            {
                "at_home": col("band") == primary_band,
                "weight": greatest("n_shingles", lit(MIN_SET_WEIGHT)),
            }
        )
        n_blocks = greatest(
            self._blocks_for(F.sum("weight")), ceil(count("*") / SMALL_BLOCK_SETS)
        )
        band_stats = banded.groupBy(_CELL_KEY).agg(
            n_blocks.alias("blocks"), F.min("doc_id").alias("hub")
        )
        return materialize(
            join_aggregate(banded, band_stats, _CELL_KEY).withColumn(
                "block", pmod("set_id", "blocks")
            ),
            "blocks",
        )

    def _blocks_for(self, weight: Column) -> Column:
        return ceil(weight / self._block_shingles)

    def _tiles_between_groups(self, sets: DataFrame) -> DataFrame:
        """Build tiles of a ``low`` and a ``high`` block that cover each candidate group's pairs.

        Pairs within the group's largest component are not covered.
        """
        sets = sets.drop("block", "blocks", "hub")
        unsplit = sets.withColumns(
            {"is_split": lit(False), "holder": col("neighbourhood")}
        )
        split = sets.join(self._holders, "set_id").withColumn("is_split", lit(True))
        members = materialize(unsplit.unionByName(split), "circles")

        in_largest = col("group") == col("largest")
        n_inner = col("inner")
        n_outer = col("outer")
        block = when(in_largest, n_outer + pmod("set_id", n_inner)).otherwise(
            pmod("set_id", n_outer)
        )
        paired_blocks = sequence(
            lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
        )
        assignments = join_aggregate(
            members, self._cheapest_circles(members), _CANDIDATE_GROUP_KEY
        ).withColumn("block", block)
        assignments = assignments.withColumn("partner", explode(paired_blocks))
        return assignments.withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )

    def _cheapest_circles(self, members: DataFrame) -> DataFrame:
        """Return the block counts for each candidate group that has multiple components.

        ``inner`` is the number of blocks for the ``largest`` component, and ``outer`` the number for the rest.
        Each band is kept as one candidate group or split, whichever replicates fewer shingles across tiles. Both
        options find all matches. Inner blocks weigh no more than the remaining sets they are compared with, so a
        large cluster with a few outliers is distributed over many tasks.
        """
        component_weights = members.groupBy(*_CANDIDATE_GROUP_KEY, "group").agg(
            F.sum("weight").alias("weight")
        )
        candidate_groups = component_weights.groupBy(_CANDIDATE_GROUP_KEY).agg(
            F.max(struct("weight", "group"))["group"].alias("largest"),
            F.max("weight").cast("double").alias("inside"),
            (F.sum("weight") - F.max("weight")).cast("double").alias("outside"),
        )
        inner_weight = col("inside")
        outer_weight = col("outside")
        n_small_blocks = floor(
            inner_weight
            / greatest(outer_weight, lit(SMALL_BLOCK_SETS * MIN_SET_WEIGHT))
        )
        n_inner = greatest(self._blocks_for(inner_weight), n_small_blocks)
        n_outer = self._blocks_for(outer_weight)
        candidate_groups = materialize(
            candidate_groups.filter(outer_weight > 0).withColumns(
                {"inner": n_inner, "outer": n_outer}
            ),
            "circle-sizes",
        )
        replication_cost = outer_weight * (
            col("inner") + col("outer")
        ) + inner_weight * col("outer")
        split_savings = F.sum(
            when(col("is_split"), -replication_cost).otherwise(replication_cost)
        )
        split_decisions = candidate_groups.groupBy(_CELL_KEY).agg(
            (split_savings > 0).alias("is_split")
        )
        return join_aggregate(
            candidate_groups, split_decisions, [*_CELL_KEY, "is_split"]
        ).drop("inside", "outside")

    def _filled(self, tiles: DataFrame, *tile_keys: str) -> GroupedData:
        """Attach the shingle arrays and group by tile. Joining them last keeps them out of earlier shuffles."""
        with_shingles = tiles.join(
            self._sets.select("doc_id", "set_id", "shingles"), ["doc_id", "set_id"]
        )
        return with_shingles.repartition(*_CELL_KEY, *tile_keys).groupBy(
            *_CELL_KEY, *tile_keys
        )

    def _connect(self, tiles: DataFrame, *tile_keys: str) -> DataFrame:
        threshold = self._threshold
        grouped_tiles = self._filled(tiles, *tile_keys)
        schema = "left_id long, right_id long"
        return grouped_tiles.applyInArrow(
            lambda rows: Tile.of(rows, threshold).spanning_links(), schema
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each :class:`JaccardJoin` component, preserving all columns.

    If several rows share that id, keep the first, ordered by text and then by the other columns. Each text
    with no words forms its own component, and all rows with a null id are kept.
    """
    components = JaccardJoin(docs, width, threshold).groups()
    near_duplicate_ids = components.filter("doc_id != component_id").select("doc_id")
    repeated_ids = (
        docs.groupBy("doc_id")
        .agg(count("doc_id").alias("rows"))
        .filter("rows > 1")
        .select("doc_id")
    )
    repeated_ids = materialize(repeated_ids, "repeated-ids")
    unique_docs = exclude_keys(
        docs, col("doc_id"), near_duplicate_ids.union(repeated_ids)
    )
    if repeated_ids.isEmpty():
        return unique_docs
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    repeated_rows = rows.join(
        repeated_ids.subtract(near_duplicate_ids), "doc_id", "left_semi"
    )
    first_rows = repeated_rows.groupBy("doc_id").agg(
        min_by("row", struct("text", to_json("row"))).alias("row")
    )
    return unique_docs.union(first_rows.select("row.*"))


def _describe_sets(
    width: int, threshold: Fraction, detail: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle set's size and hash, plus its fingerprint, shingles or probes (low-hash shingles)."""
    max_probe_hash = np.uint64(
        min(int((1 - threshold + PROBE_SLACK) * 2**64), 2**64 - 1)
    )
    for batch in slice_text_batches(batches):
        sets = list(shingle_sets(batch["text"], width))
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        set_ids = np.frombuffer(b"".join(digest[:8] for digest in digests), np.int64)
        if detail == "fingerprint":
            column = pa.array(digests, pa.binary())
        else:
            hash_arrays = (
                [shingles[shingles <= max_probe_hash] for shingles in sets]
                if detail == "probes"
                else sets
            )
            column = to_list_column(
                np.concatenate(hash_arrays).view(np.int64),
                lengths_to_offsets(list(map(len, hash_arrays))),
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "set_id": set_ids,
                detail: column,
            }
        )


def _count_shingle_frequencies(set_shingles: DataFrame) -> DataFrame:
    """Return each ``shingle`` with its frequency (``uses``) and the smallest set id containing it (``holder``)."""
    return set_shingles.groupBy("shingle").agg(
        count("*").alias("uses"), F.min("set_id").alias("holder")
    )


def _with_component(df: DataFrame, components: DataFrame, output_col: str) -> DataFrame:
    joined = df.join(components.toDF("doc_id", output_col), "doc_id", "left")
    return joined.withColumn(output_col, coalesce(output_col, "doc_id"))
