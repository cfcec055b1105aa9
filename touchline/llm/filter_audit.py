"""Measures what each of several filters removes, for every order in which they could be applied.

A filter is represented only by a table of the ids that fail it, so it can be a per-document rule or the output of
any job, such as deduplication. The rows that pass a prefix of an order depend only on the set of filters in that
prefix. Ids are therefore paired with those sets after the shuffle, and each pair is evaluated with anti joins and
semi joins against the id tables. Only the aggregated counts are then expanded to all orders.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    inline,
    length,
    lit,
    map_from_entries,
    max_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    zeroifnull,
)

from touchline.functions.columns import array_literal, named
from touchline.llm.expressions import let
from touchline.llm.tables import (
    join_aggregate,
    materialize,
    materialize_with_cleanup,
    spread,
    new_step_path,
    text_or_empty,
)

# Seven filters give 5,040 orders, and every failing id is paired with 128 filter subsets.
MAX_FILTERS = 7

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def store_id_tables(
    ids: Mapping[str, DataFrame], path: str | None = None
) -> dict[str, DataFrame]:
    """Write single-column tables to a new directory in one job, and read each back as an ``id`` table."""
    tables = (
        table.toDF("id").withColumn("relation", lit(index))
        for index, table in enumerate(ids.values())
    )
    combined = reduce(DataFrame.union, tables)
    spark = combined.sparkSession
    path = path or new_step_path(spark, "ids")
    combined.write.partitionBy("relation").parquet(path)
    stored = spark.read.schema(combined.schema).parquet(path)
    return {
        name: stored.filter(col("relation") == index).select("id")
        for index, name in enumerate(ids)
    }


def audit_filters(
    docs: DataFrame,
    failing: Mapping[str, DataFrame],
    labelled: Mapping[str, DataFrame] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row of counts per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``docs`` has an ``id`` and a ``part`` per document. ``failing`` has one id table per filter, and ``labelled``
    one per label. A filter order is the filter names joined by ``separator``. The counts are:

    - ``kept``: rows remaining after the step, and ``removed``: rows dropped by it;
    - ``redundant``: rows that fail the step's filter but were removed earlier;
    - ``unique_fails``: rows that fail only the step's filter;
    - ``<label>_lost``: rows with that label removed by the step;
    - ``shapley``: rows removed by the filter, summed over all orders.

    A null part is treated as the empty string. Duplicate documents are counted separately, and a document with a
    null id passes every filter. Duplicate and unmatched ids in the id tables have no effect. Empty ``docs``
    produce no rows. Other columns are ignored.
    """
    if not 1 <= len(failing) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters, not {len(failing)}"
        )
    docs = docs.select(
        "id", coalesce(col("part").cast("string"), lit("")).alias("part")
    )
    losses = {
        f"{label}_lost": ids.select("id") for label, ids in (labelled or {}).items()
    }
    counts = _count_relations(
        docs, [ids.select("id") for ids in failing.values()], losses
    )
    return _expand_filter_orders(counts, list(failing), list(losses), separator)


def _count_relations(
    docs: DataFrame, failing: Sequence[DataFrame], losses: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows of each ``relation`` by ``part``, ``prefix`` and ``next``. The last two are filter bitmasks."""
    full_mask = (1 << len(failing)) - 1
    tagged = (
        ids.select(col("id").alias("failed"), lit(1 << n).alias("filter"))
        for n, ids in enumerate(failing)
    )
    failures = reduce(DataFrame.union, tagged)

    def fails_any(filter_mask: Column) -> Column:
        return (col("id") == col("failed")) & (
            filter_mask.bitwiseAND(col("filter")) != 0
        )

    def find_next_failures(df: DataFrame) -> DataFrame:
        steps = df.withColumn(
            "next", explode(array_literal((1 << n for n in range(len(failing))), "INT"))
        )
        return steps.filter("prefix & next = 0").join(
            failures, fails_any(col("next")), "left_semi"
        )

    # Documents that fail no filter pass every prefix, so count them once instead of once per prefix.
    clean, flagged = (
        docs.join(failures, expr("id = failed"), how)
        for how in ("left_anti", "left_semi")
    )
    paired = flagged.withColumn("prefix", explode(sequence(lit(0), lit(full_mask))))
    retained, dropped = (
        paired.join(failures, fails_any(col("prefix")), how)
        for how in ("left_anti", "left_semi")
    )
    removals = find_next_failures(retained)
    relations = {
        "spotless": clean.withColumns({"prefix": lit(0), "next": lit(0)}),
        "survivors": retained.withColumn("next", lit(0)),
        "removed": removals,
        "redundant": find_next_failures(dropped),
        **{name: removals.join(ids, "id", "left_semi") for name, ids in losses.items()},
    }
    grouped = (
        df.groupBy("part", lit(name).alias("relation"), "prefix", "next")
        for name, df in relations.items()
    )
    return reduce(DataFrame.union, (groups.count() for groups in grouped))


def _expand_filter_orders(
    counts: DataFrame, names: Sequence[str], losses: Sequence[str], separator: str
) -> DataFrame:
    """Look up each part's counts for every step of every order. The number of filters bounds the lookup map's size."""
    steps = [
        (
            separator.join(names[n] for n in order),
            step + 1,
            sum(1 << n for n in order[:step]),
            1 << order[step],
        )
        for order in permutations(range(len(names)))
        for step in range(len(names))
    ]
    fields = {"filter_order": "STRING", "step": "INT", "prefix": "INT", "next": "INT"}
    columns = zip(fields.items(), zip(*steps, strict=True), strict=True)
    step_rows = inline(
        arrays_zip(
            *(
                array_literal(values, dtype).alias(name)
                for (name, dtype), values in columns
            )
        )
    )
    entry = struct(concat_ws(":", "relation", "prefix", "next"), "count")
    counts_by_part = counts.groupBy("part").agg(
        map_from_entries(collect_list(entry)).alias("counts")
    )

    def get_count(
        relation: str, prefix: Column = col("prefix"), next_filter: Column = col("next")
    ) -> Column:
        return zeroifnull(
            col("counts")[concat_ws(":", lit(relation), prefix, next_filter)]
        )

    no_filters = lit(0)
    filter_window = Window.partitionBy("part", "next")
    kept = get_count("spotless", no_filters, no_filters) + get_count(
        "survivors", col("prefix") + col("next"), no_filters
    )
    metrics = {"kept": kept} | {
        name: get_count(name) for name in ("removed", "redundant", *losses)
    }
    return (
        counts_by_part.select("*", step_rows)
        .withColumns(metrics)
        .select(
            "part",
            "filter_order",
            "step",
            "kept",
            "removed",
            "redundant",
            max_by("removed", "step").over(filter_window).alias("unique_fails"),
            *map(named, losses),
            F.sum("removed").over(filter_window).alias("shapley"),
        )
    )


def audit_text_filters(
    docs: DataFrame, labels: DataFrame, part_col: str = "source"
) -> DataFrame:
    """Run :func:`audit_filters` on five common filters, counting the ``good`` and ``toxic`` documents removed.

    A text fails A if it has under 200 words, B if under half of its words are distinct, C if over 2% of its
    characters are A to Z, D if it contains any of ``#$%&*|``, and E if a smaller ``doc_id`` in any part has the
    same text.

    Null text is treated as empty, and very long texts are evaluated in full. Each row is counted and evaluated on
    its own text, even if ids are duplicated. Duplicates that share an id do not cause each other to fail E, and a
    row with a null id never fails E. A row is good or toxic if any row of ``labels`` marks its id as such. Empty
    input produces no rows. Other columns are ignored.
    """

    def build() -> DataFrame:
        stats = materialize(_compute_text_stats(docs, part_col), "text-facts")
        originals = stats.groupBy("digest").agg(
            F.min("doc_id").alias("original"), F.max("doc_id").alias("latest")
        )
        duplicates = join_aggregate(
            stats, originals.filter("original < latest"), "digest"
        )
        failing = {
            "A": stats.filter("n_words < 200"),
            "B": stats.filter("100 * n_distinct < 50 * n_words"),
            "C": stats.filter("100 * n_capitals > 2 * n_chars"),
            "D": stats.filter("has_symbol"),
            "E": duplicates.filter("doc_id > original"),
        }
        labelled = {
            label: stats.join(
                labels.filter(col(column) == 1).select("doc_id"), "doc_id", "left_semi"
            )
            for label, column in {"good": "quality", "toxic": "toxic"}.items()
        }
        stored = store_id_tables(
            {name: df.select("id") for name, df in (failing | labelled).items()}
        )
        return audit_filters(
            stats,
            *({name: stored[name] for name in group} for group in (failing, labelled)),
        )

    return materialize_with_cleanup(docs.sparkSession, "filter-audit", build)


def _compute_text_stats(docs: DataFrame, part_col: str) -> DataFrame:
    """Compute the per-row statistics used by the filters. The generated ``id`` is stable only once materialized."""
    texts = spread(
        docs.select(
            "doc_id", named(part_col).alias("part"), text_or_empty().alias("text")
        )
    )
    words = regexp_extract_all("text", lit(_WORD_PATTERN), 0)
    word_counts = let(
        words,
        lambda arr: array(size(arr), size(array_distinct(arr))).cast("array<long>"),
    )
    return texts.withColumn("sizes", word_counts).select(
        monotonically_increasing_id().alias("id"),
        "doc_id",
        "part",
        col("sizes")[0].alias("n_words"),
        col("sizes")[1].alias("n_distinct"),
        regexp_count("text", lit("[A-Z]")).cast("long").alias("n_capitals"),
        length("text").cast("long").alias("n_chars"),
        col("text").rlike("[#$%&*|]").alias("has_symbol"),
        unhex(sha2("text", 256)).alias("digest"),
    )
