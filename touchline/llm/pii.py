"""Detects and redacts personal data (PII) by bootstrapping from seed entities (Agichtein and Gravano 2000).

Seeds are identifiers recognised by their format, those directly after a cue word such as "password", and any
supplied by the caller. The words around an identifier are its context patterns, and patterns and identifiers form a
bipartite graph. Each round scores a pattern by the identifiers it matches, then an identifier by its best pattern, so
confidence propagates from the seeds to identifiers whose format no rule covers. Everything runs as DataFrame
operations over the full corpus.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    greatest,
    inline,
    length,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
)

from touchline.llm.expressions import find_all, let, prefix_scan
from touchline.llm.pii_patterns import (
    CREDENTIAL,
    IDENTIFIER,
    PII_KINDS,
    SPANS,
    detect_base_kind,
    base_spans,
    build_context_patterns,
    extract_context_words,
    may_contain_identifier,
)
from touchline.llm.tables import (
    broadcast_if_small,
    join_aggregate,
    materialize,
    materialize_with_cleanup,
    row_key,
    spread,
    select_texts,
    unique_column_name,
    text_or_empty,
)

# Keywords that typically precede a credential.
SECRET_KEYWORDS = dict.fromkeys(
    ("password", "passwd", "secret", "token", "apikey", "api key"), "secret"
)

# Shorter learnt identifiers, such as room numbers, also occur by chance, so they match only within accepted patterns.
_DISTINCTIVE_CHARS = 6

_CHUNK_CHARS = 256


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings that control how far confidence propagates from the seeds.

    A pattern's confidence is the sum of the confidences of its n distinct identifiers, divided by n + 1. A pattern is
    accepted if it reaches ``min_confidence``, at least ``min_support`` of its identifiers are known entities, and the
    fraction of its corpus occurrences that have an identifier is at least ``min_specificity``. The last check rejects
    generic context words. ``cues`` maps the one or two words before a seed to its kind. Bootstrapping runs until a
    round finds no new entities or the ``rounds`` limit is reached.
    """

    rounds: int | None = None
    min_support: int = 3
    min_confidence: float = 0.6
    min_specificity: float = 0.05
    cues: Mapping[str, str] = field(default_factory=SECRET_KEYWORDS.copy)


@dataclass(frozen=True)
class ExtractionResult:
    """The patterns, entities and mentions extracted from a corpus by bootstrapping.

    ``patterns`` has ``pattern``, ``kind``, ``confidence`` and ``support``. ``entities`` has ``value``, ``kind``,
    ``confidence`` and the ``round`` that found it (0 for a seed). ``mentions`` has every identifier in every text.
    """

    patterns: DataFrame
    entities: DataFrame
    mentions: DataFrame


def bootstrap_patterns(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> ExtractionResult:
    """Learn patterns and entities from all texts. ``seeds`` may add known identifiers as ``value`` and ``kind``.

    The materialized tables backing the result store identifiers in plaintext. :func:`find_personal_data` and
    :func:`redact_personal_data` delete those tables before returning.
    """
    texts = select_texts(docs)
    matches = texts.filter(may_contain_identifier(col("text"))).select(
        row_key().alias("row"), inline(find_all(col("text"), IDENTIFIER))
    )
    context_patterns = build_context_patterns(col("before"), col("after")).alias(
        "patterns"
    )
    mentions = matches.select(
        "row",
        "value",
        "start",
        "end",
        detect_base_kind(col("value")).alias("base_kind"),
        context_patterns,
    )
    mentions = materialize(mentions, "mentions")
    edges = materialize(_build_pattern_edges(mentions, texts, settings), "edges")

    entities = materialize(
        _build_seed_entities(mentions, seeds, settings.cues), "entities"
    )
    for round_number in islice(count(1), settings.rounds):
        best_match = F.max(struct("confidence", "kind")).alias("best")
        candidates = (
            join_aggregate(edges, _score_patterns(edges, entities, settings), "pattern")
            .groupBy("value")
            .agg(best_match)
        )
        new_entities = candidates.join(entities, "value", "left_anti").select(
            "value", "best.kind", "best.confidence"
        )
        new_entities = materialize(
            new_entities.withColumn("round", lit(round_number)), "entities"
        )
        if new_entities.isEmpty():
            break
        entities = entities.union(new_entities)
    return ExtractionResult(
        _score_patterns(edges, entities, settings), entities, mentions
    )


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``base_spans`` (emails, IP addresses, cards and phones) and ``spans`` (base plus learnt).

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by kind (in the order
    above, then by name) and then by start. Every row gets a result, including duplicates and rows with a null id. A
    null text is treated as empty, long texts are searched in full, other columns are ignored, and empty input returns
    an empty result.
    """
    base_matches = select_texts(docs).select(
        row_key().alias("row"), base_spans(col("text")).alias("base_spans")
    )
    joined = base_matches.join(_find_learnt_spans(docs, seeds, settings), "row", "left")
    kind_names = array(*(lit(kind.name) for kind in PII_KINDS))

    def sort_key(span: Column) -> Column:
        return struct(
            pmod(array_position(kind_names, span["kind"]) - 1, len(PII_KINDS) + 1),
            span.alias("span"),
        )

    sorted_spans = sort_array(
        transform(_concat_spans(col("base_spans"), col("learnt")), sort_key)
    )["span"]
    return joined.select("row.doc_id", "base_spans", sorted_spans.alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Replace each span that :func:`find_personal_data` finds in ``text`` with a placeholder such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged into one placeholder. Texts without spans,
    including nulls, are unchanged. Runtime is linear in the text length, regardless of the number of spans.
    """
    key_col = unique_column_name(docs, "row")
    learnt_col = unique_column_name(docs, "learnt")
    joined = spread(docs).join(
        _find_learnt_spans(docs, seeds, settings).toDF(key_col, learnt_col),
        row_key() == col(key_col),
        "left",
    )
    spans = _concat_spans(base_spans(text_or_empty()), col(learnt_col))
    return joined.withColumn("text", _redact_spans(col("text"), spans)).drop(
        key_col, learnt_col
    )


def _build_pattern_edges(
    mentions: DataFrame, texts: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return distinct (``pattern``, ``value``) pairs for patterns that meet the support and specificity thresholds."""
    edges = (
        mentions.select(explode("patterns").alias("pattern"), "value")
        .groupBy("pattern", "value")
        .count()
    )
    pattern_stats = edges.groupBy("pattern").agg(
        F.count("*").alias("values"), F.sum("count").alias("filled")
    )
    pattern_stats = materialize(
        pattern_stats.filter(col("values") >= settings.min_support), "patterns"
    )

    # Count only bigrams whose second word is the last word of some pattern.
    last_words = pattern_stats.select(
        substring_index(btrim("pattern", lit("_ ")), " ", -1).alias("word")
    )
    bigrams = let(
        extract_context_words(col("text")),
        lambda words: arrays_zip(
            concat(array(lit("")), words).alias("previous"), words.alias("word")
        ),
    )
    candidate_bigrams = texts.select(inline(bigrams)).join(
        broadcast_if_small(last_words), "word", "left_semi"
    )
    pattern_expr = "explode(array(concat(word, ' _'), concat(previous, ' ', word, ' _'), concat('_ ', word))) AS pattern"
    occurrences = candidate_bigrams.selectExpr(pattern_expr).join(
        broadcast_if_small(pattern_stats), "pattern"
    )
    occurrence_counts = occurrences.groupBy("pattern", "filled").count()
    specific_patterns = occurrence_counts.filter(
        col("filled") >= settings.min_specificity * col("count")
    )
    return edges.join(specific_patterns, "pattern", "left_semi").select(
        "pattern", "value"
    )


def _build_seed_entities(
    mentions: DataFrame, seeds: DataFrame | None, cues: Mapping[str, str]
) -> DataFrame:
    cue_cases = (
        when(array_contains("patterns", f"{cue} _"), kind) for cue, kind in cues.items()
    )
    cue_kind = when(col("value").rlike(CREDENTIAL), coalesce(*cue_cases, lit(None)))
    labelled_values = mentions.select(
        "value", coalesce("base_kind", cue_kind).alias("kind")
    )
    labelled_values = (
        labelled_values
        if seeds is None
        else labelled_values.union(seeds.select("value", "kind"))
    ).dropna()
    entities = labelled_values.groupBy("value").agg(F.min("kind").alias("kind"))
    return entities.withColumns({"confidence": lit(1.0), "round": lit(0)})


def _score_patterns(
    edges: DataFrame, entities: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return the accepted patterns, each with the kind that has the highest total confidence.

    Confidences are summed as decimals so that the result does not depend on row order.
    """
    confidence_sum = F.sum(col("confidence").cast("decimal(10, 9)")).alias("trust")
    by_kind = edges.join(entities, "value", "left").groupBy("pattern", "kind")
    by_kind = by_kind.agg(
        confidence_sum, F.count("kind").alias("trusted"), F.count("*").alias("values")
    )
    scored = by_kind.groupBy("pattern").agg(
        F.max(struct("trust", "kind"))["kind"].alias("kind"),
        (F.sum("trust").cast("double") / (F.sum("values") + 1)).alias("confidence"),
        F.sum("trusted").alias("support"),
    )
    return scored.filter(
        (col("support") >= settings.min_support)
        & (col("confidence") >= settings.min_confidence)
    )


def _find_learnt_spans(
    docs: DataFrame, seeds: DataFrame | None, settings: BootstrapSettings
) -> DataFrame:
    """Return ``row`` and its ``learnt`` spans: mentions of known entities that no base pattern matches."""

    def build_spans() -> DataFrame:
        extraction = bootstrap_patterns(docs, seeds, settings)
        entity_mentions = extraction.mentions.filter("base_kind IS NULL").join(
            extraction.entities, "value"
        )
        is_distinctive = (length("value") >= _DISTINCTIVE_CHARS) | (col("round") == 0)
        short_mentions = entity_mentions.filter(~is_distinctive).withColumn(
            "pattern", explode("patterns")
        )
        context_matches = short_mentions.join(
            extraction.patterns, "pattern", "left_semi"
        ).select(entity_mentions.columns)
        accepted_mentions = entity_mentions.filter(is_distinctive).union(
            context_matches
        )
        return accepted_mentions.groupBy("row").agg(
            collect_set(struct("kind", "start", "end")).alias("learnt")
        )

    spans = materialize_with_cleanup(docs.sparkSession, "spans", build_spans)
    return broadcast_if_small(spans, spans.agg(F.sum(size("learnt"))).first()[0] or 0)


def _concat_spans(base: Column, learnt: Column) -> Column:
    return concat(base, coalesce(learnt, array().cast(SPANS)))


def _redact_spans(text: Column, spans: Column) -> Column:
    def redact(sorted_spans: Column) -> Column:
        def join_segments(max_ends: Column, chunks: Column) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                first_chunk, last_chunk = (
                    (offset / _CHUNK_CHARS).cast("int")
                    for offset in (max_ends[i], span["start"])
                )
                chunk_text = array_join(
                    F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
                )
                gap = substring(
                    chunk_text,
                    max_ends[i] % _CHUNK_CHARS + 1,
                    span["start"] - max_ends[i],
                )
                return when(
                    span["start"] >= max_ends[i],
                    concat(gap, lit("["), upper(span["kind"]), lit("]")),
                )

            suffix = substr(text, element_at(max_ends, -1) + 1)
            return concat(
                array_join(transform(sorted_spans, build_segment), ""), suffix
            )

        # Taking a substring scans from the start of the string, so read from the enclosing chunks, not the full text.
        chunks_expr = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
        max_ends_expr = prefix_scan(array_prepend(sorted_spans["end"], 0), greatest)
        redacted = let(
            max_ends_expr,
            lambda max_ends: let(
                chunks_expr, lambda chunks: join_segments(max_ends, chunks)
            ),
        )
        return when(size(sorted_spans) > 0, redacted).otherwise(text)

    sortable_spans = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return let(sort_array(sortable_spans), redact)
