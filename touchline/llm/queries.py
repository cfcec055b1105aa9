"""Predefined queries that run each text operator over a full table in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_remove,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from touchline.llm.decontamination import find_contamination
from touchline.llm.filter_audit import audit_text_filters
from touchline.llm.html_text import extract_main_text
from touchline.llm.jaccard import JaccardJoin
from touchline.llm.katz import fit_and_score
from touchline.llm.periodic_runs import collapse_runs
from touchline.llm.pieces import load_vocabulary, sample_segmentations
from touchline.llm.pii import find_personal_data
from touchline.llm.pii_patterns import PII_KINDS
from touchline.llm.quality_classifier import fit_quality_model, score_quality
from touchline.llm.quality_rules import apply_quality_rules, learn_quality_rules
from touchline.llm.repeats import deduplicate_substrings
from touchline.llm.simhash import simhash_groups
from touchline.llm.tables import is_held_out, materialize_with_cleanup
from touchline.sources.tables import read_table

# One in N documents is held out when training the quality models (LABEL_FOLDS) and the language model (TEXT_FOLDS).
LABEL_FOLDS = 3
TEXT_FOLDS = 5


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_table(spark, folder, "labels").filter(~is_held_out(LABEL_FOLDS))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list their matches as item:start:end:edits."""
    matches_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return matches_df.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_matches"),
        _listed("matches", "item_id", "start", "end", "edits").alias("matches"),
    )


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample three distinct segmentations per document, with their scores and a round-trip decoding check."""
    samples = sample_segmentations(
        read_table(spark, folder, "documents"), load_vocabulary()
    )
    return samples.withColumn("n_tokens", size("ids").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count per base PII type, a digest of the base spans, and all detected spans."""
    pii_df = find_personal_data(read_table(spark, folder, "documents"))
    kinds = col("base_spans.kind")
    return pii_df.select(
        "doc_id",
        *(
            (size(kinds) - size(array_remove(kinds, k.name)))
            .cast("long")
            .alias(f"n_{k.name}")
            for k in PII_KINDS
        ),
        sha2(_listed("base_spans", "kind", "start", "end"), 256).alias("base_sha256"),
        _listed("spans", "kind", "start", "end").alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality with a tree model, holding out a third of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(
        docs, fit_quality_model(docs, training_labels(spark, folder))
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        is_held_out(LABEL_FOLDS).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    join = JaccardJoin(read_table(spark, folder, "documents"), width=3, threshold=0.9)
    return materialize_with_cleanup(spark, "groups", join.groups)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and summarise the result per document."""
    return deduplicate_substrings(
        read_table(spark, folder, "documents"), window=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, its fixed and learned rule results, and any learned rule that rejects it."""
    docs = read_table(spark, folder, "documents")
    result_df = apply_quality_rules(
        docs, learn_quality_rules(docs, training_labels(spark, folder))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return result_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under a trigram model fitted on the 80% training split."""
    docs = read_table(spark, folder, "documents")

    def build_scores() -> DataFrame:
        model, scores = fit_and_score(docs, training=~is_held_out(TEXT_FOLDS))
        return scores.select(
            "doc_id",
            is_held_out(TEXT_FOLDS).alias("held_out"),
            "n_tokens",
            "n_known",
            lit(model.tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
        )

    return materialize_with_cleanup(spark, "scores", build_scores)


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of all runs and of the collapsed text."""
    ranked_runs = transform(
        "runs", lambda run: struct((-run["length"]).alias("rank"), run.alias("run"))
    )
    lines = transform(
        "runs", lambda run: concat_ws(",", run["start"], run["length"], run["period"])
    )
    runs_csv = array_join(concat(lines, array(lit(""))), "\n")
    return (
        collapse_runs(docs, min_length=12)
        .withColumn("longest", array_min(ranked_runs)["run"])
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "longest.start",
            "longest.length",
            "longest.period",
            expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            sha2(runs_csv, 256).alias("runs_sha256"),
            sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its cluster, linking at Hamming distance <= 4."""
    groups = simhash_groups(read_table(spark, folder, "documents"), width=4, radius=4)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the total and labelled documents removed by five common filters, per source, for all 120 orderings."""
    return audit_text_filters(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def _listed(column: str, *fields: str) -> Column:
    """Format an array of structs as a string, separating fields with colons and records with commas."""
    return array_join(
        transform(
            column, lambda record: concat_ws(":", *(record[name] for name in fields))
        ),
        ",",
    )
