"""Pipeline from raw documents to token ids: quality filtering, deduplication, decontamination, redaction, encoding.

Each stage takes the Spark session, the previous stage's output, and the table directory. All but the last
preserve their input columns. See each operator for its handling of null, empty and duplicate rows; every stage
accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from touchline.llm.decontamination import drop_contaminated
from touchline.llm.jaccard import drop_near_duplicates
from touchline.llm.pieces import load_vocabulary, sample_segmentations
from touchline.llm.pii import redact_personal_data
from touchline.llm.quality_classifier import fit_quality_model, keep_good_documents
from touchline.llm.queries import training_labels
from touchline.llm.tables import (
    materialize,
    materialize_with_cleanup,
    unique_column_name,
)
from touchline.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in ``sf_dir``. Null text counts as empty."""
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return keep_good_documents(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (Jaccard threshold 0.8, five-word shingles).

    Null and blank texts never match, and rows with a null id are kept. Exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the benchmark table in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` to match.

    All rows are kept, including duplicates. Null texts and texts without PII are unchanged.
    """
    if "n_chars" not in docs.columns:
        return redact_personal_data(docs)
    original_length_col = unique_column_name(docs, "length_before")
    redacted_df = redact_personal_data(
        docs.withColumn(original_length_col, length("text"))
    )
    length_delta = zeroifnull(length("text") - col(original_length_col))
    return redacted_df.withColumn("n_chars", col("n_chars") + length_delta).drop(
        original_length_col
    )


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, samples: int = 1
) -> DataFrame:
    """Sample ``samples`` distinct SentencePiece segmentations per row. Null or empty text yields one, with no ids."""
    return sample_segmentations(docs, load_vocabulary(), samples)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", redact),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet in the shared directory.

    Intermediate tables are deleted after the run, so no copy of the PII is left behind.
    """

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return last_stage(spark, docs, sf_dir)

    last_stage_name, last_stage = STAGES[-1]
    return materialize_with_cleanup(spark, last_stage_name, run_stages)
