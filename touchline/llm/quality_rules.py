"""Interpretable document quality filters: two fixed rules and a decision list trained on labelled text statistics.

Statistics and rules are row-level column expressions, so applying them requires no shuffle or Python UDF.
Words are delimited by ASCII whitespace.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from touchline.llm.decision_lists import DecisionList, learn_decision_list
from touchline.llm.expressions import let
from touchline.llm.tables import sample_labelled_texts, select_texts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_TRAINING_ROWS = 100_000

# Ratio features available to the rules in addition to the word count, as (numerator, denominator) columns.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
}

_SPACE = r"\x20\x09-\x0D"


def compute_text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column, which must not be null, with text statistics.

    Adds ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (characters in ``#*$%&|<>``);
    ``n_capitals``; ``n_non_letters``; ``n_lines`` (non-blank lines); ``n_dup_lines`` (duplicates of an earlier line);
    and ``n_repeat_words`` (words covered by a trigram that occurs more than once). ``base_failed`` flags texts with
    fewer than :data:`MIN_WORDS` words or more than :data:`MAX_REPEAT_PERCENT` percent of words in repeated trigrams.
    """
    text = col("text")

    def build_counts_struct(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        count_exprs = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(parsed["marks"], lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(parsed["marks"], lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(parsed["marks"], lit(r"\P{L}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(expr.cast("long").alias(name) for name, expr in count_exprs.items())
        )

    parsed = struct(
        regexp_extract_all(text, lit(f"[^{_SPACE}]+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")).alias(
            "lines"
        ),
        regexp_replace(text, f"[a-z{_SPACE}]+", "").alias("marks"),
    )
    # Use a generator to compute the counts once; the optimiser would inline a projection into every downstream use.
    stats_df = texts.select(
        "*", inline(transform(array(parsed), build_counts_struct))
    ).drop("text")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return stats_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DecisionList:
    """Learn rejection rules from ``labels`` (``doc_id``, ``quality`` 0 or 1) for texts that pass the fixed rules.

    Trains on the statistics of a deterministic sample of at most ``max_rows`` rows. Null labels, null ids and
    duplicate rows are dropped. Returns an empty decision list unless both classes are present.
    """
    features = _rule_features()
    stats_df = compute_text_statistics(
        sample_labelled_texts(docs, labels, max_rows)
    ).filter("NOT base_failed")
    sample = stats_df.select(
        "doc_id", array("label", *features.values()).alias("values")
    ).distinct()
    sample = (
        sample.orderBy(xxhash64("doc_id"), "doc_id", "values").limit(max_rows).collect()
    )
    label, *columns = (
        np.array([row["values"] for row in sample]).reshape(-1, len(features) + 1).T
    )
    return learn_decision_list(dict(zip(features, columns, strict=True)), label == 0)


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Apply the fixed and learned quality rules to each document.

    Returns ``doc_id``, the :func:`compute_text_statistics` columns, the first learned ``rule`` that rejects the text,
    and a ``kept`` flag. Null text is treated as empty and fails the minimum word count. There is one output row per
    input row, including duplicates and null ids. Other columns are ignored, and empty input gives an empty result.
    """
    result_df = compute_text_statistics(select_texts(docs)).withColumn(
        "rule", rules.first_match(_rule_features())
    )
    return result_df.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def _rule_features() -> dict[str, Column]:
    ratios = {
        name: col(numer) / greatest(denom, lit(1))
        for name, (numer, denom) in RATIOS.items()
    }
    return {"n_words": col("n_words").cast("double"), **ratios}


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, found by sorting 64-bit hashes and comparing adjacent entries."""
    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    trigrams = transform(
        first_words,
        lambda word, i: struct(
            xxhash64(word, words[i + 1], words[i + 2]).alias("hash"), i.alias("start")
        ),
    )

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return (get(ordered, i - 1)["hash"] == trigram["hash"]) | (
                get(ordered, i + 1)["hash"] == trigram["hash"]
            )

        return sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts, lambda start, i: least(lit(3), get(starts, i + 1) - start)
        )
        return aggregate(word_counts, lit(0), lambda total, count: total + count)

    return let(let(sort_array(trigrams), find_duplicate_starts), count_covered_words)
