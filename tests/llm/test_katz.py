"""Test the Katz backoff model against a dictionary-based reference model, and the unigram baseline against SQL."""

import math
import random
import re
import string
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_table, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_rows
from touchline.llm import katz
from touchline.llm.katz import (
    KatzModel,
    fit_and_score,
    fit_katz,
    good_turing_discounts,
    score_texts,
)
from touchline.llm.queries import language_model_scores
from touchline.llm.sql import UNIGRAM_SCORES_SQL
from touchline.sources.tables import read_table


def tokens_of(text):
    return [
        "<start>",
        *re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()),
        "<end>",
    ]


def token_to_bytes(token):
    return b" " if token == "<end>" else token + b" "


def katz_by_brute_force(texts, order, min_count):
    """Return a function that computes P(word | context), along with the vocabulary."""
    counts_by_context = defaultdict(Counter)
    discounts = {}
    for tokens in map(tokens_of, texts):
        for pos in range(1, len(tokens)):
            for length in range(min(order, pos + 1)):
                counts_by_context[tuple(tokens[pos - length : pos])][tokens[pos]] += 1
    for length in range(order):
        counts = (
            count
            for context, word_counts in counts_by_context.items()
            if len(context) == length
            for count in word_counts.values()
        )
        discounts[length] = good_turing_discounts(Counter(counts), 5)

    @cache
    def compute_distribution(context):
        word_counts = counts_by_context.get(context, {})
        mass = {
            w: c * discounts[len(context)].get(c, 1)
            for w, c in word_counts.items()
            if c >= min_count or not context
        }
        total = sum(word_counts.values()) + math.isclose(
            sum(mass.values()), sum(word_counts.values())
        )
        lower_order_mass = (
            sum(probability(word, context[1:]) for word in mass) if context else 0
        )
        return {word: m / total for word, m in mass.items()}, (
            1 - sum(mass.values()) / total
        ) / (1 - lower_order_mass)

    byte_counts = Counter(set(bytes(range(256)).lower()) - set(b"\t\n\v\f\r"))
    byte_counts.update(
        byte
        for word in counts_by_context[()].elements()
        for byte in token_to_bytes(word)
    )

    def spelling_probability(word):
        return math.prod(
            byte_counts[byte] / byte_counts.total() for byte in token_to_bytes(word)
        )

    oov_mass = 1 - sum(map(spelling_probability, counts_by_context[()]))

    def probability(word, context):
        word_probabilities, backoff = compute_distribution(context)
        if word in word_probabilities:
            return word_probabilities[word]
        if context:
            return backoff * probability(word, context[1:])
        return backoff * (
            1 if word == "<any unknown>" else spelling_probability(word) / oov_mass
        )

    return probability, set(counts_by_context[()])


def generate_markov_text(length, seed):
    """Generate text with a long-tailed vocabulary in which about half the words are determined by the previous word."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(length):
        word_ids.append(
            (7 * word_ids[-1] + 1) % 40
            if rng.random() < 0.5
            else int(rng.paretovariate(0.35)) % 3_000
        )
    return " ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids[1:])


@pytest.mark.parametrize(
    ("order", "min_count", "turn_bytes"), [(3, 2, 30_000), (4, 1, 10**9), (1, 1, 10**9)]
)
def test_scores_match_brute_force_and_probabilities_sum_to_one(
    spark, monkeypatch, order, min_count, turn_bytes
):
    monkeypatch.setattr(
        katz, "TURN_BYTES_PER_CORE", turn_bytes // spark.sparkContext.defaultParallelism
    )
    training_rows = [
        (n, generate_markov_text(n % 90, n)) for n in range(200)
    ] + make_edge_case_rows(300)
    rows = (
        training_rows
        + [(1_000 + n, generate_markov_text(80, -n - 1)) for n in range(20)]
        + [(2_000, generate_markov_text(30_000, 0.5))]
    )
    model = fit_katz(documents(spark, training_rows), order, min_count)
    assert KatzModel.load(spark, model.folder) == model
    probability, vocabulary = katz_by_brute_force(
        [text for _, text in training_rows], order, min_count
    )
    for context in [(), ("<start>",), (b"w1",), (b"w1", b"w8"), (b"never", b"w2")][
        : 1 if order == 1 else None
    ]:
        probabilities = [
            probability(word, context) for word in [*vocabulary, "<any unknown>"]
        ]
        assert sum(probabilities) == pytest.approx(1, abs=1e-12)

    def score(tokens):
        contexts = (
            tuple(tokens[max(pos - order + 1, 0) : pos])
            for pos in range(1, len(tokens))
        )
        return sum(
            math.log10(probability(*pair))
            for pair in zip(tokens[1:], contexts, strict=True)
        )

    actual = score_texts(documents(spark, rows), model, chunk_bytes=4_000).collect()
    assert len(actual) == len(set(rows))
    expected = {doc_id: score(tokens_of(text)) for doc_id, text in rows}
    assert {row.doc_id: row.score for row in actual} == pytest.approx(expected)
    held_out_rows = [row for row in actual if (row.doc_id or 0) >= 1_000]
    # The baseline treats all out-of-vocabulary words as one token, so exclude the model's cost of distinguishing them.
    oov_words = [
        word
        for _, text in rows[len(training_rows) :]
        for word in tokens_of(text)[1:]
        if word not in vocabulary
    ]
    spelling_score = sum(
        math.log10(probability(word, ()) / probability("<any unknown>", ()))
        for word in oov_words
    )
    assert sum(row.score for row in held_out_rows) - spelling_score > sum(
        row.base_score for row in held_out_rows
    )


def test_fit_and_score_matches_brute_force_and_saves_equivalent_model(
    spark, own_shared_folder
):
    rows = (
        [(n, generate_markov_text(n % 70, n // 2)) for n in range(150)]
        + make_edge_case_rows(300)
        + [(7, "the same id again")]
    )
    docs = documents(spark, rows)
    model, scores = fit_and_score(docs, col("doc_id") % 4 > 0, chunk_bytes=1_000)
    assert sorted(
        path.name.partition("-")[0] for path in own_shared_folder.iterdir()
    ) == ["katz", "scores"]
    training_texts = [text for doc_id, text in rows if (doc_id or 0) % 4]
    probability, vocabulary = katz_by_brute_force(training_texts, 3, 1)
    assert (model.tokens, model.vocabulary) == (
        sum(len(tokens_of(text)) - 1 for text in training_texts),
        len(vocabulary),
    )

    def score(tokens):
        contexts = (
            tuple(tokens[max(pos - 2, 0) : pos]) for pos in range(1, len(tokens))
        )
        return sum(
            math.log10(probability(*pair))
            for pair in zip(tokens[1:], contexts, strict=True)
        )

    expected = {
        (doc_id, len(tokens_of(text)) - 1): score(tokens_of(text))
        for doc_id, text in rows
    }
    for actual in (
        scores.collect(),
        score_texts(docs, KatzModel.load(spark, model.folder)).collect(),
    ):
        assert len(actual) == len(expected)
        assert {
            (row.doc_id, row.n_tokens): row.score for row in actual
        } == pytest.approx(expected)


def test_good_turing_discounts_reserve_singleton_mass():
    frequencies = {1: 1_000, 2: 300, 3: 140, 4: 80, 5: 50, 6: 35}
    discounts = good_turing_discounts(frequencies, 5)
    assert discounts[1] == pytest.approx((0.6 - 0.21) / 0.79)
    assert sum(
        (1 - d) * count * frequencies[count] for count, d in discounts.items()
    ) == pytest.approx(1_000)
    assert good_turing_discounts({2: 4}, 5) == {}


def test_empty_model_treats_all_words_as_out_of_vocabulary(spark):
    model = fit_katz(documents(spark, []), order=2)
    spelling_score = pytest.approx(5 * math.log10(1 / 225))
    assert score_texts(documents(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, spelling_score)
    ]
    assert score_texts(documents(spark, []), model).collect() == []


def test_random_strings_score_far_below_held_out_prose(spark, medium_folder):
    docs = read_table(spark, medium_folder, "documents").select("doc_id", "text")
    rng = random.Random(1)
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        for _ in range(300)
    )
    eval_docs = docs.filter("doc_id % 5 = 0").union(
        documents(spark, [(-1, gibberish)]).select(docs.columns)
    )
    scores = score_texts(eval_docs, fit_katz(docs.filter("doc_id % 5 <> 0")))
    per_token_scores = {
        row.doc_id: row.score / row.n_tokens for row in scores.collect()
    }
    gibberish_score = per_token_scores.pop(-1)
    prose_scores = sorted(per_token_scores.values())
    assert (
        gibberish_score < prose_scores[len(prose_scores) // 20]
        and gibberish_score < 2 * prose_scores[len(prose_scores) // 2]
    )


def test_saved_model_contains_all_ngrams_and_leaves_catalog_empty(spark, tmp_path):
    texts = [generate_markov_text(50, seed) for seed in range(40)]
    model = fit_katz(
        documents(spark, enumerate(texts)), order=2, folder=str(tmp_path / "model")
    )
    bigrams = [bigram for text in texts for bigram in pairwise(tokens_of(text))]
    counts = {1: Counter(word for _, word in bigrams), 2: Counter(bigrams)}
    assert collect_sorted_rows(model.entries(spark), "n", "count") == sorted(
        (n, c) for n in counts for c in counts[n].values()
    )
    assert spark.catalog.listTables() == []
    with pytest.raises(FileExistsError):
        fit_katz(documents(spark, []), folder=model.folder)


def test_query_does_not_prune_singleton_ngrams(spark, tmp_path):
    texts = {doc_id: generate_markov_text(60, doc_id) for doc_id in range(100)}
    documents(spark, texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    actual = language_model_scores(spark, str(tmp_path)).collect()
    probability, _ = katz_by_brute_force(
        [texts[row.doc_id] for row in actual if not row.held_out], 3, 1
    )

    def score(tokens):
        contexts = (
            tuple(tokens[max(pos - 2, 0) : pos]) for pos in range(1, len(tokens))
        )
        return sum(
            math.log10(probability(*pair))
            for pair in zip(tokens[1:], contexts, strict=True)
        )

    expected = {doc_id: score(tokens_of(text)) for doc_id, text in texts.items()}
    assert {row.doc_id: row.score for row in actual} == pytest.approx(expected)


def test_query_matches_reference_sql(spark, small_folder):
    docs = pq.read_table(f"{small_folder}/documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id in docs["doc_id"].to_pylist()
    ]
    folds = pa.table({"doc_id": docs["doc_id"], "held_out": held_out})
    connection = duckdb.connect().register("documents", docs).register("folds", folds)
    expected = pa.table(connection.sql(UNIGRAM_SCORES_SQL))
    actual = language_model_scores(spark, small_folder).toArrow()
    assert_same_table(actual.select(expected.column_names), expected)
    assert_same_table(actual.select(folds.column_names), folds)
