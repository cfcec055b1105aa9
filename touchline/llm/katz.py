"""A word n-gram language model with Good-Turing discounts and exactly normalised backoff (Katz 1987).

    P(w | h) = d(c) * c(h w) / c(h)       if the n-gram ``h w`` is in the model
             = alpha(h) * P(w | h[1:])    otherwise

``alpha(h)`` is the probability mass freed by discounting in context ``h``, divided by the lower-order mass of all
other words, so that every context's probabilities sum to one. The mass freed from unigrams is distributed over
out-of-vocabulary (OOV) words by a byte-level spelling model.

The model is a Parquet table, keyed by 64-bit hashes and partitioned into shards. It stores every n-gram's count and
the two masses that determine each context's backoff weight. It is never broadcast or shuffled: each chunk of
documents requests only the entries it needs from the shards (:mod:`touchline.llm.ngram_tables`).
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, posexplode, xxhash64

from touchline.llm.arrays import representative_indices
from touchline.llm.ngram_tables import (
    MASSES,
    ChunkedCorpus,
    NgramEntries,
    Masses,
    open_ngram_table,
)
from touchline.llm.shards import unpack
from touchline.llm.spelling import fit_spelling_model, spelling_log_probs
from touchline.llm.tables import materialize, get_parallelism, new_step_path
from touchline.llm.token_chunks import CHUNK_BYTES, Chunk, get_chunk_spellings
from touchline.workspace import child, exists, read_json_metadata, write_json_metadata

# Score a large corpus in multiple passes so that shuffle files are released after each one.
TURN_BYTES_PER_CORE = 32 << 20
SCORING_PASSES = 5

_SCORES_SCHEMA = "doc_id long, text_hash long, n_tokens long, n_known long, base_score double, score double"
_METADATA_FILE = "_model.json"


@dataclass(frozen=True)
class KatzModel:
    """The table location and metadata of a saved model.

    ``discounts`` holds each order's discount factors, indexed by count; the last applies to all higher counts. An OOV
    word's log probability is ``unseen_log_factor`` plus its log probability under the spelling model.
    """

    folder: str
    buckets: int
    discounts: list[list[float]]
    tokens: int
    vocabulary: int
    word_total: int
    unseen_log_factor: float
    byte_log_probs: list[float]

    @property
    def order(self) -> int:
        """The number of words in the longest n-grams."""
        return len(self.discounts)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        """Load the model that :func:`fit_katz` saved in ``folder``."""
        metadata = read_json_metadata(spark, child(folder, _METADATA_FILE))
        if metadata is None:
            raise FileNotFoundError(f"{folder} holds no finished model")
        return cls(**{**metadata, "folder": folder})

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return one row per n-gram with columns ``n``, ``key`` and ``count``."""

        def unpack_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                keys = unpack(row["key"], np.uint64).view(np.int64)
                counts = unpack(row["count"], np.int64)
                yield pa.record_batch(
                    {
                        "n": pa.repeat(row["n"][0], len(keys)),
                        "key": keys,
                        "count": counts,
                    }
                )

        ngrams = (
            open_ngram_table(spark, self.folder, self.buckets)
            .read()
            .selectExpr("int(n)", "key", "count")
            .dropna()
        )
        return ngrams.mapInArrow(unpack_entries, "n int, key long, count long")


def fit_katz(
    docs: DataFrame,
    order: int = 3,
    min_count: int = 1,
    max_discounted_count: int = 5,
    folder: str | None = None,
) -> KatzModel:
    """Count all n-grams and save the model to a new ``folder``, by default under the shared folder.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. By default every n-gram
    gets its Good-Turing discount. With a higher ``min_count``, n-grams of order 2 and above that fall below the
    cutoff give all their mass to the backoff. If discounting frees no mass in a context, one pseudo-count is
    reserved for unseen continuations, so no text has zero probability.

    Null texts are treated as empty, long texts are not truncated, duplicate rows are each counted, and extra columns
    are ignored. With empty input, every token is OOV and the byte distribution is uniform.
    """
    with ChunkedCorpus.of(docs, lit(True)) as corpus:
        return _fit(corpus, order, min_count, max_discounted_count, folder)


def score_texts(
    docs: DataFrame, model: KatzModel, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training) and two base-10 log probabilities per text.

    ``score`` comes from the Katz model. ``base_score`` comes from a unigram model with add-0.5 smoothing, including
    the unknown word. Null or blank texts consist of the end token only, and long texts are not truncated. Null ids
    are preserved, rows are deduplicated, extra columns are ignored, and empty input gives an empty result.
    """
    with ChunkedCorpus.of(docs, lit(False), chunk_bytes) as corpus:
        corpus.look_up(
            open_ngram_table(docs.sparkSession, model.folder, model.buckets),
            model.order,
        )
        return _score(corpus, model)


def fit_and_score(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    min_count: int = 1,
    max_discounted_count: int = 5,
    folder: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on the rows where ``training`` is true, then score all rows.

    Much cheaper than :func:`fit_katz` followed by :func:`score_texts`, since counting and lookup share a shuffle.
    """
    with ChunkedCorpus.of(docs, training, chunk_bytes) as corpus:
        model = _fit(corpus, order, min_count, max_discounted_count, folder)
        return model, _score(corpus, model)


def good_turing_discounts(
    frequencies: dict[int, int], max_count: int
) -> dict[int, float]:
    """Compute the Katz discount for each count up to ``max_count`` from the counts of counts in ``frequencies``.

    Counts whose discount would fall outside (0, 1), as happens in small corpora, are not discounted.
    """
    if not frequencies.get(1):
        return {}
    correction = (max_count + 1) * frequencies.get(max_count + 1, 0) / frequencies[1]
    counts = [
        count
        for count in range(1, max_count + 1)
        if frequencies.get(count) and correction < 1
    ]
    ratios = {
        count: (count + 1)
        * frequencies.get(count + 1, 0)
        / (count * frequencies[count])
        for count in counts
    }
    return {
        count: (ratio - correction) / (1 - correction)
        for count, ratio in ratios.items()
        if correction < ratio < 1
    }


def _fit(
    corpus: ChunkedCorpus,
    order: int,
    min_count: int,
    max_discounted_count: int,
    folder: str | None,
) -> KatzModel:
    if order < 1 or min_count < 1:
        raise ValueError("order and min_count must be positive")
    spark = corpus.table.spark
    ngrams = open_ngram_table(
        spark, folder or new_step_path(spark, "katz"), corpus.table.buckets
    )
    if exists(spark, ngrams.folder):
        raise FileExistsError(f"{ngrams.folder} exists already")
    corpus.count_into(ngrams, order, max_discounted_count + 2)
    frequencies = defaultdict(dict)
    counts_df = ngrams.read()
    histograms = (
        counts_df.select("n", posexplode("frequencies")).groupBy("n", "pos").sum("col")
    )
    for n, count, num_ngrams in sorted(histograms.collect()):
        frequencies[n][count] = num_ngrams
    discounts = [
        _discount_factors(
            frequencies[n], max_discounted_count, min_count if n > 1 else 1
        )
        for n in range(1, order + 1)
    ]
    corpus.sum_masses(ngrams, partial(_mass_contributions, discounts))

    tokens = counts_df.filter("n = 1").agg(F.sum("tokens")).first()[0] or 0
    byte_log_probs = fit_spelling_model(corpus.chunks)
    freed = sum(
        (1 - discounts[0][count]) * count * num_ngrams
        for count, num_ngrams in frequencies[1].items()
    )
    total = int(_divisor(tokens, freed))
    unseen_log_factor = math.log10(
        (total - tokens + freed)
        / total
        / (1 - _known_word_probability(corpus, byte_log_probs))
    )
    sizes = tokens, sum(frequencies[1].values()), total
    model = KatzModel(
        ngrams.folder,
        ngrams.buckets,
        discounts,
        *sizes,
        unseen_log_factor,
        byte_log_probs,
    )
    write_json_metadata(spark, child(ngrams.folder, _METADATA_FILE), asdict(model))
    return model


def _discount_factors(
    frequencies: dict[int, int], max_discounted_count: int, min_count: int
) -> list[float]:
    discounts = good_turing_discounts(frequencies, max_discounted_count)
    return [
        discounts.get(count, 1.0) * (count >= min_count)
        for count in range(max(max_discounted_count + 2, min_count) + 1)
    ]


def _apply_discounts(counts: np.ndarray, factors: Sequence[float]) -> np.ndarray:
    return counts * np.array(factors).take(counts, mode="clip")


def _divisor(count: np.ndarray | int, freed: np.ndarray | float) -> np.ndarray | int:
    return count + (freed == 0)


def _mass_contributions(discounts: list[list[float]], rows: pa.Table) -> Iterator[dict]:
    """Yield the contributions of a chunk's owned n-grams to the masses of their contexts."""
    chunk = Chunk.of(rows)
    lower_order, lower_order_ids = NgramEntries(rows, 1), chunk.stream
    for n in range(2, len(discounts) + 1):
        entries, (keys, ngram_ids) = NgramEntries(rows, n), chunk.grams(n)
        owned = entries.owned
        ends = representative_indices(ngram_ids, len(keys) + 1).take(owned)
        counts = entries.counts.take(owned)
        discounted = _apply_discounts(counts, discounts[n - 1])
        lower_mass = _apply_discounts(
            lower_order.counts.take(lower_order_ids.take(ends)), discounts[n - 2]
        ) * (discounted > 0)
        contexts, terms = lower_order_ids.take(ends - 1), {
            "freed": counts - discounted,
            "below": lower_mass,
        }
        yield lower_order.shares(
            {
                name: np.bincount(contexts, values, len(lower_order.counts))
                for name, values in terms.items()
            }
        )
        lower_order, lower_order_ids = entries, ngram_ids


def _known_word_probability(
    corpus: ChunkedCorpus, byte_log_probs: list[float]
) -> float:
    """Return the total probability that the spelling model assigns to in-vocabulary words."""

    def sum_owned_probs(rows: pa.Table) -> pa.Table:
        log_probs = spelling_log_probs(get_chunk_spellings(rows), byte_log_probs).take(
            NgramEntries(rows, 1).owned
        )
        return pa.table({"chance": [np.power(10.0, log_probs).sum()]})

    words = (
        corpus.table.read()
        .filter("n IS NULL OR n = 1")
        .drop("stream", "documents")
        .groupBy("chunk")
    )
    return (
        words.applyInArrow(sum_owned_probs, "chance double")
        .agg(F.sum("chance"))
        .first()[0]
        or 0.0
    )


def _score(corpus: ChunkedCorpus, model: KatzModel) -> DataFrame:
    ngrams = open_ngram_table(corpus.table.spark, model.folder, model.buckets)
    num_passes = min(
        corpus.size // (TURN_BYTES_PER_CORE * get_parallelism(corpus.chunks)) + 1,
        SCORING_PASSES,
    )

    def score_pass(pass_index: int) -> DataFrame:
        chunk_filter = pmod(xxhash64("chunk"), lit(num_passes)) == pass_index
        return materialize(
            corpus.with_masses(
                ngrams,
                model.order,
                chunk_filter,
                partial(_evaluate, model),
                _SCORES_SCHEMA,
            ),
            "scores",
        )

    return (
        reduce(DataFrame.union, map(score_pass, range(num_passes)))
        .dropDuplicates(["doc_id", "text_hash"])
        .drop("text_hash")
    )


def _evaluate(
    model: KatzModel, chunk: Chunk, entries: list[NgramEntries], masses: list[Masses]
) -> pa.Table:
    ngram_ids = {n: chunk.grams(n)[1] for n in range(1, model.order + 1)}

    def align_to_tokens(columns: Iterable[np.ndarray]) -> dict[int, np.ndarray]:
        return {
            n: np.append(values, 0).take(ngram_ids[n])
            for n, values in enumerate(columns, 1)
        }

    count = align_to_tokens(order_entries.counts for order_entries in entries)
    backoff = _Backoff(
        model,
        chunk,
        count,
        *(
            align_to_tokens(order_masses[name] for order_masses in masses)
            for name in MASSES
        ),
    )
    per_token = {
        "n_known": (count[1][1:] > 0).astype(np.int64),
        "base_score": np.log10(
            (count[1][1:] + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1))
        ),
        "score": backoff.log_prob(model.order, np.arange(1, len(chunk.stream))),
    }
    sums = {
        name: np.add.reduceat(values, chunk.bounds[:-1])
        for name, values in per_token.items()
    }
    keys = {name: chunk.documents.field(name) for name in ("doc_id", "text_hash")}
    return pa.table({**keys, "n_tokens": np.diff(chunk.bounds), **sums})


@dataclass(frozen=True)
class _Backoff:
    """Recursive backoff scorer for a chunk. Holds n-gram counts and masses, indexed by order and token position."""

    model: KatzModel
    chunk: Chunk
    count: dict[int, np.ndarray]
    freed: dict[int, np.ndarray]
    below: dict[int, np.ndarray]

    def log_prob(self, n: int, positions: np.ndarray) -> np.ndarray:
        """Return the log probability of the token at each position, given the preceding ``n - 1`` tokens."""
        values = _apply_discounts(
            self.count[n].take(positions), self.model.discounts[n - 1]
        )
        seen = values > 0
        unseen = positions[~seen]
        values[seen] = np.log10(values[seen] / self._total(n, positions[seen]))
        if n > 1:
            values[~seen] = self._log_weight(n, unseen) + self.log_prob(n - 1, unseen)
        else:
            word_log_probs = spelling_log_probs(
                self.chunk.spellings, self.model.byte_log_probs
            )
            values[~seen] = self.model.unseen_log_factor + word_log_probs.take(
                self.chunk.stream.take(unseen)
            )
        return values

    def _total(self, n: int, positions: np.ndarray) -> np.ndarray | int:
        if n == 1:
            return self.model.word_total
        return _divisor(
            self.count[n - 1].take(positions - 1), self.freed[n - 1].take(positions - 1)
        )

    def _log_weight(self, n: int, positions: np.ndarray) -> np.ndarray:
        freed = self.freed[n - 1].take(positions - 1)
        lower_mass = self.below[n - 1].take(positions - 1)
        weights = np.ones(len(positions))
        known = freed + lower_mass > 0
        backoff_mass = np.where(freed > 0, freed, 1)[known] / self._total(
            n, positions[known]
        )
        weights[known] = backoff_mass / (
            1 - lower_mass[known] / self._total(n - 1, positions[known])
        )
        return np.log10(weights)
