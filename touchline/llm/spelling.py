"""A byte-level spelling model that distributes a language model's out-of-vocabulary probability mass across words.

Each word is modelled as a sequence of independent bytes terminated by a space. Long or unusual words are therefore
far less likely than plausible ones, and the probabilities of all words, including the empty word, sum to one.
``spellings`` arrays hold concatenated space-terminated words.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from touchline.llm.arrays import lower_ascii

_WORD_TERMINATOR = ord(" ")
_BYTES = np.arange(256, dtype=np.uint8)
_IS_WORD_BYTE = (lower_ascii(_BYTES) == _BYTES) & ~np.isin(_BYTES, list(b" \t\n\v\f\r"))


def spelling_bounds(spellings: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit each word, including its trailing space."""
    return np.append(0, np.flatnonzero(spellings == _WORD_TERMINATOR) + 1)


def count_bytes(spellings: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Count the occurrences of each byte value, weighted by word frequency."""
    return np.bincount(
        spellings, word_counts.repeat(np.diff(spelling_bounds(spellings))), len(_BYTES)
    ).astype(np.int64)


def fit_spelling_model(counts_df: DataFrame) -> list[float]:
    """Estimate each byte's base-10 log probability from the summed ``byte_counts``, with add-one smoothing.

    Bytes that cannot occur in a word are assigned 0.
    """
    totals = (_IS_WORD_BYTE | (_BYTES == _WORD_TERMINATOR)).astype(np.int64)
    for byte, count in (
        counts_df.select(posexplode("byte_counts")).groupBy("pos").sum("col").collect()
    ):
        totals[byte] += count
    return np.log10(np.where(totals > 0, totals / totals.sum(), 1)).tolist()


def spelling_log_probs(
    spellings: np.ndarray, byte_log_probs: Sequence[float]
) -> np.ndarray:
    """Return the log probability of each word."""
    return np.add.reduceat(
        np.array(byte_log_probs).take(spellings), spelling_bounds(spellings)[:-1]
    )
