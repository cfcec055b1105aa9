"""Language-agnostic text quality features, vectorized over batches of documents."""

import unicodedata

import numpy as np
import pyarrow as pa

from touchline.llm.arrays import (
    lengths_to_offsets,
    to_ragged_bytes,
    chain,
    code_points,
    hash_spans,
    offsets_to_row_indices,
    find_run_offsets,
    word_spans,
)

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "newline",
    "stop",
    "comma",
    "exclamation",
    "bar",
    "symbol",
)
FEATURES = (
    "characters",
    "words",
    "lines",
    *(f"{name}_share" for name in CHARACTER_CLASSES),
    "bytes_per_word",
    "words_per_line",
    "short_word_share",
    "long_word_share",
    "echoed_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

_PUNCTUATION = {
    "\n": "newline",
    ".": "stop",
    "?": "stop",
    "。": "stop",
    ",": "comma",
    "!": "exclamation",
    "|": "bar",
}
_CATEGORIES = {"Lu": "upper", "Lt": "upper", "L": "lower", "M": "lower", "N": "digit"}
_BMP_SIZE = 0x10000


def build_character_class_table() -> np.ndarray:
    """Build a lookup table from Basic Multilingual Plane code points to character classes.

    The last entry is a symbol and also serves as the fallback for all higher code points.
    """

    def classify(char: str) -> str:
        category = unicodedata.category(char)
        base_class = _CATEGORIES.get(category) or _CATEGORIES.get(
            category[0], "space" if char.isspace() else "symbol"
        )
        return _PUNCTUATION.get(char, base_class)

    return np.array(
        [
            CHARACTER_CLASSES.index(classify(chr(codepoint)))
            for codepoint in range(_BMP_SIZE)
        ],
        np.uint8,
    )


def compute_text_features(texts: pa.Array, class_table: np.ndarray) -> np.ndarray:
    """Compute one row of :data:`FEATURES` per text. Nulls count as empty, and ratios with a zero denominator are 0."""
    n_docs = len(texts)
    n_classes = len(CHARACTER_CLASSES)
    chars, char_offsets = code_points(texts)
    bin_ids = np.repeat(
        np.arange(n_docs) * n_classes, np.diff(char_offsets)
    ) + class_table.take(chars, mode="clip")
    class_counts = np.bincount(bin_ids, minlength=n_docs * n_classes).reshape(
        n_docs, n_classes
    )

    data, byte_offsets = to_ragged_bytes(texts)
    starts, lengths = word_spans(data, byte_offsets)
    word_hashes = hash_spans(data, starts, lengths)
    word_offsets = np.searchsorted(starts, byte_offsets)
    doc_idx = offsets_to_row_indices(word_offsets)
    line_starts = np.union1d(
        word_offsets, np.searchsorted(starts, np.flatnonzero(data == ord("\n")))
    )
    first_word = line_starts[:-1]
    last_word = line_starts[1:] - 1
    line_hashes = hash_spans(
        data,
        starts[first_word],
        starts[last_word] + lengths[last_word] - starts[first_word],
    )
    in_same_doc = doc_idx[:-2] == doc_idx[2:]
    trigram_hashes = chain(chain(word_hashes[:-2], word_hashes[1:-1]), word_hashes[2:])[
        in_same_doc
    ]
    repeats_prev = np.append(
        False, (word_hashes[1:] == word_hashes[:-1]) & (doc_idx[1:] == doc_idx[:-1])
    )[: len(word_hashes)]

    n_chars = np.diff(char_offsets)
    n_words = np.diff(word_offsets)
    n_lines = np.bincount(doc_idx[first_word], minlength=n_docs)
    word_sums = [
        np.diff(lengths_to_offsets(values)[word_offsets])
        for values in (lengths, lengths < 4, lengths > 20, repeats_prev)
    ]
    word_sums += [
        *_repetition_counts(word_hashes, doc_idx, n_docs),
        _repetition_counts(trigram_hashes, doc_idx[2:][in_same_doc], n_docs)[0],
    ]
    bytes_per_word, *word_shares = np.array(word_sums) / np.maximum(n_words, 1)
    line_sums = [
        n_words,
        _repetition_counts(line_hashes, doc_idx[first_word], n_docs)[0],
    ]
    words_per_line, repeated_line_share = np.array(line_sums) / np.maximum(n_lines, 1)
    class_shares = class_counts / np.maximum(n_chars, 1)[:, None]
    sizes = [n_chars, n_words, n_lines]
    return np.column_stack(
        [
            *sizes,
            class_shares,
            bytes_per_word,
            words_per_line,
            *word_shares,
            repeated_line_share,
        ]
    )


def _repetition_counts(
    hashes: np.ndarray, doc_idx: np.ndarray, n_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's duplicate count (excluding first occurrences) and its highest item frequency."""
    doc_bits = np.uint64(max(n_docs.bit_length(), 20))
    keys = np.sort(
        doc_idx.view(np.uint64) << (np.uint64(64) - doc_bits) | hashes >> doc_bits
    )
    run_offsets = find_run_offsets(keys)
    run_doc_idx = doc_idx[run_offsets[:-1]]
    run_lengths = np.diff(run_offsets)
    max_counts = np.zeros(n_docs, np.int64)
    np.maximum.at(max_counts, run_doc_idx, run_lengths)
    return np.bincount(run_doc_idx, run_lengths - 1, n_docs), max_counts
