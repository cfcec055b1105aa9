"""Small synthetic corpora for tests."""

import random
import re

from touchline.session import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_SCHEMA = "row int, score string, count int, seed string, learnt int, unwanted int, Label string, `a.b` int"
CONFLICTING_VALUES = (1, "high", 2, "x", 3, 4, "y", 5)

_SYLLABLES = "ka lo mi ne su ta ri po ve da ün ño ré qui zo bel".split()


def generate_words(num_words: int, seed: int) -> list[str]:
    """Generate words from random syllables. Short words tend to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(num_words: int, seed: int) -> str:
    """Generate synthetic text with punctuation and line breaks."""
    rng = random.Random(~seed)
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for word in generate_words(num_words, seed)
    ).strip()


def make_edge_case_rows(
    long_text_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, non-BMP and very long texts, plus a duplicate row and a null id."""
    duplicate_row = (905, generate_prose(80, 905))
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "😀 İ ß\x00 x ▁",
        generate_prose(long_text_words, 904),
    ]
    return [
        *enumerate(texts, 900),
        duplicate_row,
        duplicate_row,
        (None, generate_prose(70, 906)),
    ]


def documents(spark, rows):
    """Create a DataFrame from (id, text) rows, appending the ``CONFLICTING_SCHEMA`` columns."""
    return create_local_dataframe(
        spark,
        [(*row, *CONFLICTING_VALUES) for row in rows],
        f"{DOCUMENTS_SCHEMA}, {CONFLICTING_SCHEMA}",
    )


def make_labelled_rows(num_rows: int) -> list[tuple[int, str, int]]:
    """Generate (id, text, quality) rows. Every fourth text is corrupted in one of four ways and labelled 0."""
    corruptions = [
        lambda text: text.replace(" ", "### "),
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
        lambda text: re.sub(r"\S+", text.split()[0], text),
    ]
    texts = [
        generate_prose(60 + 7 * (doc_id % 23), doc_id) for doc_id in range(num_rows)
    ]
    return [
        (n, text, 1) if n % 4 else (n, corruptions[n // 4 % 4](text), 0)
        for n, text in enumerate(texts)
    ]
