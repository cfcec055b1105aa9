"""Column expressions for PII that is detectable by format, and for identifiers that need context to classify.

The regexes use lookbehinds and possessive quantifiers. These do not change the matches, but they keep the search
linear and avoid stack overflows, even on a run of a million letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    coalesce,
    concat,
    exists,
    forall,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from touchline.llm.expressions import find_all, let

SPANS = "array<struct<kind:string,start:int,end:int>>"

# Candidate identifiers: separated digit groups, a code containing a digit or an @, or a name of capitalised words.
_TOKEN = "[A-Za-z0-9._%+@/-]"
_DIGIT_GROUPS = r"[+(]{0,2}[0-9][ ().0-9-]{5,}[0-9](?![.-]?[A-Za-z0-9_%+@/])"
_CODE = rf"(?=[A-Za-z._%+/-]*+[0-9@])[A-Za-z0-9@](?:{_TOKEN}*[A-Za-z0-9])?"
_NAME = r"\p{Lu}\p{Ll}++(?:[ -]\p{Lu}\p{Ll}++)++(?![\p{L}0-9@]|[A-Za-z._%+/-]*+[0-9@])"
IDENTIFIER = rf"(?<!{_TOKEN})(?:{_DIGIT_GROUPS}|{_CODE}|{_NAME})"

# A value must match this to become a seed from a cue word alone. Excludes "token 3" and "the secret Garden Party".
CREDENTIAL = "^(?=.*[0-9@]).{6}"

# Delimiter for splitting context into words.
WORD_BREAK = r"[^\p{L}\p{N}]+"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            weighted = substring(digits, -position, 1).cast("int") * (2 - position % 2)
            return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), passes_luhn)


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII: its regex ``pattern``, a cheap prefilter ``hint`` that every match satisfies, and a validator."""

    name: str
    pattern: str
    hint: str
    is_valid: Callable[[Column], Column]

    def spans(self, text: Column) -> Column:
        """Find the leftmost non-overlapping matches and return the spans of those that pass validation."""
        valid_matches = F.filter(
            find_all(text, self.pattern), lambda match: self.is_valid(match["value"])
        )
        spans = transform(
            valid_matches,
            lambda match: struct(lit(self.name), match["start"], match["end"]),
        )
        return when(text.rlike(self.hint), spans.cast(SPANS)).otherwise(
            array().cast(SPANS)
        )

    def occurs_in(self, text: Column) -> Column:
        """Return whether :meth:`spans` would find any match."""
        return exists(regexp_extract_all(text, lit(self.pattern), 0), self.is_valid)


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]",
        _is_ip_address,
    ),
    PiiKind("card", r"[0-9](?:[ -]?[0-9])++", "[0-9][ 0-9-]{12}", _is_card_number),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
)


def may_contain_identifier(text: Column) -> Column:
    """Return a cheap prefilter that is true for every text containing an :data:`IDENTIFIER`."""
    return text.rlike("[0-9@]") | text.rlike(r"\p{Lu}\p{Ll}++[ -]\p{Lu}")


def base_spans(text: Column) -> Column:
    """Return the spans of all :data:`PII_KINDS`, ordered by kind and then by start."""
    spans = concat(*(kind.spans(text) for kind in PII_KINDS))
    return when(text.rlike("[0-9@]"), spans).otherwise(array().cast(SPANS))


def detect_base_kind(value: Column) -> Column:
    """Return the name of the first of :data:`PII_KINDS` found in an identifier, or null if none matches."""
    return coalesce(*(when(kind.occurs_in(value), kind.name) for kind in PII_KINDS))


def extract_context_words(text: Column) -> Column:
    """Split a text into lowercase alphanumeric tokens."""
    return array_remove(split(lower(text), WORD_BREAK), "")


def build_context_patterns(left_context: Column, right_context: Column) -> Column:
    """Build the lexical patterns around an identifier, with ``_`` in its place: "at _", "me at _" and "_ today"."""

    def take_first_words(text: Column, n_words: int) -> Column:
        return regexp_extract(
            text, rf"\A(?:[^\p{{L}}\p{{N}}]*+[\p{{L}}\p{{N}}]++){{0,{n_words}}}", 0
        )

    def build_patterns(left_words: Column) -> Column:
        prev_word, second_prev_word = (
            try_element_at(left_words, lit(index)) for index in (-1, -2)
        )
        next_word = get(extract_context_words(take_first_words(right_context, 1)), 0)
        templates = (
            (prev_word, " _"),
            (second_prev_word, " ", prev_word, " _"),
            ("_ ", next_word),
        )
        return array_compact(array(*(concat(*map(lit, parts)) for parts in templates)))

    return let(
        extract_context_words(reverse(take_first_words(reverse(left_context), 2))),
        build_patterns,
    )
