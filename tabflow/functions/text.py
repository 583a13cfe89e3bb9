"""Text expressions: normalisation, word tokens, word pairs and character grams.

All are native Spark expressions (regex and higher-order array functions), so tokenising
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of two or more word characters: Unicode letters, digits, underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def normalise_label(x) -> Column:
    """Trim and lower-case: case and surrounding white space never change the value."""
    return F.lower(strip_spaces(x))


def strip_spaces(x) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_c(x), r"^\s+|\s+$", "")


def normalise_spaces(x) -> Column:
    """Lower-case, trim, and make runs of white space one space."""
    return F.trim(F.regexp_replace(F.lower(_c(x)), r"\s+", " "))


def word_tokens(x) -> Column:
    """Lower-cased tokens in text order; empty array for empty or null text."""
    return F.coalesce(F.regexp_extract_all(F.lower(_c(x)), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def drop_words(tokens, stop_words: list[str] | None) -> Column:
    tokens = _c(tokens)
    if not stop_words:
        return tokens
    return F.filter(tokens, lambda t: ~F.array_contains(F.lit(sorted(set(stop_words))), t))


def word_pairs(tokens) -> Column:
    """Adjacent token pairs joined by one space; empty for fewer than two tokens.

    The tokens are zipped with themselves shifted by one, so the token expression is
    evaluated a fixed number of times per row, never once per pair."""
    t = _c(tokens)
    n = F.greatest(F.size(t) - 1, F.lit(0))
    return F.zip_with(F.slice(t, 1, n), F.slice(t, 2, n), lambda a, b: F.concat_ws(" ", a, b))


def unigrams_and_pairs(tokens) -> Column:
    """Every token and every adjacent pair."""
    t = _c(tokens)
    return F.concat(t, word_pairs(t))


def char_grams(x, n: int = 3) -> Column:
    """Distinct-or-not character n-grams of the text as given; a non-empty text shorter
    than n is its own single gram; empty or null text gives an empty array.

    One regular-expression pass: at each character a lookahead captures the next n
    characters, and the match consumes one whole code point, so every start position
    (never half of a surrogate pair) gives one gram."""
    s = _c(x)
    length = F.length(s)
    grams = F.regexp_extract_all(s, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)
    return (F.when(s.isNull() | (length == 0), F.array().cast("array<string>"))
            .when(length < n, F.array(s))
            .otherwise(grams))
