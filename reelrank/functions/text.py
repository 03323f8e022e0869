"""Column expressions for text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    concat,
    concat_ws,
    conv,
    encode,
    left,
    length,
    lit,
    lower,
    printf,
    regexp_extract_all,
    repeat,
    rpad,
    rtrim,
    sequence,
    split,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from reelrank.functions.scores import as_column

# Space and all control characters below it. Spark's built-in trim removes only spaces.
TRIM_CHARS = "".join(map(chr, range(0x21)))

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
WORD_PATTERN = r"[\p{L}\p{N}]+"


def strip_padding(text: Column | str) -> Column:
    """Remove spaces, tabs, carriage returns and other control characters from both ends."""
    return btrim(text, lit(TRIM_CHARS))


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer from ASCII digits, returning null if invalid."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a number like ``4`` or ``-3.25``, or return null. Exponents, ``NaN`` and ``.5`` are rejected."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def words(text: Column | str) -> Column:
    """Tokenize text into the lowercase alphanumeric terms used by the search index."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def regex_char_class(characters: str) -> str:
    """Build a regex character class that matches any of the given characters."""
    return "[" + "".join(f"\\x{{{ord(character):x}}}" for character in characters) + "]"


def split_on_separators(text: Column | str, separators: str) -> Column:
    """Split on any of the separator characters, dropping only trailing empty strings.

    Empty input yields one empty string, while input containing only separators yields an empty array.
    """
    text = as_column(text)
    trimmed = rtrim(text, lit(separators))
    empty_array = array().cast("array<string>")
    return when((trimmed == "") & (text != ""), empty_array).otherwise(
        split(trimmed, regex_char_class(separators))
    )


def name_hash(name: Column | str) -> Column:
    """Derive a user id from a name: the signed 32-bit polynomial hash (base 31) of its UTF-16 code units."""
    code_units = regexp_extract_all(F.hex(encode(name, "UTF-16BE")), lit(".{4}"), 0)
    unsigned_hash = aggregate(
        code_units,
        lit(0).cast("bigint"),
        lambda acc, code_unit: (acc * 31 + conv(code_unit, 16, 10).cast("bigint"))
        % 2**32,
    )
    return (unsigned_hash + 2**31) % 2**32 - 2**31


def plain_decimal(number: Column | str) -> Column:
    """Format a finite double as the shortest round-trip string without scientific notation."""
    number = as_column(number)
    default_str = number.cast("string")
    sign = when(number < 0, "-").otherwise("")
    decimal_str = transform(
        _shortest_scientific(F.abs(number)), _scientific_to_decimal
    )[0]
    is_short = ~default_str.contains("E") & (length(default_str) <= 16)
    return when(is_short, default_str).otherwise(concat(sign, decimal_str))


def _shortest_scientific(number: Column) -> Column:
    """Return a one-element array with the shortest round-trip scientific notation, e.g. ``1.25e+20``."""
    candidates = transform(
        sequence(lit(0), lit(16)),
        lambda precision: printf(
            concat(lit("%."), precision.cast("string"), lit("e")), number
        ),
    )
    return F.slice(
        F.filter(candidates, lambda text: text.cast("double") == number), 1, 1
    )


def _scientific_to_decimal(scientific: Column) -> Column:
    digits = translate(substring_index(scientific, "e", 1), ".", "")
    n_int_digits = substring_index(scientific, "e", -1).cast("int") + 1
    return (
        when(
            n_int_digits <= 0,
            concat(lit("0."), repeat(lit("0"), -n_int_digits), digits),
        )
        .when(
            n_int_digits >= length(digits),
            concat(rpad(digits, n_int_digits, "0"), lit(".0")),
        )
        .otherwise(
            concat_ws(".", left(digits, n_int_digits), substr(digits, n_int_digits + 1))
        )
    )
