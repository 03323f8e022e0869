"""Parse delimited lines into typed rows, and parse and format the application log's rating messages.

All transformations are stateless projections, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    size,
    split,
    split_part,
    struct,
    when,
)

from reelrank import schemas
from reelrank.functions.scores import is_finite
from reelrank.functions.text import (
    parse_decimal,
    parse_integer,
    plain_decimal,
    strip_padding,
)

# Prefix of a rating message in the application log.
RATING_MARKER = "MOVIE_RATING_PREFIX:"

_PARSERS = {
    "bigint": parse_integer,
    "double": parse_decimal,
    "string": lambda text: text,
}
_PARSE_ERROR_REASONS = {"bigint": "bad_integer", "double": "bad_score"}


@dataclass(frozen=True)
class LineFormat:
    """A delimited text format with no header or quoting. Extra fields are ignored."""

    separator: str
    schema: str

    @property
    def types(self) -> dict[str, str]:
        """Mapping of field name to data type, in field order."""
        return dict(field.split() for field in self.schema.split(","))


# Formats of the three input files and of a rating message.
FILE_FORMATS = {
    "movies": LineFormat("^", schemas.MOVIES),
    "ratings": LineFormat(",", schemas.RATINGS),
    "tags": LineFormat(",", schemas.TAGS),
}
MESSAGE_FORMAT = LineFormat("|", schemas.RATINGS)


@dataclass(frozen=True)
class ValidationResult:
    """Input rows split into valid and rejected rows. Rejected rows include a ``reason`` column."""

    good: DataFrame
    bad: DataFrame


def parse_lines(
    lines: DataFrame, column: str, line_format: LineFormat
) -> ValidationResult:
    """Replace a text column with its trimmed, typed fields and separate out the malformed lines."""
    return split_by_validity(
        validate_lines(lines, column, line_format), column, line_format
    )


def validate_lines(lines: DataFrame, column: str, line_format: LineFormat) -> DataFrame:
    """Add a text column's trimmed, typed fields. Only malformed lines keep the text and get a ``reason``.

    The reason is ``too_few_fields``, ``bad_integer`` or ``bad_score``, whichever applies first.
    """
    types = line_format.types
    tokens = split(column, re.escape(line_format.separator), len(types) + 1)
    raw_fields = [
        strip_padding(get("pieces", i)).alias(name) for i, name in enumerate(types)
    ]
    tokenized = lines.withColumn("pieces", tokens).select(
        *lines.columns, size("pieces").alias("n_fields"), *raw_fields
    )
    parsed_fields = [
        _PARSERS[dtype](col(name)).alias(name) for name, dtype in types.items()
    ]
    # The generator blocks predicate pushdown, which would split the line again for each filter condition.
    parsed = tokenized.select(
        *lines.columns, inline(array(struct("n_fields", *parsed_fields)))
    )
    validated = parsed.withColumn("reason", _rejection_reason(types)).drop("n_fields")
    return validated.withColumn(column, when(col("reason").isNotNull(), col(column)))


def split_by_validity(
    validated: DataFrame, column: str, line_format: LineFormat
) -> ValidationResult:
    """Split ``validate_lines`` output into valid rows (no raw text) and rejected rows (no parsed fields)."""
    return ValidationResult(
        good=validated.filter(col("reason").isNull()).drop(column, "reason"),
        bad=validated.filter(col("reason").isNotNull()).drop(*line_format.types),
    )


def _rejection_reason(types: dict[str, str]) -> Column:
    reason = when(col("n_fields") < len(types), "too_few_fields")
    for dtype, label in _PARSE_ERROR_REASONS.items():
        failures = [col(name).isNull() for name in types if types[name] == dtype]
        if failures:
            reason = reason.when(reduce(or_, failures), label)
    return reason


def extract_rating_messages(log: DataFrame) -> DataFrame:
    """Return ``(log_id, message)`` for each line that contains the rating marker.

    The message runs from the first marker to the next marker or the end of the line.
    """
    message = strip_padding(split_part("raw_line", lit(RATING_MARKER), lit(2)))
    rating_lines = log.filter(col("raw_line").contains(RATING_MARKER))
    return rating_lines.select("log_id", message.alias("message"))


def parse_rating_messages(messages: DataFrame) -> ValidationResult:
    """Parse ``uid|mid|score|ts`` messages."""
    return parse_lines(messages, "message", MESSAGE_FORMAT)


def format_rating_log_lines(ratings: DataFrame) -> DataFrame:
    """Format each rating with a finite score and a timestamp as a ``log_line`` that parses back losslessly."""
    complete = ratings.filter(is_finite() & col("ts").isNotNull())
    message = concat_ws(
        MESSAGE_FORMAT.separator, "uid", "mid", plain_decimal("score"), "ts"
    )
    return complete.select(concat(lit(RATING_MARKER), message).alias("log_line"))
