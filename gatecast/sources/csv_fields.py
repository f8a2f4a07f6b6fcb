"""Parse CSV lines into flight records. All readers share these rules so that their results are consistent.

Fields are split on commas outside double quotes. Enclosing quotes are stripped, doubled quotes inside them are
unescaped, and whitespace is preserved. An integer is an optional sign and ASCII digits, and must fit in 32 bits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatecast.flights import SOURCE_COLUMNS, SOURCE_SCHEMA, SOURCE_TYPES
from gatecast.functions.columns import array_literal

HEADER = ",".join(SOURCE_COLUMNS)

_FIELD_AND_COMMA_PATTERN = r'((?:"[^"]*+"|[^,"]++|")*+),'
# Matches lines that are guaranteed to be valid: 33 fields, with at most nine digits in each integer.
_VALID_FIELD_PATTERNS = {
    "int": r"(?:[0-9]{0,9}+|[+-][0-9]{1,9}+)",
    "string": r'(?:[^",]*+|"[^"]*+")',
}
_VALID_LINE_PATTERN = (
    r"\A"
    + ",".join(_VALID_FIELD_PATTERNS[dtype] for dtype in SOURCE_TYPES.values())
    + r"\z"
)
# Spark's built-in parser follows the same rules for short lines of visible ASCII characters without quotes.
_PLAIN_LINE_PATTERN = r"\A[!#-~]{1,10000}+\z"


def is_flight_header(line: Column) -> Column:
    """Check that a line is exactly the 33 column names in order, ignoring case. A byte-order mark fails the check."""
    return (F.octet_length(line) == len(HEADER)) & (F.lower(line) == HEADER)


def has_content(line: Column) -> Column:
    """Check that a line is neither empty nor all spaces."""
    return F.ltrim(line) != ""


def parse_flight(line: Column) -> Column:
    """Parse a line into a struct of the 33 source columns.

    Missing, empty or malformed fields become null, and extra fields are dropped. Nearly all lines take the
    ``from_csv`` fast path; only the rest are parsed field by field.
    """

    def build_record(fields: Column) -> Column:
        def parse_value(index: int, dtype: str) -> Column:
            text = F.get(fields, index)
            return _parse_integer(text) if dtype == "int" else F.when(text != "", text)

        return F.struct(
            *(
                parse_value(index, dtype).alias(name)
                for index, (name, dtype) in enumerate(SOURCE_TYPES.items())
            )
        )

    return F.when(
        line.rlike(_PLAIN_LINE_PATTERN), F.from_csv(line, SOURCE_SCHEMA)
    ).otherwise(_evaluate_once(_parse_fields(line), build_record))


def find_parse_error(line: Column) -> Column:
    """Return a struct describing why ``parse_flight`` would alter a line. Its ``reason`` is null for a valid line.

    The reason is ``too_few_fields``, ``too_many_fields`` or ``bad_integer``. For ``bad_integer``, ``bad_column``
    names the first invalid column.
    """
    integer_columns = array_literal(
        (name if dtype == "int" else None for name, dtype in SOURCE_TYPES.items()),
        "string",
    )

    def validate_fields(fields: Column) -> Column:
        bad_columns = F.zip_with(
            fields,
            integer_columns,
            lambda text, name: F.when(
                (text != "") & _parse_integer(text).isNull(), name
            ),
        )
        field_count_diff = F.size(fields) - len(SOURCE_COLUMNS)
        bad_column = F.when(
            field_count_diff == 0,
            F.get(F.filter(bad_columns, lambda name: name.isNotNull()), 0),
        )
        reason = F.when(field_count_diff < 0, "too_few_fields").when(
            field_count_diff > 0, "too_many_fields"
        )
        reason = reason.when(bad_column.isNotNull(), "bad_integer")
        return F.struct(reason.alias("reason"), bad_column.alias("bad_column"))

    return F.when(
        ~line.rlike(_VALID_LINE_PATTERN),
        _evaluate_once(_parse_fields(line), validate_fields),
    )


def rewrite_line(line: Column, transform_fields: Callable[[Column], Column]) -> Column:
    """Rebuild a line by applying ``transform_fields`` to its array of raw fields, with quotes preserved."""
    return F.array_join(
        _evaluate_once(_split_raw_fields(line), transform_fields),
        ",",
        null_replacement="",
    )


def _split_raw_fields(line: Column) -> Column:
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN)
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def _parse_fields(line: Column) -> Column:
    def unquote_field(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    return F.transform(_split_raw_fields(line), unquote_field)


def _parse_integer(text: Column) -> Column:
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]
