"""Strict parsers for feed strings. They return null for invalid input and never raise."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    find_in_set,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    regexp_extract,
    schema_of_variant,
    to_json,
    transform,
    upper,
    when,
    xxhash64,
)

from closebook.functions.measures import is_finite

# Plain or scientific notation. Spark's cast alone would also accept '1d', '0x1p3' and 'NaN'.
_DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_ISO_DAY = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_NAMED_MONTH_DAY = r"\d\d-[A-Za-z]{3}-(?!0000)\d{4}"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_INSTANT = (
    rf"^(?!0000)\d{{4}}-\d\d-\d\dT{_TIME_OF_DAY}(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)

_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
_LONG_LIMIT = float(2**63)

_STRICT_JSON = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxNumLen": str(2**31 - 1),
}


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def parse_double(text: Column) -> Column:
    """Parse a decimal number with optional sign, exponent and surrounding whitespace."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & is_finite(number), number)


def parse_long(text: Column) -> Column:
    """Parse a decimal number as a long, truncating toward zero so '1.5e6' and '12.9' are valid."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (number < _LONG_LIMIT), number.try_cast("long"))


def parse_date(text: Column) -> Column:
    """Parse a date formatted as 2024-01-15 or 15-Jan-2024."""
    month = find_in_set(upper(text.substr(4, 3)), lit(_MONTHS))
    reordered = concat_ws("-", text.substr(8, 4), month, text.substr(1, 2))
    iso = when(text.rlike(_ISO_DAY), text).when(
        text.rlike(rf"^{_NAMED_MONTH_DAY}\z"), reordered
    )
    return iso.try_cast("date")


def parse_date_of_time(text: Column) -> Column:
    """Parse the date from a string like '15-Jan-2024 15:30:00', ignoring the session time zone."""
    return parse_date(
        regexp_extract(text, rf"^({_NAMED_MONTH_DAY}) {_TIME_OF_DAY}\z", 1)
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an explicit UTC offset."""
    return when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def parse_object(text: Column, fields: str) -> Column:
    """Parse ``text`` as a struct of ``fields``; null unless it is exactly one matching JSON object.

    ``from_json`` ignores anything after the first object. To detect trailing content in a single
    pass, the text is wrapped in an array between two sentinels. Each sentinel contains the hash
    of the text, so input that closes the array early cannot forge one.
    """
    checksum = xxhash64(text).cast("string")
    sentinel = concat(lit('{"_seal":"'), checksum, lit('"}'))
    envelope = from_json(
        concat(
            lit('{"parts":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
        ),
        f"parts array<struct<{fields}, _seal: string>>, corrupt string",
        _STRICT_JSON,
    )

    def unwrap_document(parsed: Column) -> Column:
        first, document, last = (get(parsed["parts"], index) for index in range(3))
        sentinels_match = (first["_seal"] == checksum) & (
            last["_seal"] == first["_seal"]
        )
        return when(
            parsed["corrupt"].isNull() & sentinels_match, document.dropFields("_seal")
        )

    return let(envelope, unwrap_document)


def json_member(text: Column, key: str) -> Column:
    """Return the last value of ``key`` as a string, or null if ``text`` is not a JSON object."""
    return from_json(text, f"`{key}` string", _STRICT_JSON)[key]


def data_entries(document: Column) -> Column:
    """Return a parsed body's ``data`` array: empty if absent, null if the body is malformed."""

    def extract_entries(parsed: Column) -> Column:
        entries = coalesce(parsed["data"], array())
        return when(parsed.isNotNull() & forall(entries, isnotnull), entries)

    return let(document, extract_entries)


def json_number(value: Column) -> Column:
    """Convert a variant to a double if it is a JSON number. Strings and booleans return null."""
    return to_json(value).try_cast("double")


def json_integer(value: Column) -> Column:
    """Convert a variant to a long if it is a JSON number with no fraction or exponent."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))
