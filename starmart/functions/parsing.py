"""Strict string parsers. Invalid values return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats. Anchored with \z because $ would allow a trailing newline.
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DOTTED_DATE = r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z"
SIGNED_INTEGER = r"\A-?[0-9]{1,9}\z"
UNSIGNED_INTEGER = r"\A[0-9]{1,9}\z"
MONEY = r"\A-?[0-9]{1,10}(\.[0-9]{1,2})?\z"


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd or dd.MM.yyyy format."""
    return _cast_if_matches(
        F.regexp_replace(F.trim(text), DOTTED_DATE, "$3-$2-$1"), ISO_DATE, "date"
    )


def parse_integer(text: Column | str, *, signed: bool = True) -> Column:
    """Parse an integer of up to nine digits."""
    return _cast_if_matches(
        F.trim(text), SIGNED_INTEGER if signed else UNSIGNED_INTEGER, "int"
    )


def parse_money(text: Column | str) -> Column:
    """Parse an amount with up to two decimal places and a point or comma as decimal separator."""
    return _cast_if_matches(F.translate(F.trim(text), ",", "."), MONEY, "decimal(12,2)")


def parse_json_object(text: Column | str) -> Column:
    """Parse a string into a variant if it consists of exactly one JSON object.

    Spark stops parsing after the first value, so it would accept trailing garbage. To detect this,
    the text is wrapped in an array with a sentinel that must be parsed as the second element.
    """
    sentinel = F.xxhash64(text).cast("string")
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    is_single_value = F.try_variant_get(parsed_array, "$[1]", "string") == sentinel
    is_object = F.regexp_like(text, F.lit(r"\A\s*\{"))
    return F.when(
        is_object & is_single_value, F.try_variant_get(parsed_array, "$[0]", "variant")
    )


def json_string(document: Column, path: str) -> Column:
    """Extract the field at `path` if it is a JSON string."""
    return _json_field(document, path, "STRING", "string")


def json_integer(document: Column, path: str) -> Column:
    """Extract the field at `path` if it is a 32-bit JSON number with no fraction or exponent."""
    return _json_field(document, path, "BIGINT", "int")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def _json_field(
    document: Column, path: str, variant_type: str, data_type: str
) -> Column:
    field = F.try_variant_get(document, path, "variant")
    return F.when(F.schema_of_variant(field) == variant_type, field.try_cast(data_type))
