"""Strict parsing of numbers from strings.

Spark's built-in casts also accept ``1e3``, ``NaN``, ``.5`` and tab padding. In a payment feed these
indicate bad data, so only *plain numbers* are accepted: an optional sign and ASCII digits,
optionally followed by a decimal point and more digits, padded only with spaces.
"""

from pyspark.sql.types import IntegralType, NumericType

_DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_WHOLE_NUMBER_PATTERN = r"^ *[+-]?[0-9]+(?:\.0+)? *\z"
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def is_plain_number(text: str) -> str:
    """Check whether ``text`` is a plain number, regardless of magnitude."""
    return f"({text} RLIKE r'{_DECIMAL_PATTERN}')"


def is_bigint(text: str) -> str:
    """Check whether ``text`` is a signed 64-bit integer with no decimal point."""
    return f"({text} RLIKE r'{_INTEGER_PATTERN}' AND try_cast({text} AS bigint) IS NOT NULL)"


def parse_number(text: str, data_type: NumericType) -> str:
    """Cast ``text`` to ``data_type``, or to null if it is not a plain number or is out of range.

    Integer types accept only whole numbers (including ``7.0``). Decimals are rounded half up.
    """
    if isinstance(data_type, IntegralType):
        is_valid = f"{text} RLIKE r'{_WHOLE_NUMBER_PATTERN}'"
        number_text = f"substring_index({text}, '.', 1)"
    else:
        is_valid = is_plain_number(text)
        number_text = text
    return f"CASE WHEN {is_valid} THEN try_cast({number_text} AS {data_type.simpleString()}) END"


def empty_to_null(text: str) -> str:
    """Convert empty strings to null. Other values, including whitespace, are unchanged."""
    return f"CASE WHEN {text} != '' THEN {text} END"
