"""SQL expressions that split a CSV line and cast its fields, using strict parsing by default.

Spark's CSV reader applies one header to all files and casts leniently. Column order varies between
export files, and an invalid value must quarantine its line instead of becoming null.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from rankcast.functions.columns import literal

# Field values treated as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null")

_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTED_FIELD_PATTERN = r'\A"(?:[^"]++|"")*+"\z'
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?0*[0-9]{1,308}(\.[0-9]+)? *\z"
_COMPACT_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"
# Regex capture group and padded width for the year, month and day of a date with separators.
_DATE_PARTS = ((1, 4), (3, 2), (4, 2))


@dataclass(frozen=True)
class ParseOptions:
    """Formats to accept in addition to ASCII numbers and YYYYMMDD dates.

    Attributes:
        full_width_digits: Parse full-width digits (U+FF10 to U+FF19) in numbers and dates as 0 to 9.
        whole_decimals: Accept integers with an all-zero fractional part, such as 1.0.
        date_separators: Allowed separators between year, month and day. With these, month and day need no zero padding.
    """

    full_width_digits: bool = False
    whole_decimals: bool = False
    date_separators: str = ""


STRICT = ParseOptions()
LENIENT = ParseOptions(
    full_width_digits=True, whole_decimals=True, date_separators="-/"
)


def split_fields(line: str) -> str:
    """Split a CSV line into fields and strip enclosing quotes. Commas inside quotes are not delimiters."""
    unescaped = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    fields = f"regexp_extract_all(concat({line}, ','), r'{_FIELD_PATTERN}', 1)"
    unquoted = f"transform({fields}, field -> IF(field RLIKE r'{_QUOTED_FIELD_PATTERN}', {unescaped}, field))"
    return f"""IF(contains({line}, '"'), {unquoted}, split({line}, ',', -1))"""


def replace_null_tokens(value: str) -> str:
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return f"IF({value} IN ({tokens}), NULL, {value})"


def try_cast_value(
    value: str, sql_type: str, parse_options: ParseOptions = STRICT
) -> str:
    """Cast a value to the given type, yielding null if it is invalid. Dates must be valid calendar dates."""
    if sql_type == "string":
        return value
    if parse_options != STRICT:
        return f"transform(array({_normalise_format(value, sql_type, parse_options)}), plain -> {try_cast_value('plain', sql_type)})[0]"
    if sql_type == "date":
        iso_date = f"concat_ws('-', substr({value}, 1, 4), substr({value}, 5, 2), substr({value}, 7, 2))"
        return f"IF({value} RLIKE r'{_COMPACT_DATE_PATTERN}', try_cast({iso_date} AS DATE), NULL)"
    pattern = _DECIMAL_PATTERN if sql_type == "double" else _INTEGER_PATTERN
    return f"IF({value} RLIKE r'{pattern}', try_cast({value} AS {sql_type}), NULL)"


def _normalise_format(value: str, sql_type: str, parse_options: ParseOptions) -> str:
    """Convert a number or date from an accepted alternative format to the strict format."""
    if parse_options.full_width_digits:
        value = f"translate({value}, '０１２３４５６７８９', '0123456789')"
    if sql_type == "date" and parse_options.date_separators:
        pattern = literal(
            rf"\A([0-9]{{4}})([{re.escape(parse_options.date_separators)}])([0-9][0-9]?)\2([0-9][0-9]?)\z"
        )
        parts = [
            f"lpad(regexp_extract({value}, {pattern}, {group}), {width}, '0')"
            for group, width in _DATE_PARTS
        ]
        return f"IF({value} RLIKE {pattern}, concat({', '.join(parts)}), {value})"
    if sql_type not in ("date", "double") and parse_options.whole_decimals:
        return rf"regexp_replace({value}, r'(?<=[0-9])\.0+ *\z', '')"
    return value
