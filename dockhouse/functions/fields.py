"""Strict parsing and type conversion of CSV fields.

Spark's CSV reader is permissive: it accepts misplaced quotes, pads short records, coerces values like
``1e3`` or ``2014``, and validates only the columns a query uses. Ingestion needs to validate every
record consistently, so records are read as text and parsed here.
"""

import re

from dockhouse.functions.quoting import literal

_WHOLE_NUMBER = r"-?[0-9]+"
_NUMBER = _WHOLE_NUMBER + r"(?:\.[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The only formats accepted for each data type.
_TYPE_PATTERNS = {
    "bigint": _WHOLE_NUMBER,
    "int": _WHOLE_NUMBER,
    "double": _NUMBER,
    "decimal": _NUMBER,
    "date": _DATE,
    "timestamp_ntz": _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?",
}


def is_full_match(text: str, pattern: str) -> str:
    """Check whether a Java regular expression matches the entire string."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def is_record(line: str) -> str:
    """Check whether a line contains any non-space characters."""
    return f"(ltrim({line}) <> '')"


def split_fields(line: str, delimiter: str = ",") -> str:
    """Split a record into an array of fields for ``typed_field``. Malformed quoting returns null."""
    if len(delimiter) != 1 or delimiter == '"':
        raise ValueError(
            f"the delimiter must be one character other than a quote: {delimiter!r}"
        )
    sep_pattern = re.escape(delimiter)
    # Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
    quoted = '(?:[^"]++|"")*+'
    unquoted = f'[^"{sep_pattern}]*+'
    field_pattern = f'(?:"{quoted}"|{unquoted})'
    capture_pattern = f'"?((?<="){quoted}|{unquoted})"?{sep_pattern}'
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, {literal(sep_pattern)}, -1)
        WHEN {is_full_match(line, f"{field_pattern}(?:{sep_pattern}{field_pattern})*+")}
        THEN regexp_extract_all({line} || {literal(delimiter)}, {literal(capture_pattern)}, 1)
    END"""


def raw_field(position: int) -> str:
    """Get a field from the ``fields`` column by 1-based position, without unescaping doubled quotes."""
    if position < 1:
        raise ValueError(f"fields are counted from 1, got {position}")
    return f"get(fields, {position - 1})"


def typed_field(position: int, data_type: str = "string") -> str:
    """Get a field cast to ``data_type``, or null if it is missing, empty or invalid."""
    text = raw_field(position)
    if data_type.lower().startswith(("string", "varchar")):
        text = f"""replace(nullif({text}, ''), '""', '"')"""
    return fit(text, data_type)


def matches_type_pattern(text: str, base_type: str) -> str:
    """Check whether the text matches the format of ``base_type``, a type name without precision or scale."""
    if base_type not in _TYPE_PATTERNS:
        raise ValueError(f"text cannot be read as {base_type}")
    return is_full_match(text, _TYPE_PATTERNS[base_type])


def fit(text: str, data_type: str) -> str:
    """Strictly cast text to ``data_type``, returning null if it is not valid for that type."""
    base_type, _, size = data_type.lower().removesuffix(")").partition("(")
    if base_type == "string":
        return text
    if base_type == "varchar":
        return f"IF(char_length({text}) <= {int(size)}, {text}, NULL)"
    return f"IF({matches_type_pattern(text, base_type)}, try_cast({text} AS {data_type}), NULL)"
