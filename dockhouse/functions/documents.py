"""SQL expressions that extract typed values from JSON documents stored as variants.

Paths use ``variant_get`` syntax, such as ``$.weather[0].main``. Missing paths, JSON nulls and type
mismatches all return null. Spark's built-in casts are more permissive: they serialize objects to
strings, coerce ``true`` to 1 and truncate 2.7 to 2.
"""

from dockhouse.functions.clock import from_epoch_seconds
from dockhouse.functions.fields import is_full_match, matches_type_pattern
from dockhouse.functions.quoting import literal

_MAX_EPOCH_SECONDS = 9_999_999_999
_ISO_UTC = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"


def object_members(value: str) -> str:
    """Cast a JSON object to a map of variants. Other values return null."""
    return f"try_cast({value} AS MAP<STRING, VARIANT>)"


def array_elements(value: str) -> str:
    """Cast a JSON array to an array of variants. Other values return null."""
    return f"try_cast({value} AS ARRAY<VARIANT>)"


def json_type(value: str) -> str:
    """Return the JSON type name: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    type_names = """map(
        'OBJ', 'object', 'ARR', 'array', 'STR', 'string', 'BOO', 'boolean', 'VOI', 'null',
        'BIG', 'number', 'DEC', 'number', 'DOU', 'number')"""
    return f"{type_names}[left(schema_of_variant({value}), 3)]"


def value_at(document: str, path: str, data_type: str) -> str:
    """Extract the value at ``path`` as a ``string``, ``double``, ``bigint`` or ``timestamp_ntz``.

    Numeric strings are accepted as numbers, and a ``bigint`` is rounded half away from zero.
    Timestamps are in UTC: either whole epoch seconds or strings like ``2014-01-20T13:05:00Z``.
    """
    match data_type:
        case "string":
            return _text_at(document, path)
        case "double":
            return _number_at(document, path, "double")
        case "bigint":
            return f"try_cast({_number_at(document, path, 'decimal(38,0)')} AS BIGINT)"
        case "timestamp_ntz":
            return _time_at(document, path)
    raise ValueError(f"a JSON value cannot be read as {data_type}")


def may_contain(line: str, value: str | int) -> str:
    """Build a cheap prefilter on raw JSON that is false only if no path can yield ``value``.

    This lets selective queries skip parsing most lines. A value may be written with escape sequences,
    and an integer also with an exponent or as a fraction that rounds up to it, so those lines pass too.
    """
    if isinstance(value, str):
        substrings, predicates = [value, "\\"], []
    else:
        substrings = [str(abs(value)), f"{abs(value) - 1}.", "\\"]
        predicates = [f"{line} RLIKE '[0-9][eE]'"]
    predicates = [
        f"contains({line}, {literal(substring)})" for substring in substrings
    ] + predicates
    return f"({' OR '.join(predicates)})"


def _try_variant_get(document: str, path: str, data_type: str) -> str:
    return f"try_variant_get({document}, {literal(path)}, '{data_type}')"


def _type_at(document: str, path: str) -> str:
    return f"schema_of_variant({_try_variant_get(document, path, 'variant')})"


def _text_at(document: str, path: str) -> str:
    return f"IF({_type_at(document, path)} = 'STRING', {_try_variant_get(document, path, 'string')}, NULL)"


def _number_at(document: str, path: str, data_type: str) -> str:
    # Objects, arrays and nulls fail the cast, so they need no explicit check.
    is_not_string_or_bool = (
        f"NOT contains('STRING or BOOLEAN', {_type_at(document, path)})"
    )
    is_numeric_text = matches_type_pattern(
        _try_variant_get(document, path, "string"), "double"
    )
    return f"IF({is_not_string_or_bool} OR {is_numeric_text}, {_try_variant_get(document, path, data_type)}, NULL)"


def _time_at(document: str, path: str) -> str:
    seconds = _try_variant_get(document, path, "double")
    text = _try_variant_get(document, path, "string")
    return f"""CASE
        WHEN {_number_at(document, path, "double")} % 1 = 0 AND {seconds} BETWEEN 0 AND {_MAX_EPOCH_SECONDS}
        THEN {from_epoch_seconds(f"CAST({seconds} AS BIGINT)")}
        WHEN {is_full_match(text, _ISO_UTC)} THEN try_cast(left({text}, 19) AS TIMESTAMP_NTZ)
    END"""
