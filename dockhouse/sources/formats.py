"""File formats that parse the lines of staged files into rows and flag invalid records.

Every parser takes a batch or streaming DataFrame with a ``line`` column, skips blank lines and
preserves the other columns. Rejected records remain in the result with a ``reject_reason``.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from dockhouse.functions.documents import array_elements
from dockhouse.functions.fields import typed_field, is_record, raw_field, split_fields
from dockhouse.functions.quoting import identifier, literal
from dockhouse.sources.stages import BYTE_ORDER_MARK, Stage
from dockhouse.tables.database import Database

ACCEPTED_FILTER = "reject_reason IS NULL"

# CSV export options. Spark's defaults would trim strings, escape with backslashes and truncate to milliseconds.
EXPORT_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_STRIP_BOM_EXPRS = [
    "* EXCEPT (line)",
    f"IF(startswith(string(line), {literal(BYTE_ORDER_MARK)}), substr(string(line), 2), string(line)) AS line",
]

# Values a variant may not store losslessly: numbers with an exponent or over 38 digits, and unpaired surrogates.
_VARIANT_UNSAFE_PATTERN = r"[0-9][eE]|(?<![0-9.])[0-9.]{39}|\\u[dD][89a-fA-F]"


@dataclass(frozen=True)
class CsvFormat:
    """Delimited text without a header.

    Fields are never trimmed. A field may be enclosed in double quotes, with ``""`` as an escaped quote,
    and an empty field is null. The reject reasons are 'bad_utf8', 'field_count' (which includes
    misplaced quotes) and 'bad_value'.

    The options make parsing more lenient. ``null_words`` are read as null in non-string columns.
    ``trailing_delimiter`` allows one empty field after the last column. ``skip_byte_order_mark`` strips
    a leading byte-order mark (BOM) from a record; otherwise the BOM is part of the first field.
    """

    delimiter: str = ","
    null_words: Sequence[str] = ()
    trailing_delimiter: bool = False
    skip_byte_order_mark: bool = False

    def split(self, lines_df: DataFrame) -> DataFrame:
        """Split each line into a ``fields`` array, which ``functions.fields.typed_field`` reads by position."""
        fields_expr = split_fields("line", self.delimiter)
        lines_df = (
            lines_df.selectExpr(*_STRIP_BOM_EXPRS)
            if self.skip_byte_order_mark
            else lines_df
        )
        return lines_df.filter(is_record("line")).selectExpr(
            "*", f"{fields_expr} AS fields"
        )

    def split_query(self, query: str) -> str:
        """Return the SQL equivalent of ``split`` for a query with a ``line`` column."""
        if self.skip_byte_order_mark:
            query = f"SELECT {', '.join(_STRIP_BOM_EXPRS)} FROM ({query})"
        return f"SELECT *, {split_fields('line', self.delimiter)} AS fields FROM ({query}) WHERE {is_record('line')}"

    def examine(self, lines_df: DataFrame) -> DataFrame:
        """Add ``fields`` and accept every record, for loads with a custom column mapping."""
        return self.split(lines_df).selectExpr(
            "*",
            "CAST(NULL AS STRING) AS reject_reason",
            "CAST(NULL AS STRING) AS reject_column",
        )

    def parse(self, lines_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
        """Add one typed column per entry in ``column_types``, mapping fields by position."""
        positions = {
            name: position for position, name in enumerate(column_types, start=1)
        }
        value_exprs = [
            f"{self._value(pos, column_types[name])} AS {identifier(name)}"
            for name, pos in positions.items()
        ]
        bad_value_cases = " ".join(
            f"WHEN {identifier(name)} IS NULL AND NOT {self._is_null(pos, column_types[name])} THEN {literal(name)}"
            for name, pos in positions.items()
            if column_types[name] != "string"
        )
        count_mismatch = f"NOT (array_size(fields) <=> {len(column_types)})"
        if self.trailing_delimiter:
            count_mismatch += (
                f" AND NOT (slice(fields, {len(column_types) + 1}, 2) <=> array(''))"
            )
        typed_df = _add_pushdown_barrier(
            self.split(lines_df).selectExpr("*", *value_exprs)
        )
        validated_df = typed_df.selectExpr(
            "*",
            f"CASE WHEN {count_mismatch} THEN string(NULL) {bad_value_cases} END AS reject_column",
        )
        reason_expr = f"""CASE WHEN NOT is_valid_utf8(line) THEN 'bad_utf8' WHEN {count_mismatch} THEN 'field_count'
            WHEN reject_column IS NOT NULL THEN 'bad_value' END"""
        return _add_pushdown_barrier(
            validated_df.selectExpr(
                "* EXCEPT (fields)", f"{reason_expr} AS reject_reason"
            )
        )

    def _is_null(self, position: int, data_type: str) -> str:
        null_words = (
            () if data_type.startswith(("string", "varchar")) else self.null_words
        )
        return (
            f"({raw_field(position)} IN ({', '.join(map(literal, ['', *null_words]))}))"
        )

    def _value(self, position: int, data_type: str) -> str:
        value_expr = typed_field(position, data_type)
        return (
            f"IF({self._is_null(position, data_type)}, NULL, {value_expr})"
            if self.null_words
            else value_expr
        )


@dataclass(frozen=True)
class ExportFormat:
    """The CSV format written by ``unload_csv``, in which quoted values may span multiple lines.

    These files are not splittable, so each is read by a single task using Spark's CSV parser. Records
    that do not match the schema are rejected as 'bad_value'.
    """

    def read(
        self, stage: Stage, file_paths: Collection[str], column_types: Mapping[str, str]
    ) -> DataFrame:
        """Read files into rows like those of ``CsvFormat.parse``, but with a null ``line`` for accepted records."""
        read_types = {
            name: "string" if dtype.startswith("varchar") else dtype
            for name, dtype in column_types.items()
        }
        schema = ", ".join(
            f"{identifier(name)} {dtype}"
            for name, dtype in {**read_types, "line": "string"}.items()
        )
        options = {
            **EXPORT_OPTIONS,
            "multiLine": True,
            "columnNameOfCorruptRecord": "line",
        }
        return _add_pushdown_barrier(
            stage.scan_named("csv", file_paths, schema=schema, **options)
        ).selectExpr(
            "*",
            "IF(line IS NULL, NULL, 'bad_value') AS reject_reason",
            "CAST(NULL AS STRING) AS reject_column",
        )


@dataclass(frozen=True)
class JsonFormat:
    """JSON Lines, with one strict JSON value per line. Keys with null values are preserved.

    The reject reasons are 'bad_utf8', 'bad_syntax' (which includes numbers like 017 and multiple
    values on a line) and 'duplicate_key'. A top-level array stays one row unless
    ``strip_outer_array`` is set, which explodes it into one row per element with an ``element_index``.
    A byte-order mark is a syntax error unless ``skip_byte_order_mark`` is set.
    """

    strip_outer_array: bool = False
    skip_byte_order_mark: bool = False

    def examine(self, lines_df: DataFrame) -> DataFrame:
        """Parse each line into the variant column ``document``, which is null for rejected records.

        A variant rounds very long or large numbers and replaces unpaired surrogates. ``source_text`` holds
        the raw record wherever that may have happened, and is null otherwise.
        """
        lines_df = (
            lines_df.selectExpr(*_STRIP_BOM_EXPRS)
            if self.skip_byte_order_mark
            else lines_df
        )
        text = "CAST(line AS STRING)"
        # Spark's parser ignores anything after the first value, so wrap the line in an array and append
        # its hash as a sentinel. The sentinel is the second element only if the line has exactly one value.
        sentinel = f"CAST(xxhash64({text}) AS STRING)"
        wrapped_json = f"concat('[', {text}, ',', {sentinel}, ']')"
        document_expr = f"IF(variant_get(frame, '$[1]', 'string') = {sentinel}, variant_get(frame, '$[0]'), NULL)"
        parsed_df = (
            lines_df.filter(is_record(text))
            .selectExpr(
                "*",
                f"IF(is_valid_utf8({text}), try_parse_json({wrapped_json}), NULL) AS frame",
            )
            .selectExpr("* EXCEPT (frame)", f"{document_expr} AS document")
        )
        # Only rejected records are reparsed with from_json, which is equally strict but allows duplicate keys.
        strict_options = (
            "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
        )
        is_well_formed = f"get(from_json({wrapped_json}, 'array<string>', {strict_options}), 1) = {sentinel}"
        validated_df = _add_pushdown_barrier(parsed_df).selectExpr(
            "*",
            f"""CASE WHEN document IS NOT NULL THEN NULL
                WHEN NOT is_valid_utf8({text}) THEN 'bad_utf8'
                WHEN {is_well_formed} THEN 'duplicate_key'
                ELSE 'bad_syntax' END AS reject_reason""",
            "CAST(NULL AS STRING) AS reject_column",
            f"IF({text} RLIKE {literal(_VARIANT_UNSAFE_PATTERN)}, {text}, NULL) AS source_text",
        )
        return (
            _explode_outer_array(validated_df)
            if self.strip_outer_array
            else validated_df
        )

    def parse(self, lines_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
        """Parse each line into the single variant column defined in ``column_types``."""
        if list(column_types.values()) != ["variant"]:
            raise ValueError(
                f"JSON fills a single variant column, not {dict(column_types)}"
            )
        return self.examine(lines_df).withColumnRenamed(
            "document", next(iter(column_types))
        )

    def documents(self, lines_df: DataFrame) -> DataFrame:
        """Return only the accepted records, with their parsed ``document``."""
        accepted_df = self.examine(lines_df).filter("document IS NOT NULL")
        return accepted_df.drop("reject_reason", "reject_column")


FileFormat = CsvFormat | ExportFormat | JsonFormat
_FORMATS = {cls.__name__: cls for cls in (CsvFormat, ExportFormat, JsonFormat)}


def create_format(database: Database, name: str, file_format: FileFormat) -> None:
    """Register a file format so that loads can reference it by name."""
    database.define("format", name, serialize_format(file_format))


def get_named_format(database: Database, name: str) -> FileFormat:
    return deserialize_format(**database.definition("format", name))


def serialize_format(file_format: FileFormat) -> dict:
    return {"kind": type(file_format).__name__, **asdict(file_format)}


def deserialize_format(kind: str, **options) -> FileFormat:
    return _FORMATS[kind](**options)


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected records from a parser's output, with the columns of ``schemas.REJECT_SCHEMA``."""
    return parsed_df.filter(f"NOT ({ACCEPTED_FILTER})").selectExpr(
        "file_path",
        "make_valid_utf8(line) AS record_text",
        "reject_reason",
        "reject_column",
    )


def _add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator to block predicate pushdown.

    The optimizer pushes a filter below a projection by inlining the projected expressions, which would
    reparse a record for every column reference. The generator also starts a new method in the generated
    code, which keeps each method below the JVM's size limit for JIT compilation.
    """
    return df.selectExpr("inline(array(struct(*)))")


def _explode_outer_array(df: DataFrame) -> DataFrame:
    exploded_df = df.selectExpr(
        "*", f"{array_elements('document')} AS items"
    ).selectExpr(
        "* EXCEPT (document, items)",
        "items IS NOT NULL AS in_array",
        "posexplode(coalesce(items, array(document))) AS (position, document)",
    )
    return exploded_df.selectExpr(
        "* EXCEPT (in_array, position)",
        "IF(in_array, CAST(position AS BIGINT), NULL) AS element_index",
    )
