"""Profile the paths, types and keys of JSON documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhouse.functions.documents import array_elements, json_type, object_members
from dockhouse.storage import materialize

# In valid JSON, each _THROUGH_* pattern matches from the end of the previous match through the next
# string value or number, and captures the text before that value.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_THROUGH_STRING_VALUE = rf'\G((?:[^"]++|{_STRING}\s*+:)*+){_STRING}'
_THROUGH_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)[0-9-][0-9.eE+-]*+'

_CHILDREN = f"""coalesce(
    transform(map_entries({object_members("node.value")}), m -> (node.path || '.' || m.key AS path, m.value)),
    transform({array_elements("node.value")}, e -> (node.path || '[]' AS path, e AS value)),
    array())"""

# Traverse a JSON skeleton breadth-first and list each value as 'type path'. The number of opening
# brackets bounds the depth; iterations past the deepest level are no-ops.
_TYPED_PATHS = f"""aggregate(
    sequence(0, length(skeleton) - length(translate(skeleton, '[{{', ''))),
    (array(('$' AS path, parse_json(skeleton) AS value)) AS level, CAST(array() AS ARRAY<STRING>) AS seen),
    (walk, step) -> IF(size(walk.level) = 0, walk, (
        flatten(transform(walk.level, node -> {_CHILDREN})) AS level,
        walk.seen || transform(walk.level, node -> {json_type("node.value")} || ' ' || node.path) AS seen)),
    walk -> walk.seen)"""


def profile_json_paths(documents: DataFrame) -> DataFrame:
    """Count values and documents for each JSON path and type, at any depth.

    ``documents`` must have valid JSON in ``line``. Paths look like ``$.weather[].main``. Masking strings
    and numbers reduces most documents to the same few skeletons, so these are counted first and each
    distinct skeleton is traversed once.
    """
    masked_json = F.regexp_replace(
        F.col("line").cast("string"), _THROUGH_STRING_VALUE, '$1""'
    )
    skeleton = F.regexp_replace(masked_json, _THROUGH_NUMBER, "$1 0").alias("skeleton")
    shapes = (
        documents.groupBy(skeleton)
        .count()
        .selectExpr("count", f"{_TYPED_PATHS} AS shape")
    )
    all_and_distinct_paths = (
        "stack(2, false, shape, true, array_distinct(shape)) AS (once, shape)"
    )
    stacked_shapes = shapes.selectExpr("count", all_and_distinct_paths)
    path_counts = (
        stacked_shapes.selectExpr("count", "once", "explode(shape) AS entry")
        .groupBy("entry")
        .agg(
            F.expr("sum(count) FILTER (WHERE NOT once) AS value_count"),
            F.expr("sum(count) FILTER (WHERE once) AS document_count"),
        )
    )
    return path_counts.selectExpr(
        "substr(entry, instr(entry, ' ') + 1) AS json_path",
        "substring_index(entry, ' ', 1) AS json_type",
        "value_count",
        "document_count",
    )


def profile_key_presence(documents: DataFrame) -> DataFrame:
    """Count non-null, null and missing values for each top-level key of the objects in ``document``."""
    objects = documents.selectExpr(f"{object_members('document')} AS members")
    # Append a null sentinel key to every object to get the total object count in the same pass.
    entries = objects.selectExpr("""inline(array_append(
        transform(map_entries(members), m -> (m.key AS key_name, is_variant_null(m.value) AS is_null)),
        NULL))""")
    entries_by_key = entries.groupBy("key_name")
    counts = materialize(
        entries_by_key.agg(
            F.count("*").alias("present"), F.count_if("is_null").alias("null_count")
        )
    )
    object_count = counts.filter("key_name IS NULL").select("present").scalar()
    return counts.filter("key_name IS NOT NULL").select(
        "key_name",
        F.expr("present - null_count AS value_count"),
        "null_count",
        (object_count - F.col("present")).alias("missing_count"),
    )
