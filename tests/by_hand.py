"""Unoptimized pure Python reference implementations for checking the library's Spark results."""

import json
from collections import Counter


def reference_split_csv(line: str, delimiter: str) -> list | None:
    """Split a line on unquoted delimiters and unquote each field. Return ``None`` if the quoting is malformed."""
    raw_fields = [""]
    for character in line:
        if character == delimiter and raw_fields[-1].count('"') % 2 == 0:
            raw_fields.append("")
        else:
            raw_fields[-1] += character
    fields = []
    for field in raw_fields:
        if '"' in field:
            unquoted = field[1:-1]
            if field != f'"{unquoted}"' or '"' in unquoted.replace('""', ""):
                return None
            field = unquoted.replace('""', '"')
        fields.append(field or None)
    return fields


def reference_json_reject_reason(line: str) -> str | None:
    duplicate_flags = []

    def check_duplicate_keys(pairs):
        duplicate_flags.append(len(dict(pairs)) < len(pairs))

    try:
        json.loads(line, object_pairs_hook=check_duplicate_keys, parse_constant=int)
    except ValueError:
        return "bad_syntax"
    return "duplicate_key" if any(duplicate_flags) else None


def iter_typed_paths(value, path="$"):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    yield path, type_names.get(type(value), "number")
    if isinstance(value, dict):
        for key, member in value.items():
            yield from iter_typed_paths(member, f"{path}.{key}")
    elif isinstance(value, list):
        for element in value:
            yield from iter_typed_paths(element, f"{path}[]")


def reference_pagerank(edges: list[tuple], iterations: int) -> dict:
    nodes = {node for source, target, _ in edges for node in (source, target)}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes if not out_weights[n]) / len(nodes)
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores
