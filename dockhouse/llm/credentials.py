"""Secret scanning that correlates the components of a credential.

A credential has up to three roles: an identifier, a secret and the endpoint they grant access to.
*Strong* matches are conclusive on their own. *Weak* matches, such as a username, a short password or a
URL, also occur in ordinary text. They are reported only if an interval join finds a complementary match
nearby in the same scope: a secret needs an identifier or an endpoint, and either of those needs a secret.
A scope is a block of text delimited by blank lines or section headers such as ``[profile]``.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhouse.llm.corpus import (
    DOCUMENT_KEY,
    join_document_results,
    select_keyed_text,
    use_small_batches,
)
from dockhouse.llm.spans import between, merge_spans
from dockhouse.storage import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of credential component.

    Matches are leftmost and non-overlapping, and the last capture group holds the value. A value is
    rejected if it is shorter than ``min_length`` or lacks any of the required patterns in ``ingredients``.
    The main pattern must be compatible with both Python and RE2.
    """

    kind: str
    role: str
    pattern: str
    min_length: int
    is_weak: bool = False
    ingredients: tuple[str, ...] = ()

    def accepts(self, value: str) -> bool:
        return len(value) >= self.min_length and all(
            re.search(pattern, value) for pattern in self.ingredients
        )


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"([A-Za-z0-9+/_.=-]+)"

RULES = (
    SecretRule(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        12,
    ),
    SecretRule("access", IDENTIFIER, r"(AKIA[A-Z0-9]+)", 18),
    SecretRule("hex", SECRET, r"([0-9a-f]{16,})", 16),
    SecretRule(
        "account",
        IDENTIFIER,
        rf"(?i:user(?:_?name)?|login|(?:client|key)_?id){_ASSIGNMENT_PATTERN}([\w.@-]+)",
        3,
        True,
    ),
    SecretRule(
        "password",
        SECRET,
        rf"""(?i:pass(?:word|wd|phrase)?|pwd|secret){_ASSIGNMENT_PATTERN}([^\s"',;]+)""",
        4,
        True,
    ),
    SecretRule("url_password", SECRET, r"://[^\s:/@]+:([^\s/@]+)@", 1, True),
    # Require mixed case and digits to distinguish keys from long words or paths.
    SecretRule(
        "opaque",
        SECRET,
        r"([A-Za-z0-9+/]{32,}={0,2})",
        32,
        True,
        ("[a-z]", "[A-Z]", "[0-9]"),
    ),
    SecretRule("url", ENDPOINT, r"://(?:[^\s/@]+@)?([\w.-]+(?::\d+)?)", 4, True),
    SecretRule(
        "host",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w-]+\.[\w.-]+(?::\d+)?)",
        4,
        True,
    ),
)

_SCOPE_END_PATTERN = r"\n(?=[ \t\r]*\n|\[[\w .-]+\]\r?\n)"
_MATCH_TYPE = pa.struct(
    dict.fromkeys(("rule", "scope", "start", "end", "match_start"), pa.int32())
)
_FINDINGS_TYPE = (
    "array<struct<kind:string,start:int,end:int,is_weak:boolean,match_start:int>>"
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, reach: int = 256
) -> DataFrame:
    """Scan each row for credentials, returning ``doc_id`` and a ``secrets`` array.

    Each finding is a struct of ``kind``, ``start``, ``end``, ``is_weak`` and ``match_start``. ``start`` and
    ``end`` delimit the captured value. ``match_start`` is the start of the full regex match, such as the
    variable name in an assignment.

    Offsets are in code points, and ends are exclusive. Findings are sorted by start, then by rule. Matches
    count as nearby if they are at most ``reach`` code points apart. A weak match contained in a strong
    match is not reported separately.

    Texts are scanned in full regardless of length; null and empty texts return an empty array. Results
    depend only on each row's text, so null ids, duplicate ids and duplicate rows all get their own result.
    Other columns are ignored regardless of name. Empty input returns no rows.
    """
    scanned = materialize(_scan(docs, rules))
    sorted_matches = F.sort_array(
        F.collect_list(
            F.struct("start", "rule", "kind", "end", "is_weak", "match_start")
        )
    )
    secrets = F.transform(
        sorted_matches,
        lambda match: F.struct(
            match.kind, match.start, match.end, match.is_weak, match.match_start
        ),
    )
    findings = (
        _filter_reportable_matches(scanned, rules, reach)
        .groupBy(*DOCUMENT_KEY)
        .agg(secrets.cast(_FINDINGS_TYPE).alias("secrets"))
    )
    join_conditions = [
        scanned[name].eqNullSafe(F.col(f"found_{name}")) for name in DOCUMENT_KEY
    ]
    renamed_findings = findings.withColumnsRenamed(
        {name: f"found_{name}" for name in DOCUMENT_KEY}
    )
    joined = scanned.join(materialize(renamed_findings), join_conditions, "left")
    return joined.select(
        "doc_id", F.coalesce("secrets", F.array().cast(_FINDINGS_TYPE)).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    reach: int = 256,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Merge the spans that ``find_secrets`` reports and replace each with ``mask`` in ``text``.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    scanned = materialize(_scan(docs, rules))
    joined, result_col = join_document_results(
        docs, merge_spans(_filter_reportable_matches(scanned, rules, reach))
    )
    spans = F.col(result_col).spans
    clean_segments = F.transform(
        between(F.split("text", ""), spans), lambda chars: F.array_join(chars, "")
    )
    redacted_text = F.when(spans.isNull(), F.col("text")).otherwise(
        F.array_join(clean_segments, mask)
    )
    return joined.withColumn("text", redacted_text).drop(result_col)


def _scan(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Collect each row's rule matches in ``parts``, using one combined regex to skip texts with no match."""
    use_small_batches(docs)
    combined_pattern = "|".join(rule.pattern for rule in rules)

    @F.arrow_udf("array<struct<rule:int,scope:int,start:int,end:int,match_start:int>>")
    def find_matches(texts: pa.Array) -> pa.Array:
        hits = pc.match_substring_regex(texts, combined_pattern).to_pylist()
        matches = (
            list(_find_rule_matches(text.as_py(), rules)) if hit else []
            for text, hit in zip(texts, hits)
        )
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    return select_keyed_text(docs).select(
        *DOCUMENT_KEY, find_matches("text").alias("parts")
    )


def _find_rule_matches(
    text: str, rules: Sequence[SecretRule]
) -> Iterator[tuple[int, int, int, int, int]]:
    scope_ends = [match.start() for match in re.finditer(_SCOPE_END_PATTERN, text)]
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(rule.pattern, text, re.ASCII):
            start, end = match.span(match.re.groups)
            if rule.accepts(text[start:end]):
                yield rule_index, bisect_right(
                    scope_ends, start
                ), start, end, match.start()


def _filter_reportable_matches(
    scanned: DataFrame, rules: Sequence[SecretRule], reach: int
) -> DataFrame:
    """Keep all strong matches, plus weak matches that have a complementary match nearby.

    Offsets are grouped into bins of size ``reach``. This turns the interval join into an equi-join with
    a bounded number of matches per join key, regardless of scope length.
    """
    rule_columns = {
        attribute: F.lit([getattr(rule, attribute) for rule in rules])[F.col("rule")]
        for attribute in ("kind", "role", "is_weak")
    }
    matches = (
        scanned.select(*DOCUMENT_KEY, F.inline("parts"))
        .distinct()
        .withColumns(rule_columns)
    )

    def explode_to_bins(df: DataFrame, margin: int) -> DataFrame:
        first_bin, last_bin = (
            F.floor(pos / max(reach, 1))
            for pos in (F.col("start") - margin, F.col("end") + margin)
        )
        binned = df.withColumn("cell", F.explode(F.sequence(first_bin, last_bin)))
        return binned.withColumn("cell", F.struct(*DOCUMENT_KEY, "scope", "cell"))

    neighbors = explode_to_bins(matches, reach).select(
        "cell", F.struct("start", "end", "role", "is_weak").alias("other")
    )
    gap = F.greatest(
        F.col("other.start") - F.col("end"), F.col("start") - F.col("other.end")
    )
    is_complementary = (F.col("role") == SECRET) != (F.col("other.role") == SECRET)
    in_strong_match = F.expr(
        "NOT other.is_weak AND other.start <= start AND `end` <= other.`end`"
    )
    weak_matches = (
        explode_to_bins(matches.filter("is_weak"), 0)
        .join(neighbors, "cell")
        .groupBy(*matches.columns)
        .agg(
            (
                F.bool_or(is_complementary & gap.between(0, reach))
                & ~F.bool_or(in_strong_match)
            ).alias("is_linked")
        )
    )
    return matches.filter("NOT is_weak").unionByName(
        weak_matches.filter("is_linked").drop("is_linked")
    )
