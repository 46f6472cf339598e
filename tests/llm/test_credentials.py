import random
import re
from hashlib import sha256

from dockhouse.llm.credentials import find_secrets, redact_secrets
from dockhouse.llm.queries import secret_spans
from tests.compare import assert_same_rows, rows
from tests.llm.made_up import documents, random_text

# All credentials in this file are fake test values.
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_OPAQUE_KEY = "MadeUpKey0" * 4

CREDENTIAL_PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]


def extract_credential_matches(
    spark, texts: list[str], **options
) -> list[list[tuple[str, str]]]:
    spans_by_doc = dict(rows(find_secrets(documents(spark, texts), **options)))
    return [
        [
            (span["kind"], text[span["start"] : span["end"]])
            for span in spans_by_doc[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_strong_matches_agree_with_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "AKIA",
        "0123abcd",
        "ABCD5678",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    spans_by_doc = dict(rows(find_secrets(documents(spark, texts))))
    for doc_id, text in enumerate(texts):
        expected = [
            (kind, *match.span(1))
            for kind, pattern, min_length in CREDENTIAL_PATTERNS
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        ]
        actual = [
            (span["kind"], span["start"], span["end"])
            for span in spans_by_doc[doc_id]
            if not span["is_weak"]
        ]
        assert actual == sorted(expected, key=lambda span: span[1])


def test_weak_matches_require_complementary_match_in_scope(spark):
    cases = {
        "pwd=tulip7": [],
        f"see {FAKE_OPAQUE_KEY}": [],
        "user=robin at https://db.example.org": [],
        "user=robin\npwd=tulip7": [("account", "robin"), ("password", "tulip7")],
        "user=robin\n\npwd=tulip7": [],
        "user=robin\n[other]\npwd=tulip7": [],
        f"{FAKE_ACCESS_KEY} {FAKE_OPAQUE_KEY}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_OPAQUE_KEY),
        ],
        f"{FAKE_ACCESS_KEY} {'longword' * 5}": [("access", FAKE_ACCESS_KEY)],
        "sql://robin:tulip7@db.example.org:5432/x": [
            ("url_password", "tulip7"),
            ("url", "db.example.org:5432"),
        ],
        "host: db.example.org password=tulip7tulip7": [
            ("host", "db.example.org"),
            ("assign", "tulip7tulip7"),
        ],
    }
    assert extract_credential_matches(spark, list(cases)) == list(cases.values())


def test_proximity_limit_is_exact_across_bucket_boundaries(spark):
    cases = [(offset, gap) for offset in range(12) for gap in (10, 11)]
    texts = [
        f"{' ' * offset}{FAKE_OPAQUE_KEY}{' ' * gap}{FAKE_ACCESS_KEY}"
        for offset, gap in cases
    ]
    assert [
        len(matches) for matches in extract_credential_matches(spark, texts, reach=10)
    ] == [12 - gap for _, gap in cases]


def test_detects_and_redacts_secrets_in_edge_case_rows(spark):
    long_text = random_text(0, 200_000)
    secret_text = f"😀 token={'ab12' * 5} é {FAKE_ACCESS_KEY}"
    edge_cases = [
        (None, secret_text),
        (1, secret_text),
        (1, secret_text),
        (1, "clean"),
        (2, None),
        (3, ""),
        (4, f"{long_text} {FAKE_ACCESS_KEY}."),
    ]
    docs_df = documents(spark, edge_cases)
    counts_df = find_secrets(docs_df).selectExpr("doc_id", "size(secrets)")
    assert_same_rows(
        counts_df, [(None, 3), (1, 3), (1, 3), (1, 0), (2, 0), (3, 0), (4, 1)]
    )

    redacted_text = "😀 token=[REDACTED] é [REDACTED]"
    redacted_df = redact_secrets(docs_df)
    expected = [
        (None, redacted_text),
        (1, redacted_text),
        (1, redacted_text),
        *edge_cases[3:6],
        (4, f"{long_text} [REDACTED]."),
    ]
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)


def test_secret_spans_cover_full_assignments(spark, tmp_path):
    # Map each text to its counts by kind, its standalone spans, and the linked spans reported after them.
    cases = {
        '😀 token = "0123456789abcdef"': ((1, 0, 1), ["assign:2:27", "hex:11:27"], []),
        f"API_KEY:{FAKE_ACCESS_KEY}": ((1, 1, 0), ["assign:0:28", "access:8:28"], []),
        "secret=madeup01234 db_passwd=madeup012345": ((1, 0, 0), ["assign:22:41"], []),
        "user=token=madeup012345": ((1, 0, 0), ["assign:5:23"], ["account:5:10"]),
        "user=robin\npwd=tulip7": ((0, 0, 0), [], ["account:5:10", "password:15:21"]),
        None: ((0, 0, 0), [], []),
    }
    documents(spark, list(cases)).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            doc_id,
            *counts,
            sha256(",".join(standalone_spans).encode()).hexdigest(),
            ",".join(standalone_spans + linked_spans),
        )
        for doc_id, (counts, standalone_spans, linked_spans) in enumerate(
            cases.values()
        )
    ]
    assert_same_rows(secret_spans(spark, str(tmp_path)), expected)


def test_empty_input(spark):
    assert (
        find_secrets(documents(spark, [])).count()
        == redact_secrets(documents(spark, [])).count()
        == 0
    )
