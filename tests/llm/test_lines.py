import random

import pytest

from dockhouse.llm.lines import _find_duplicate_windows, remove_repeated_lines
from tests.compare import assert_same_rows, rows
from tests.helpers import final_plan
from tests.llm.made_up import CLASHING_NAMES, LOW_SKEW_THRESHOLD_CONF, documents


def reference_deduplicate_lines(texts: list[str], window_size: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), set()
        for start in range(len(lines) - window_size + 1):
            window_lines = tuple(lines[start : start + window_size])
            if window_lines in seen and "".join(window_lines).strip():
                removed.update(range(start, start + window_size))
            seen.add(window_lines)
        retained_lines = [
            line for line_no, line in enumerate(lines) if line_no not in removed
        ]
        results.append((doc_id, "\n".join(retained_lines), len(removed)))
    return results


@pytest.mark.parametrize("window", [1, 3])
def test_matches_sequential_reference(spark, window):
    rng = random.Random(window)
    lines = ["a", "b", "c", "é", "", " ", "a\r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(150)]
    cleaned = remove_repeated_lines(documents(spark, texts), window)
    assert_same_rows(
        cleaned.select("doc_id", "text", "n_removed"),
        reference_deduplicate_lines(texts, window),
    )


def test_edge_case_rows(spark):
    text = "a\nb\nc"
    docs = documents(
        spark,
        [
            (None, text),
            (5, text),
            (5, text),
            (6, f"x\n{text}\ny\n{text}"),
            (7, None),
            (8, ""),
        ],
    )
    cleaned = remove_repeated_lines(docs.withColumn("n_lines", docs.doc_id))
    expected = [
        (None, "", 3, 3),
        (5, text, 3, 0),
        (5, text, 3, 0),
        (6, "x\ny", 8, 6),
        (7, None, 0, 0),
        (8, "", 0, 0),
    ]
    assert_same_rows(cleaned.select("doc_id", "text", "n_lines", "n_removed"), expected)
    assert set(rows(cleaned.select(CLASHING_NAMES))) == {
        ("extra",) * len(CLASHING_NAMES)
    }
    assert not any(
        operator in final_plan(cleaned) for operator in ("Python", "Pandas", "InArrow")
    )


def test_very_long_text(spark):
    text = "\n".join(f"{i}\na\nb\nc" for i in range(40_000))
    cleaned = remove_repeated_lines(documents(spark, [text]))
    assert_same_rows(
        cleaned.select("doc_id", "text", "n_removed"),
        reference_deduplicate_lines([text], 3),
    )


def test_frequent_window_triggers_skew_join(spark, configure):
    configure(LOW_SKEW_THRESHOLD_CONF)
    docs = spark.range(0, 30_000, 1, 8).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'a\nb\nc', string(id)) AS text"
    )
    assert "skew=true" in final_plan(_find_duplicate_windows(docs, 3))


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
