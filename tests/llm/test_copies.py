import pytest
from pyspark.sql import functions as F

from dockhouse.llm.bloom import build_duplicate_filter
from dockhouse.llm.copies import drop_exact_duplicates, mark_exact_duplicates
from tests.compare import assert_same_rows
from tests.helpers import final_plan
from tests.llm.made_up import LOW_SKEW_THRESHOLD_CONF, documents, random_text

LONG_TEXT = random_text(0, 200_000)
EDGE_CASE_DOCS = [
    (4, "a b"),
    (3, "a\t\r\n\x0b\x0c b"),
    (3, "a\nb"),
    (None, "a b"),
    (5, " a b"),
    (6, "a b"),
    (7, None),
    (8, ""),
    (None, "nameless"),
    (9, LONG_TEXT),
    (10, LONG_TEXT),
    (11, f"{LONG_TEXT}!"),
    (12, "twice"),
    (12, "twice"),
]


@pytest.mark.parametrize("max_filter_bytes", [0, 1 << 20])
def test_marks_edge_case_duplicates_for_any_bloom_filter_size(spark, max_filter_bytes):
    expected = [
        (4, 3, 4, False),
        (3, 3, 4, True),
        (3, 3, 4, True),
        (None, 3, 4, False),
        (5, 5, 1, True),
        (6, 6, 1, True),
        (7, 7, 2, True),
        (8, 7, 2, False),
        (None, None, 1, True),
        (9, 9, 2, True),
        (10, 9, 2, False),
        (11, 11, 1, True),
        (12, 12, 2, True),
        (12, 12, 2, True),
    ]
    assert_same_rows(
        mark_exact_duplicates(documents(spark, EDGE_CASE_DOCS), max_filter_bytes).drop(
            "text_sha256"
        ),
        expected,
    )


def test_deduplication_keeps_one_full_row_per_text(spark):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (3, 5, 6, 7, None, 9, 11, 12)],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(100_000).union(spark.range(5000))
    might_be_duplicate = build_duplicate_filter(
        values_df.select(F.xxhash64("id")), 1 << 20, shard_rows=7000
    )
    candidates_df = spark.range(100_000).filter(might_be_duplicate(F.xxhash64("id")))
    assert candidates_df.filter("id < 5000").count() == 5000
    assert candidates_df.filter("id >= 5000").count() < 1500


def test_large_duplicate_group_uses_skew_join(spark, configure):
    configure(LOW_SKEW_THRESHOLD_CONF)
    docs_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id AS doc_id", "string(IF(id % 3 = 0, 0, id)) AS text"
    )
    assert "skew=true" in final_plan(mark_exact_duplicates(docs_df))


def test_empty_input(spark):
    assert (
        mark_exact_duplicates(documents(spark, [])).count()
        == drop_exact_duplicates(documents(spark, [])).count()
        == 0
    )
