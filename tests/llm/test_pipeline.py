import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from dockhouse.llm.vocabulary import read_tokenizer
from tests.compare import assert_same_rows
from tests.helpers import create_df
from tests.llm.made_up import random_text, add_clashing_columns


def table(spark, docs: list[tuple]):
    rows = [
        (doc_id, text, "aa" if doc_id else None, None, text and len(text) or None)
        for doc_id, text in docs
    ]
    return add_clashing_columns(
        create_df(
            spark,
            "doc_id long, text string, lang string, source string, n_chars long",
            rows,
        )
    )


def random_native_text(seed: int, num_words: int = 120) -> str:
    return random_text(seed, num_words, "aeiktms")


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = "\n".join(random_native_text(seed, 6) for seed in (101, 102, 103))
    clean = [(seed, random_native_text(seed)) for seed in range(1, 20)] + [
        (20, f"{random_native_text(20)}\n{footer}")
    ]
    # The password is a dummy value for this test.
    modified = [
        (21, f"{random_native_text(21)}\n{footer}"),
        (22, f"{random_native_text(22)} password=madeup0123456789"),
    ]
    dropped = [
        (None, random_text(0, 120, "αβγδεζη")),
        (23, "404"),
        (24, footer),
        (25, f"{random_native_text(1)} kite"),
        (26, random_native_text(2)),
    ]
    table(spark, clean + modified + dropped).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    tokenizer = Tokenizer.from_str(read_tokenizer())
    retained = [
        *clean,
        (21, random_native_text(21)),
        (22, f"{random_native_text(22)} password=[REDACTED]"),
    ]
    expected = [
        (doc_id, np.array([*tokenizer.encode(text).ids, 1], "<u4").tobytes())
        for doc_id, text in retained
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids"), expected
    )


@pytest.mark.parametrize(
    ("name", "doc_ids"),
    [
        ("language_id", [None, 1, 1, 4]),
        ("line_dedup", [None, 1, 1, 2, 3, 4]),
        ("jaccard_join", [None, 1, 2, 3, 4]),
        ("secret_scan", [None, 1, 1, 2, 3, 4]),
    ],
)
def test_stage_leaves_retained_edge_case_rows_unchanged(spark, name, doc_ids):
    texts = {
        None: random_native_text(0),
        1: random_native_text(1),
        2: None,
        3: "",
        4: random_native_text(4, 100_000),
    }
    docs = table(spark, [*texts.items(), (1, texts[1])])
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert result_df.dtypes == docs.dtypes
    assert_same_rows(
        result_df, table(spark, [(doc_id, texts[doc_id]) for doc_id in doc_ids])
    )


def test_packing_stage_handles_edge_case_rows(spark):
    docs = table(
        spark, [(None, "a"), (1, "a"), (1, "a"), (2, None), (3, ""), (4, "a " * 5000)]
    )
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").select("doc_id", "length")
    assert_same_rows(
        pieces, [(None, 2), (1, 2), (1, 2), (2, 1), (3, 1), (4, 4096), (4, 905)]
    )


def test_recomputes_n_chars_for_modified_text(spark):
    result_df = corpus_pipeline.remove_repeated_lines(
        spark, table(spark, [(1, "a\nb\nc"), (2, "a\nb\nc\néé")]), ""
    )
    assert_same_rows(result_df.select("text", "n_chars"), [("a\nb\nc", 5), ("éé", 2)])


def test_empty_input(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
