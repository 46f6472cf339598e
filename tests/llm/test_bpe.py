import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockhouse.llm import bpe, queries
from dockhouse.llm.corpus import most_frequent
from dockhouse.llm.transducer import Transducer, compile_transducer
from dockhouse.llm.vocabulary import PLAIN_LETTERS, Vocabulary, read_tokenizer
from tests.compare import assert_same_rows, rows
from tests.llm.made_up import documents, random_text

EDGE_CASE_TEXTS = [
    "It's they'LL 'twas o'clock",
    "<|startoftext|>x<|endoftext|> <|ENDOFTEXT|>",
    "é ́ İSTANBUL ΟΔΟΣ ẞ",
    "a b c\x1cd\x85e\x00",
    "12,345.6 ½ 😀👍🏽",
    "日本語のテキスト。 한국어",
    "aaaaaaa!!!!!!!!",
    "x" * 5000,
    " \n ",
]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return read_tokenizer()


@pytest.fixture(scope="module")
def library(tokenizer) -> Tokenizer:
    return Tokenizer.from_str(tokenizer)


@pytest.fixture(scope="module")
def vocabulary(tokenizer) -> Vocabulary:
    return Vocabulary(tokenizer)


def reference_encode_decode(
    reference_tokenizer: Tokenizer, text: str | None
) -> tuple[bytes, str]:
    token_ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(token_ids, "<u4").tobytes(), reference_tokenizer.decode(
        token_ids, skip_special_tokens=False
    )


def assert_matches_reference_tokenizer(
    vocabulary: Vocabulary, reference_tokenizer: Tokenizer, texts: list[str]
) -> None:
    token_ids = vocabulary.encode(pa.array(texts), vocabulary.merge)
    actual = zip(
        token_ids.to_pylist(), vocabulary.decode(token_ids).to_pylist(), strict=True
    )
    assert list(actual) == [
        reference_encode_decode(reference_tokenizer, text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text() | st.text("aAbéeſnt's!.,<|> \n1") | st.sampled_from(EDGE_CASE_TEXTS),
        min_size=1,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(vocabulary, library, texts):
    assert_matches_reference_tokenizer(vocabulary, library, texts)


def test_encoding_matches_reference_for_all_plain_letters(vocabulary, library):
    letters = re.findall(f"[{PLAIN_LETTERS}]", "".join(map(chr, range(0xD800))))
    assert_matches_reference_tokenizer(
        vocabulary, library, [f"{letter}a{letter}{letter}?" for letter in letters]
    )


@settings(deadline=None)
@given(
    entries=st.dictionaries(
        st.text("abé", max_size=5), st.lists(st.integers(0, 3), max_size=3).map(tuple)
    ),
    others=st.lists(st.text("abcé", max_size=6)),
)
def test_transducer_lookup_matches_dict(tmp_path_factory, entries, others):
    path = tmp_path_factory.mktemp("lexicon") / "file"
    path.write_bytes(
        compile_transducer(
            (word.encode(), token_ids) for word, token_ids in entries.items()
        )
    )
    words = [*others, *entries]
    is_known, token_ids, offsets = Transducer(path).look_up(
        pa.array(words, pa.string())
    )
    assert is_known.tolist() == [word in entries for word in words]
    assert [tuple(ids) for ids in np.split(token_ids, offsets)[1:-1]] == [
        entries[word] for word in words if word in entries
    ]


def test_transducer_shares_suffixes(tmp_path):
    entries = [
        (prefix + b"alking", (token_id, 9))
        for token_id, prefix in enumerate([b"b", b"t", b"w"])
    ]
    (tmp_path / "file").write_bytes(compile_transducer(entries))
    assert len(Transducer(tmp_path / "file").keys) == 3 + len("alking") + 1


@pytest.mark.parametrize("max_words", [0, 50, 100_000])
def test_edge_cases_match_reference_for_any_lexicon_size(
    spark, tokenizer, library, max_words
):
    edge_cases = [
        *enumerate([*EDGE_CASE_TEXTS, None, "", random_text(0, 50_000, "aestné")]),
        (None, "The end."),
        (1, "Twice"),
        (1, "Twice"),
    ]
    docs_df = documents(spark, edge_cases)
    encoded_df = bpe.encode(
        docs_df, tokenizer, bpe.build_lexicon(docs_df, tokenizer, max_words)
    )
    assert_same_rows(
        bpe.decode(encoded_df, tokenizer),
        [
            (doc_id, *reference_encode_decode(library, text))
            for doc_id, text in edge_cases
        ],
    )


def test_counts_words_across_documents(spark):
    counts_df = bpe.word_counts(documents(spark, ["The cat, the", None, "THE end,"]))
    assert_same_rows(counts_df, [("the", 3), (",", 2), ("cat", 1), ("end", 1)])


@pytest.mark.parametrize("limit", [3, 25, 100])
def test_most_frequent_returns_top_values_up_to_limit(spark, limit):
    counts_df = spark.range(40).selectExpr("id", "1 + id DIV 10 AS count")
    actual = sorted(
        value // 10 for value in most_frequent(counts_df, "id", limit).to_pylist()
    )
    assert actual == [value // 10 for value in range(40)][-limit:]


def test_packed_pieces_match_reference_token_ids(spark, library, data_root):
    data_dir, expected = str(data_root / "sf0.01"), []
    for doc_id, text in rows(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    ):
        token_ids = np.array(
            [*library.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected += [
            (doc_id, start, zlib.crc32(token_ids[start : start + 4096]))
            for start in range(0, len(token_ids), 4096)
        ]
    assert_same_rows(
        queries.packed_pieces(spark, data_dir).select("doc_id", "start", "ids_crc32"),
        expected,
    )


def test_empty_input(spark, tokenizer):
    docs_df = documents(spark, [])
    assert (
        bpe.decode(
            bpe.encode(docs_df, tokenizer, bpe.build_lexicon(docs_df, tokenizer)),
            tokenizer,
        ).count()
        == 0
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="supported"):
        read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
