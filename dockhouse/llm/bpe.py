"""BPE encoding and decoding, with the corpus's frequent words compiled into a transducer.

``build_lexicon`` counts words across the corpus and compiles the most frequent with their token ids.
``encode`` memory-maps that file on every executor, looks up each word, and falls back to BPE merges on
a miss. The lexicon is only an optimization: ids match the ``tokenizers`` library with
``add_special_tokens=False``, using any lexicon built for the same tokenizer or none at all.

``tokenizer`` is the contents of a tokenizer file, as returned by ``vocabulary.read_tokenizer``.
"""

from collections.abc import Iterator
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhouse.llm.arrays import to_binary_array, split_batches
from dockhouse.llm.corpus import most_frequent, use_small_batches, text_or_empty
from dockhouse.llm.transducer import Transducer, compile_transducer
from dockhouse.llm.vocabulary import (
    ID_TYPE,
    Vocabulary,
    interleave_by_mask,
    extract_plain_words,
    split_chunks,
)
from dockhouse.storage import get_shared_folder

_TEXT_BATCH_BYTES = 6 << 20
_ID_BATCH_BYTES = 2 << 20
_MAX_LEXICON_WORD_BYTES = 32


def word_counts(docs: DataFrame) -> DataFrame:
    """Return each normalized ``word`` of plain letters or punctuation, with its ``count`` across the corpus."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _TEXT_BATCH_BYTES):
            chunks, chunk_indices, _ = split_chunks(batch["text"])
            is_plain, plain_words = extract_plain_words(chunks)
            words = plain_words.dictionary_encode()
            counts = np.bincount(
                words.indices, np.tile(np.bincount(chunk_indices)[is_plain], 2)
            )
            yield pa.record_batch(
                {"word": words.dictionary, "count": counts.astype(np.int64)}
            )

    use_small_batches(docs)
    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_words, "word string, count long"
    )
    return (
        partial_counts.filter("word <> ''")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def build_lexicon(docs: DataFrame, tokenizer: str, max_words: int = 100_000) -> str:
    """Compile the most frequent words of up to 32 bytes into a file in the shared folder and return its URI.

    Near-ties in frequency are broken arbitrarily. A corpus with no words produces an empty lexicon.
    """
    short_word_counts = word_counts(docs).filter(
        F.octet_length("word") <= _MAX_LEXICON_WORD_BYTES
    )
    words = most_frequent(short_word_counts, "word", max_words)
    ids = (
        tuple(np.frombuffer(packed, ID_TYPE).tolist())
        for packed in Vocabulary(tokenizer).merge(words).to_pylist()
    )
    lexicon_file = get_shared_folder(docs.sparkSession).fresh("lexicon")
    lexicon_file.write_bytes(
        compile_transducer(zip(words.cast(pa.binary()).to_pylist(), ids))
    )
    return lexicon_file.uri


def encode(docs: DataFrame, tokenizer: str, lexicon: str | None = None) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and ``ids`` (token ids packed as little-endian 32-bit integers).

    Null, empty and blank texts produce no tokens. Null and duplicate ``doc_id`` values pass through
    unchanged, and every duplicate row is encoded. Long texts are never truncated or split across rows.
    Other columns are ignored regardless of name. Empty input returns no rows.
    """
    use_small_batches(docs)
    sc = docs.sparkSession.sparkContext
    broadcast_tokenizer = sc.broadcast(tokenizer)
    if lexicon:
        sc.addFile(lexicon)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(broadcast_tokenizer.value)
        transducer = lexicon and Transducer(SparkFiles.get(PurePosixPath(lexicon).name))

        def look_up_or_merge(words: pa.Array) -> pa.Array:
            is_known, ids, offsets = transducer.look_up(words)
            return interleave_by_mask(
                is_known,
                to_binary_array(ids.astype(ID_TYPE), offsets),
                vocabulary.merge(words.filter(~is_known)),
            )

        for batch in split_batches(batches, "text", _TEXT_BATCH_BYTES):
            ids = vocabulary.encode(
                batch["text"], look_up_or_merge if lexicon else vocabulary.merge
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return docs.select(F.col("doc_id").cast("long"), text_or_empty()).mapInArrow(
        encode_batches, "doc_id long, ids binary"
    )


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each row, returning ``doc_id``, ``ids`` and ``decoded`` (the tokens joined by spaces).

    Special tokens are included. Null or empty ids decode to an empty string.
    """
    broadcast_tokenizer = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(broadcast_tokenizer.value)
        for batch in split_batches(batches, "ids", _ID_BATCH_BYTES):
            yield batch.append_column("decoded", vocabulary.decode(batch["ids"]))

    df = encoded.select(F.col("doc_id").cast("long"), "ids")
    return df.mapInArrow(decode_batches, "doc_id long, ids binary, decoded string")
