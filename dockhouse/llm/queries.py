"""Predefined queries that run the corpus operators on a directory of Parquet tables.

``documents`` has ``doc_id``, ``text`` and ``lang``; ``pages`` has ``page_id``, ``url`` and ``html``;
``embeddings`` has ``vec_id`` and ``embedding``. The queries return digests instead of large values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhouse.llm import (
    archive,
    bpe,
    copies,
    credentials,
    jaccard,
    language,
    lines,
    packing,
    search,
    substrings,
    warc,
)
from dockhouse.llm.vocabulary import ID_TYPE, read_tokenizer
from dockhouse.storage import get_shared_folder, escape_glob

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files, load them into a content-addressed store, and restore each record."""
    shared_folder = get_shared_folder(spark)
    archive_dir = shared_folder.fresh("archive")
    with shared_folder.temporary("warc") as warc_dir:
        warc.write_warc(
            warc.build_page_records(read_table(spark, data_dir, "pages")), warc_dir.path
        )
        archive.store_records(warc.read_warc(spark, warc_dir.path), archive_dir.path)
    return archive.restore_records(spark, archive_dir.path).select(
        warc.page_id("record_id").alias("page_id"),
        F.length("full_payload").cast("long").alias("payload_bytes"),
        F.sha1("full_payload").alias("payload_digest"),
        "record_type",
        warc.page_id("refers_to").alias("refers_to"),
        "is_restored",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document piece in the packed training sequences."""
    encoded_df = bpe.encode(read_table(spark, data_dir, "documents"), read_tokenizer())
    pieces_df = packing.split_into_pieces(encoded_df, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated substrings of at least 200 bytes and return per-document statistics."""
    return substrings.remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line sequences and return each document's text and removal counts."""
    cleaned_df = lines.remove_repeated_lines(read_table(spark, data_dir, "documents"))
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    return cleaned_df.select("doc_id", "n_lines", "n_removed", n_spans, "text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's strong secret matches by kind and list all spans, including linked credential parts.

    The span of a strong match covers the full match, so an assignment starts at its name, not its value.
    Spans are sorted by start offset, then by rule.
    """
    kinds = F.lit([rule.kind for rule in credentials.RULES])

    def to_span(secret: Column) -> Column:
        start = (
            F.when(secret.is_weak, secret.start)
            .otherwise(secret.match_start)
            .alias("start")
        )
        rule_position = F.array_position(kinds, secret.kind).alias("rule")
        return F.struct(
            start, rule_position, secret.kind.alias("kind"), secret.end.alias("end")
        )

    def format_spans(secrets: Column) -> Column:
        spans = F.sort_array(F.transform(secrets, to_span))
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return credentials.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("secrets", lambda secret: ~secret.is_weak)), 256
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the one to keep in each group."""
    return copies.mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with a lexicon built from the corpus, then decode it."""
    docs_df = read_table(spark, data_dir, "documents")
    tokenizer = read_tokenizer()
    encoded_df = bpe.encode(docs_df, tokenizer, bpe.build_lexicon(docs_df, tokenizer))
    return bpe.decode(encoded_df, tokenizer).select(
        "doc_id",
        F.expr(f"length(ids) DIV {ID_TYPE.itemsize}").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize vectors to steps of 1/256 and find the top five neighbours of every 50th by inner product."""
    finite_df = read_table(spark, data_dir, "embeddings").filter(
        search.is_finite(F.col("embedding"))
    )
    quantized_df = finite_df.withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    )
    return search.top_k(quantized_df.filter("vec_id % 50 = 0"), quantized_df, 5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with 25% of the documents held out."""
    docs_df = read_table(spark, data_dir, "documents")
    docs_df = docs_df.withColumn(
        "held_out", (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    predictions_df = language.identify_languages(
        docs_df, language.fit_language_model(docs_df.filter("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return jaccard.near_duplicate_groups(read_table(spark, data_dir, "documents")).drop(
        "text_key"
    )
