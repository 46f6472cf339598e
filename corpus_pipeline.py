"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input columns.
Every stage processes texts without truncation, returns no rows for empty input, and preserves nulls in
columns it does not read. Extra columns of any name pass through unchanged until the last stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhouse.llm import bpe, credentials, jaccard, language, lines, packing
from dockhouse.llm.queries import END_OF_DOCUMENT, SEQUENCE_LENGTH, read_table
from dockhouse.llm.vocabulary import read_tokenizer
from dockhouse.storage import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and drop texts that match no known language.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` are classified
    like any other; if no row has a label, all rows are dropped. Retained rows are unchanged.
    """
    _release_executor_memory(spark)
    predictions = language.identify_languages(
        _wrap_rows(docs), language.fit_language_model(docs)
    )
    return predictions.filter("NOT rejected").select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen three-line spans and drop documents that become blank as a result.

    Texts that were already null or blank are retained, as are all copies of a duplicate row.
    """
    cleaned = lines.remove_repeated_lines(_wrap_rows(docs))
    return _unwrap_with_updated_text(
        cleaned.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the smallest id.

    Null ids sort last. Texts without words belong to no cluster and are retained.
    """
    _release_executor_memory(spark)
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their associated credential parts. No rows are dropped, and null texts stay null."""
    _release_executor_memory(spark)
    return _unwrap_with_updated_text(credentials.redact_secrets(_wrap_rows(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split each document, returning each piece's token ids and position in a packed sequence.

    A null or empty text produces one piece containing only the end-of-document id.
    """
    _release_executor_memory(spark)
    pieces = packing.split_into_pieces(
        bpe.encode(docs, read_tokenizer()), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return packing.pack_pieces(pieces, SEQUENCE_LENGTH)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _release_executor_memory(spark: SparkSession) -> None:
    """Request garbage collection on the executors to free memory before a stage that uses Python workers.

    A JVM retains its peak shuffle heap until a full GC, while the Python workers need memory
    in the same container. This is best effort: an executor that receives none of these tasks is unaffected.
    """
    cores = spark.sparkContext.defaultParallelism
    gc_tasks = spark.range(cores, numPartitions=cores).selectExpr(
        "reflect('java.lang.System', 'gc')"
    )
    gc_tasks.write.format("noop").mode("append").save()


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that columns added by an operator cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _unwrap_with_updated_text(wrapped: DataFrame) -> DataFrame:
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in wrapped.schema["row"].dataType.names:
        is_unchanged = F.col("text").eqNullSafe(F.col("row.text"))
        row = row.withField(
            "n_chars",
            F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text")),
        )
    return wrapped.select(row.alias("row")).select("row.*")
