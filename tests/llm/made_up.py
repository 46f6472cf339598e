"""Synthetic documents for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "found text_key digest spans start count size set label row guess score first length lot rank piece ids"
).split()

# Settings that make even a small hot key trigger AQE skew join handling.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a multi-partition DataFrame from texts or (doc_id, text) pairs, adding columns with clashing names."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return add_clashing_columns(
        create_df(spark, "doc_id long, text string", pairs).repartition(3)
    )


def add_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )
