"""Pipeline stages that turn raw documents into token ids.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve the input
columns, whatever their names. Texts are never truncated, and empty input gives an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from riskloom.llm import bpe
from riskloom.llm.decontamination import decontaminate
from riskloom.llm.frames import text_or_empty
from riskloom.llm.jaccard.join import drop_near_duplicates
from riskloom.llm.jaccard.metric import SimilarityConfig
from riskloom.llm.jobs import load_bpe_vocabulary
from riskloom.llm.quality import filter_by_quality
from riskloom.llm.secret_scan import SecretLedger
from riskloom.runtime import new_temp_path
from riskloom.session import apply_sql_defaults
from riskloom.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    apply_sql_defaults(spark)
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group (80% Jaccard similarity on five-word shingles).

    Exact duplicate rows also form a group. Null, empty and blank texts are never grouped and are all kept.
    """
    apply_sql_defaults(spark)
    return drop_near_duplicates(docs, SimilarityConfig(width=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars``. Rows without secrets, including null texts, are unchanged."""
    ledger = SecretLedger(
        apply_sql_defaults(spark), new_temp_path(spark, "secret-ledger")
    )
    return ledger.redact(docs, length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trips`` for each row.

    ``round_trips`` is true if the ids decode back to the original text. A null text is treated as empty.
    """
    apply_sql_defaults(spark)
    decoded_df = bpe.encode_and_decode(
        docs.select("doc_id", "text"), load_bpe_vocabulary()
    )
    round_trips = (col("decoded") == text_or_empty()).alias("round_trips")
    return decoded_df.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        round_trips,
    )
