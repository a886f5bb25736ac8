"""Read the tables in a corpus directory and split its labels into training and held-out sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.extracts import get_extract_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read one table from a corpus directory."""
    return spark.read.schema(CORPUS_SCHEMAS[table]).parquet(
        get_extract_path(data_dir, table)
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic one-third split excluded from training. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) for the training split, keeping only labels of 0 or 1."""
    labels = read_corpus(spark, data_dir, "labels")
    return labels.filter(~is_held_out() & F.col(label_col).isin(0, 1)).select(
        "doc_id", F.col(label_col).alias("label")
    )


def prediction_report(scored: DataFrame, score_col: str, threshold: float) -> DataFrame:
    """Return each document's ``score``, binary ``predicted`` label and ``held_out`` flag."""
    predicted = (F.col(score_col) >= threshold).cast("int")
    return scored.select("doc_id", is_held_out(), score_col, predicted).toDF(
        "doc_id", "held_out", "score", "predicted"
    )
