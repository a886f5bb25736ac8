"""Clean and tokenize a corpus: drop toxic, duplicate and contaminated documents, redact PII, and apply BPE.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which
contains the labels and the benchmark. To run the pipeline and write the result:

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.bpe import default_tokenizer, encode_and_decode
from footfall.llm.corpus import read_corpus
from footfall.llm.decontamination import drop_contaminated, find_contamination
from footfall.llm.jaccard import drop_near_duplicates
from footfall.llm.pii import default_pii_model, redact_pii
from footfall.llm.toxicity import train_corpus_toxicity_model, drop_toxic
from footfall.scratch import IterativeMaterializer
from footfall.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the content."""
    return drop_contaminated(
        docs, find_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``."""
    return redact_pii(docs, default_pii_model(spark)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's packed ``token_ids``, token count and decoded text."""
    return encode_and_decode(docs, default_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", redact_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus, materializing each stage's output as Parquet for the next to read."""
    docs = read_corpus(spark, sf_dir)
    materializer = IterativeMaterializer("pipeline")
    for _, stage in STAGES:
        docs = materializer.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    args = parser.parse_args()
    run(build_session(args.local), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
