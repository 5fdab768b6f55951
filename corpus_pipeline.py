"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. Every stage
except the last returns documents with the same columns as its input.

Null text is treated as empty but stays null, so at most one text with no words survives the two
deduplication stages; it is packed as a single EOS token. Duplicate rows are reduced to one, and
non-null ids take precedence over null ids. Texts are never truncated, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tieout.llm.exact_dedup import drop_exact_duplicates
from tieout.llm.quality import filter_by_quality
from tieout.llm.queries import (
    train_quality_model_from_labels,
    build_packing_plan,
    read_documents,
    train_starter_secret_model,
)
from tieout.llm.secret_scan import REPLACEMENT, redact_secrets
from tieout.llm.simhash import drop_near_duplicates
from tieout.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return filter_by_quality(
        docs, train_quality_model_from_labels(read_documents(spark, sf_dir), sf_dir)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the affected documents."""
    redacted = redact_secrets(docs, train_starter_secret_model(docs), path="source")
    redacted_length = when(col("text").contains(REPLACEMENT), length("text"))
    return redacted.withColumn("n_chars", redacted_length.otherwise(col("n_chars")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a sequence and an offset."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output."""
    df = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
