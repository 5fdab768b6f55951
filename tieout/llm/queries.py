"""Queries that run the corpus operators on a directory with ``documents`` and ``labels`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, octet_length, sha2, size

from tieout.llm import quality, secret_scan
from tieout.llm.corpus import in_fold, text_or_empty
from tieout.llm.exact_dedup import find_exact_duplicates
from tieout.llm.language_model import score_documents, train_language_model
from tieout.llm.line_dedup import remove_repeated_blocks
from tieout.llm.packing import split_into_chunks, pack_chunks
from tieout.llm.sharding import write_shards
from tieout.llm.simhash import find_near_duplicates
from tieout.llm.starter_findings import CODE_WORDS, generate_starter_findings
from tieout.llm.tokens import Codec, encode_documents
from tieout.sizing import spread
from tieout.sources.scratch import create_work_dir
from tieout.sources.tables import Tables

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
N_SHARDS = 64
# The fold held out from each model's training data, as (fold, number of folds).
QUALITY_HOLDOUT_FOLD = 2, 4
LANGUAGE_HOLDOUT_FOLD = 1, 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spread(Tables(spark, data_dir)["documents"])


def train_quality_model_from_labels(
    docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train a classifier on the quality labels in ``data_dir``, excluding the holdout fold."""
    labels = Tables(docs.sparkSession, data_dir)["labels"].filter(
        ~in_fold(*QUALITY_HOLDOUT_FOLD)
    )
    return quality.train_quality_model(
        docs, labels.selectExpr("doc_id", "quality AS label")
    )


def train_starter_secret_model(docs: DataFrame) -> secret_scan.SecretModel:
    """Train a secret classifier on the starter findings, with a dictionary built from ``docs``."""
    dictionary = sorted({*secret_scan.build_corpus_dictionary(docs), *CODE_WORDS})
    findings = generate_starter_findings(docs.sparkSession, dictionary)
    return secret_scan.train_secret_model(findings, dictionary)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in the packed sequences, with a checksum replacing its ids."""
    chunks = split_into_chunks(docs, Codec.from_file(BYTE_TOKENIZER), END_OF_DOCUMENT)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), docs.count()
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, with a holdout flag."""
    docs = read_documents(spark, data_dir)
    return quality.score_quality(
        docs, train_quality_model_from_labels(docs, data_dir)
    ).select(
        "doc_id",
        in_fold(*QUALITY_HOLDOUT_FOLD).alias("held_out"),
        "score",
        (col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate count, detected secrets and redacted text."""
    docs = read_documents(spark, data_dir)
    model = train_starter_secret_model(docs)
    scanned = secret_scan.redact_secrets(docs, model, path="source", with_findings=True)
    secrets = F.filter(
        "findings", lambda finding: finding["score"] >= secret_scan.THRESHOLD
    )
    return scanned.select(
        "doc_id",
        size("findings").alias("n_candidates"),
        size(secrets).alias("n_secrets"),
        secrets.alias("secrets"),
        "text",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    codec = Codec.from_file(WORD_TOKENIZER)
    return encode_documents(docs, codec, with_decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained without the holdout fold."""
    docs = read_documents(spark, data_dir)
    is_holdout = in_fold(*LANGUAGE_HOLDOUT_FOLD)
    model = train_language_model(docs.filter(~is_holdout))
    return score_documents(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove text blocks already seen in an earlier document and report their positions."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_blocks(docs)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return build_packing_plan(read_documents(spark, data_dir))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards and return each stored row's shard, size and text digest."""
    output_dir = create_work_dir(spark, "shards") / "documents"
    stored_docs = write_shards(
        read_documents(spark, data_dir), output_dir.path, range(N_SHARDS)
    )
    return stored_docs.select(
        "doc_id",
        "shard",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        sha2(text_or_empty(), 256).alias("text_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate group's smallest id."""
    groups = find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its exact-duplicate group's size and retained document id."""
    return find_exact_duplicates(read_documents(spark, data_dir))
