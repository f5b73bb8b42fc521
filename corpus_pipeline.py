"""Corpus pipeline from raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns, including extra columns with any name. Every stage returns an empty result for
empty input and processes long texts without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from placelake.lake.scratch import create_scratch_folder, scratch_scope, store_in
from placelake.llm import jaccard, mixing, pii, quality
from placelake.llm.queries import load_toxic_terms, build_packing_manifest, read_table

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "4m"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the default quality policy, including null and empty texts.

    Duplicate rows are evaluated independently.
    """
    _use_small_batches(spark)
    return quality.filter_by_policy(docs, insults=load_toxic_terms(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of exact and near duplicates. Texts without words are never clustered."""
    _use_small_batches(spark)
    return jaccard.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    _use_small_batches(spark)
    return pii.redact(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, downsampling large ones with square-root size weights. Null counts as its own source."""
    return mixing.sample_mixture(docs, *mixing.compute_temperature_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of at most 1,024 tokens. A null text yields only its EOS token."""
    _use_small_batches(spark)
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = store_in(output, stage(spark, docs, sf_dir))
    return docs


def _use_small_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already set, since both the JVM and Python hold each batch off-heap."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
