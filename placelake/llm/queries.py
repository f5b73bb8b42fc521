"""Queries that run each corpus operator with production settings on a full table in ``data_dir``.

Texts, token ids and payloads are reported as digests, so that two runs are cheap to compare.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    regexp_replace,
    sha2,
    transform,
    trim,
)

from placelake.lake.folders import Folder
from placelake.lake.scratch import create_scratch_folder
from placelake.llm import (
    jaccard,
    mixing,
    neighbours,
    packing,
    pii,
    quality,
    sharding,
    substrings,
    token_counts,
    warc,
)
from placelake.llm.insults import learn_toxic_terms
from placelake.llm.measurements import TOXIC_TERMS
from placelake.llm.pii.patterns import KINDS
from placelake.llm.rows import sanitize_text

N_SHARDS = 16
N_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL reference implementation of the query ``name``."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def load_toxic_terms(docs: DataFrame, data_dir: str) -> list[str]:
    """Return the built-in English toxic terms, plus those learned from the ``labels`` table if ``data_dir`` has one."""
    spark = docs.sparkSession
    if "labels.parquet" not in Folder(spark, data_dir).names():
        return TOXIC_TERMS
    return [
        *TOXIC_TERMS,
        *learn_toxic_terms(docs, read_table(spark, data_dir, "labels")),
    ]


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = (
        packing.tokenize_into_pieces(docs)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return packing.pack_pieces(pieces).pieces


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pii_df = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    return pii_df.withColumn(
        "base", F.filter("spans", lambda span: span.by_pattern)
    ).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in KINDS
        ),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, failure bitmask, and results under the base and standard policies."""
    docs = read_table(spark, data_dir, "documents")
    path = (create_scratch_folder(spark, "quality") / "ledger").uri
    ledger = quality.write_ledger(docs, path, insults=load_toxic_terms(docs, data_dir))
    return quality.apply_policy(ledger).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.passes_policy(quality.BASE_POLICY)).alias("base_failed"),
        "kept",
        col("failed").alias("failure_bits"),
        "policy",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document, and report word counts and a digest of the remaining words."""
    deduplicated_df = substrings.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixture that downweights large sources by square-root size scaling."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs, *mixing.compute_temperature_weights(docs))


def token_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per title line and paragraph. A token on a boundary goes to the section it overlaps most."""
    return token_counts.attribute_tokens(read_table(spark, data_dir, "documents"))


def stratified_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by row count and source mix. Adding a shard requires full resharding."""
    content = sanitize_text().cast("binary")
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return sharding.assign_shards(metadata_df, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.search_forest(
        neighbours.build_forest(embeddings), query_vectors, N_NEIGHBOURS
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count at a Jaccard similarity of at least 0.8 on five-word shingles."""
    return jaccard.similarity_join(read_table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the packages back by byte range, and report each resolved payload's size and digest."""
    output_dir = create_scratch_folder(spark, "packages").uri
    warc.write_packages(read_table(spark, data_dir, "pages"), output_dir)
    records = warc.read_records(warc.read_index(spark, output_dir)).selectExpr(
        "record_id",
        "record_type",
        "page_id",
        "refers_to",
        "bigint(length(payload)) AS size",
        "sha1(payload) AS sha1",
    )
    return warc.resolve_revisits(records, ["page_id", "size", "sha1"]).selectExpr(
        "page_id",
        "coalesce(size, original.size) AS payload_bytes",
        "coalesce(sha1, original.sha1) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )
