"""Predefined queries, each applying one operator to a full table with production settings.

Each query takes a Spark session and a directory containing `documents`, `labels`, `embeddings`,
`pages` and `benchmark` as `<name>.parquet`. `sql/` has brute-force DuckDB equivalents for some.
"""

from dataclasses import replace
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from stratafold.llm.decontamination import find_contamination
from stratafold.llm.embeddings import find_near_duplicate_vectors
from stratafold.llm.jaccard import near_duplicate_classes
from stratafold.llm.language import identify_languages, train_language_model
from stratafold.llm.packing import tokenize_into_chunks, pack
from stratafold.llm.personal_data import ENTITY_TYPES, TERM_KIND, redact_personal_data
from stratafold.llm.quality import score_quality
from stratafold.llm.sharding import assign_shards, shard_prefix, write_shards
from stratafold.llm.tokens import Vocabulary, count_tokens
from stratafold.llm.urls import ALLOW, BLOCK, ListedRule, classify_urls
from stratafold.scratch import new_scratch_folder

VOCABULARY_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
SHARD_BYTES = 32 << 20
MIN_QUALITY_SCORE = 0.3
URL_RULES = (
    ListedRule(ALLOW, "org"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_query_sql(query_name: str) -> str:
    """Return the reference SQL that produces the same result as the named query."""
    return files(__package__).joinpath("sql", f"{query_name}.sql").read_text("utf-8")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to shards of at most 32 MiB of text and return the shard assignments."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    docs = read_table(spark, data_dir, "documents").withColumn("n_bytes", n_bytes)
    sharded_df = assign_shards(docs, ["doc_id"], col("n_bytes"), SHARD_BYTES)
    written_df = write_shards(
        sharded_df, ["doc_id"], new_scratch_folder(spark, "shards").path
    )
    prefix = shard_prefix(col("shard_id"))
    depth = length(prefix).alias("depth")
    return written_df.select(
        "doc_id", "n_bytes", "shard_id", prefix.alias("hash_prefix"), depth
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII identifier and related term spans, with counts and a digest."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("bigint")

    identifiers = F.filter("spans", lambda span: span.kind != TERM_KIND)
    return redact_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            count_spans(entity_type.name).alias(f"n_{entity_type.name}")
            for entity_type in ENTITY_TYPES
        ),
        sha2(format_spans(identifiers), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(TERM_KIND).alias("n_terms"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on labels outside the holdout set and score every document."""
    labels = read_table(spark, data_dir, "labels").where(~_is_holdout())
    return score_quality(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label that are connected by cosine similarity >= 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), 0.93, "label"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the sequence length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), Vocabulary.load(VOCABULARY_FILE)
    )
    over_limit = (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by Jaccard similarity >= 0.85 on four-word shingles."""
    return near_duplicate_classes(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the listed rules, falling back to mined rules."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences and return each chunk's position and token id checksum."""
    chunks_df = build_checksummed_chunks(read_table(spark, data_dir, "documents"))
    return pack(chunks_df.drop("ids"), SEQUENCE_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair documents with benchmark items when they contain 80% of the item's five-word shingles."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_table(spark, data_dir, "documents"), benchmark_df)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on documents outside the holdout set and predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~_is_holdout()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def build_checksummed_chunks(
    docs: DataFrame, memo_bytes: int | None = None
) -> DataFrame:
    """Tokenize documents into chunks that fit a sequence and add the CRC-32 of each one's `ids`."""
    vocabulary = replace(Vocabulary.load(VOCABULARY_FILE), memo_bytes=memo_bytes)
    chunks_df = tokenize_into_chunks(
        docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


def _is_holdout() -> Column:
    """Return a predicate for the deterministic 20% holdout set, which is excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0
