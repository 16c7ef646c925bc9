"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the table directory. All stages
but the last preserve the input columns, whatever their names. Every stage handles texts of any
length without truncation, and returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from stratafold.llm.decontamination import find_contamination
from stratafold.llm.frames import (
    limit_arrow_batch_size,
    deduplicate_by_id,
    stage_result,
    exclude_ids,
)
from stratafold.llm.jaccard import near_duplicate_classes
from stratafold.llm.language import filter_by_language, train_language_model
from stratafold.llm.packing import pack
from stratafold.llm.personal_data import redact_personal_data
from stratafold.llm.queries import SEQUENCE_TOKENS, build_checksummed_chunks, read_table

# Below this confidence, the top language prediction is considered ambiguous.
MIN_LANGUAGE_SCORE = 0.65
# Executor heaps have grown by the last stage, leaving less memory for Python's word encoding cache.
WORD_CACHE_BYTES = 32 << 20


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the `lang` labels and drop low-confidence documents.

    Null, empty and letterless texts are dropped too. Filtering depends only on the text, so a null
    `lang` or `doc_id` is harmless, and duplicate rows are all kept or all dropped.
    """
    limit_arrow_batch_size(spark)
    return filter_by_language(
        docs, train_language_model(docs), min_score=MIN_LANGUAGE_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` per near-duplicate cluster (80% overlap of five-word shingles).

    Null and empty texts never count as duplicates. Rows sharing a `doc_id` are deduplicated to the
    greatest row. Rows with a null `doc_id` are dropped, since later steps cannot reference them.
    """
    limit_arrow_batch_size(spark)
    docs = deduplicate_by_id(docs, "doc_id")
    clusters = stage_result(spark, partial(near_duplicate_classes, docs))
    return exclude_ids(docs, clusters.where("doc_id != component_id"), "doc_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain 80% of the five-word shingles of any `benchmark` item.

    Null and empty texts and null `doc_id`s are kept. Rows sharing a `doc_id` are dropped together.
    """
    contaminated = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_ids(docs, contaminated, "doc_id")


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal identifiers and the terms that reveal them, and update `n_chars`.

    All rows are kept, including duplicates. Rows with no identifier, including null and empty
    texts, are unchanged.
    """
    redacted = redact_personal_data(docs.select("text", struct("*").alias("row")))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = when(size("spans") > 0, F.length("text")).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", length)
    return redacted.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and its position in a sequence.

    All rows are packed, including duplicates. Null or empty text yields only the end-of-document
    token.
    """
    limit_arrow_batch_size(spark)
    packed = pack(build_checksummed_chunks(docs, WORD_CACHE_BYTES), SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs
