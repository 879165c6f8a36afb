"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages but the last preserve the input columns. Null and empty texts pass every filter and are
packed as a single end token. Long texts are not truncated, rows with the same id and text are
deduplicated, extra columns pass through regardless of name, and empty input yields no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.llm.decontamination import drop_contaminated
from stockmart.llm.jaccard_join import drop_near_duplicates
from stockmart.llm.queries import packing_manifest, read_table, toxicity_model
from stockmart.llm.substring_dedup import remove_repeats
from stockmart.llm.toxicity import drop_toxic
from stockmart.sources.shared import new_scratch_path

# About fifty four-letter words, so repeated paragraphs are removed but common sentences are not.
PASSAGE_BYTES = 250


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicated passages and drop documents that become empty as a result."""
    deduped_df = remove_repeats(docs, PASSAGE_BYTES)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence and its offset in that sequence."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("jaccard_join", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage."""
    output_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
