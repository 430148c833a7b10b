"""Five-stage pipeline that turns raw documents into a mixed training stream.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the input columns. The first stage drops null, empty and very short texts, and the second
drops duplicate rows. Null ids and sources, long texts and extra columns pass through, and empty
input produces empty output. See the operators' docstrings for details.
"""

from pyspark.sql import DataFrame, SparkSession

from intakehouse.llm import (
    decontamination,
    line_frequency,
    mixing,
    secret_scan,
    simhash,
)
from intakehouse.llm.queries import read
from intakehouse.sources.scratch import create_scratch_folder, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate, and drop null, short, repetitive or heavily stripped texts."""
    return line_frequency.filter_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near duplicates. Null and empty texts form a single group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    benchmark_items = decontamination.split_items(read(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, benchmark_items)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and null texts stay null."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training stream so that no source dominates. Texts without words are excluded."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, writing each result to Parquet in shared scratch space."""
    docs = read(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{folder.uri}/{name}")
        docs = spark.read.parquet(f"{folder.uri}/{name}")
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
