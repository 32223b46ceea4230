"""Pipeline that turns a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents.parquet`` and ``benchmark.parquet``. Every stage except the last preserves its input
columns, regardless of their names. The first stage drops rows with null, empty or very short text
and the second drops duplicates; nulls in other columns are passed through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.llm.decontamination import decontaminate
from civicroster.llm.frames import materialize, unique_column_name
from civicroster.llm.near_duplicates import drop_near_duplicates
from civicroster.llm.packing import assign_sequences
from civicroster.llm.pii.redaction import redact
from civicroster.llm.quality import with_quality
from civicroster.llm.queries import checksummed_pieces, read_and_rebalance, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the weighted combination of quality rules."""
    quality_col = unique_column_name(docs, "quality")
    return (
        with_quality(docs, quality_col)
        .filter(F.col(quality_col)["kept"])
        .drop(quality_col)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder labels and recompute ``n_chars`` if the column exists."""
    redacted_df = redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk each document's token ids and assign each chunk a position in a training sequence."""
    return assign_sequences(checksummed_pieces(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each output as Parquet for the next stage to read."""
    docs = read_and_rebalance(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
