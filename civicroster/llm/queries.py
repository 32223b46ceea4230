"""Reports that run each corpus operator with default settings on a directory of tables.

The directory holds ``documents.parquet`` (``doc_id``, ``text``) and, if needed, ``pages.parquet``
(``page_id``, ``url``, ``html``) and ``benchmark.parquet`` (``item_id``, ``text``). Reports return
counts and digests instead of large texts and token ids, so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicroster.llm.decontamination import measure_contamination
from civicroster.llm.language_model import fit_language_model, score_documents
from civicroster.llm.near_duplicates import similarity_groups
from civicroster.llm.packing import chunk_documents, assign_sequences
from civicroster.llm.pii.candidates import STRICT_GENERATORS
from civicroster.llm.pii.redaction import with_pii_spans
from civicroster.llm.quality import with_quality
from civicroster.llm.repeated_passages import remove_repeated_passages
from civicroster.llm.site_templates import extract_main_text
from civicroster.llm.token_store import TokenStore
from civicroster.llm.tokens import vocabulary_file
from civicroster.sources.folders import literal_path
from civicroster.sources.scratch import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def read_and_rebalance(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if expensive stages would leave half the cores or more idle.

    File splits without a row group are empty, so non-empty partitions are counted when there are
    fewer files than cores.
    """
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= n_cores:
        return df
    n_nonempty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df if 2 * n_nonempty_partitions > n_cores else df.repartition(n_cores)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, filter result and probability of being good."""
    scored_df = with_quality(
        read_and_rebalance(spark, data_dir, "documents"), carry=["doc_id"]
    )
    output_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    output_fields += ("base_failed", "kept", "probability")
    return scored_df.select("doc_id", *(f"quality.{name}" for name in output_fields))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and closest match score."""
    docs = read_and_rebalance(spark, data_dir, "documents")
    return measure_contamination(docs, read_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate group and link count."""
    return similarity_groups(read_table(spark, data_dir, "documents"))


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates, and the SHA-256 of the rest."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(F.regexp_replace("text", r"[\t-\r]\s*| \s+", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score all documents, holding one seventh out of training by id hash (never null ids)."""
    docs = read_and_rebalance(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    vocabulary = vocabulary_file("piece_bpe_32k.model", tokenizer_dir)
    model = fit_language_model(docs.filter(~is_held_out), vocabulary)
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    texts_df = extract_main_text(read_and_rebalance(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts_df.select("page_id", "url", "text", n_chars, "n_template_blocks")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's strict spans, and all spans as text."""

    def serialize_spans(spans_col: str) -> Column:
        span_strings = F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    def count_strict_spans(kind: str) -> Column:
        matching_spans = F.filter("strict", lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    docs = read_and_rebalance(spark, data_dir, "documents")
    spans_df = with_pii_spans(docs.select("doc_id", "text"))
    return spans_df.withColumn(
        "strict", F.filter("spans", lambda span: span.strict)
    ).select(
        "doc_id",
        *(count_strict_spans(generator.kind) for generator in STRICT_GENERATORS),
        F.sha2(serialize_spans("strict"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def stored_token_digests(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids to a token store, read them back and return their checksums.

    If ``target`` is omitted, the store is written to the scratch directory.
    """
    store = TokenStore(spark, target or scratch_path(spark, "tokens"))
    tokenizer = vocabulary_file("word_bpe_49k.json", tokenizer_dir)
    store.write(read_table(spark, data_dir, "documents"), tokenizer)
    return store.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    docs = read_and_rebalance(spark, data_dir, "documents")
    return assign_sequences(checksummed_pieces(docs, tokenizer_dir).drop("ids"))


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Chunk documents using the byte-level vocabulary and add a CRC-32 of each chunk's token ids."""
    chunks_df = chunk_documents(
        docs, vocabulary_file("byte_bpe_50k.json", tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")
