"""Pipeline from raw documents to packed training sequences, built on the operators in ``rotorwatch.llm``.

Each stage takes (spark, docs, input table directory) and processes the full output of the previous stage. All
but the last preserve the input columns. The first stage drops null, empty and very short texts, and the second
drops duplicate rows; run on its own, each stage handles edge cases the same way as its underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rotorwatch.llm.packing import pack_documents, with_checksums
from rotorwatch.llm.pii import redact
from rotorwatch.llm.pii_starter import starter_span_model
from rotorwatch.llm.quality import drop_low_quality
from rotorwatch.llm.simhash_dedup import drop_near_duplicates
from rotorwatch.llm.suffix_dedup import remove_repeats
from rotorwatch.llm.tables import BYTE_BPE_FILE, load, tokenizer_file
from rotorwatch.sources import folders


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return drop_low_quality(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every repeated passage of at least 400 bytes or more than 50 words. No document is dropped."""
    return _recompute_n_chars(remove_repeats(docs, min_length=400, min_words=51))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. No document is dropped."""
    return _recompute_n_chars(redact(docs, starter_span_model(spark)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences: one row per chunk, with its token ids and checksum."""
    return with_checksums(pack_documents(docs, tokenizer_file(BYTE_BPE_FILE)))


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_dedup", simhash_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, home: str | None = None) -> DataFrame:
    """Apply the stages to the table ``documents``. Each result is written as Parquet and read by the next stage.

    A stage's output appears at ``<home>/<stage>`` only once it is fully written. Reusing the ``home`` of an earlier
    run resumes after its completed stages, so each corpus needs its own. Defaults to a new directory.
    """
    home = home or folders.new_work_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not folders.exists(spark, f"{home}/{name}"):
            folders.write_part(stage(spark, docs, sf_dir), home, name)
        docs = spark.read.parquet(f"{home}/{name}")
    return docs
