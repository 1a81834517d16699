"""Predefined queries that run each operator on a full table, replacing large outputs with checksums."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from rotorwatch.llm import piece_codec, pii
from rotorwatch.llm.embedding_dedup import find_near_duplicate_vectors
from rotorwatch.llm.html_extraction import extract_main_text
from rotorwatch.llm.html_starter import starter_tree_model
from rotorwatch.llm.packing import pack_documents, with_checksums
from rotorwatch.llm.pieces import load_vocabulary
from rotorwatch.llm.pii_starter import starter_span_model
from rotorwatch.llm.quality import evaluate_quality
from rotorwatch.llm.simhash_dedup import find_near_duplicate_groups
from rotorwatch.llm.suffix_dedup import remaining_bytes, with_repeated_spans
from rotorwatch.llm.tables import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    load,
    tokenizer_file,
)
from rotorwatch.llm.token_counts import count_tokens
from rotorwatch.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls, seed_label
from rotorwatch.sources.tables import ensure_min_partitions

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents").select("doc_id", "text")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its duplicate group and a keep flag."""
    return find_near_duplicate_vectors(
        load(spark, data_dir, "embeddings"), label_col="label"
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        ensure_min_partitions(_load_texts(spark, data_dir))
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _total_length(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeats of at least 400 bytes, and hash the remaining bytes.

    A repeated passage of more than 50 words can be shorter than 400 bytes, so the words in such passages and
    their maximal runs are counted as well.
    """
    text = coalesce("text", lit(""))
    spans = col("repeated_spans")
    passages = col("passages")
    return with_repeated_spans(
        _load_texts(spark, data_dir), min_words=51, words_col="passages"
    ).select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        _total_length(spans).alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(remaining_bytes(text, spans), 256).alias("kept_sha256"),
        _total_length(passages).alias("n_passage_words"),
        size(passages).cast("long").alias("n_passages"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the rules, falling back to its path template."""
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, seed_label(col("url"), URL_RULES), URL_RULES, id_col="page_id"
    ).drop("url")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SentencePiece tokens in each document."""
    vocabulary = load_vocabulary(tokenizer_file(SENTENCEPIECE_FILE))
    return count_tokens(
        ensure_min_partitions(_load_texts(spark, data_dir)), vocabulary
    ).drop("text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return the position of each document chunk."""
    return with_checksums(
        pack_documents(
            ensure_min_partitions(_load_texts(spark, data_dir)),
            tokenizer_file(BYTE_BPE_FILE),
        )
    ).drop("ids")


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind and then start."""
    kinds = lit([*pii.VALIDATED_KINDS, *pii.THRESHOLDS])

    def to_sortable_entry(span: Column) -> Column:
        label = concat_ws(":", span["kind"], span["start"], span["end"]).alias("name")
        return struct(array_position(kinds, span["kind"]), span["start"], label)

    return array_join(sort_array(transform(spans, to_sortable_entry))["name"], ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the validated spans."""

    def count_validated(kind: str) -> Column:
        return (
            size(F.filter("proven", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detected = pii.find_pii_spans(
        _load_texts(spark, data_dir), starter_span_model(spark)
    )
    return detected.withColumn(
        "proven", F.filter("pii_spans", lambda span: span["proven"])
    ).select(
        "doc_id",
        *map(count_validated, pii.VALIDATED_KINDS),
        sha2(_format_spans(col("proven")), 256).alias("base_sha256"),
        _format_spans(col("pii_spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality filters."""
    evaluated = evaluate_quality(
        ensure_min_partitions(_load_texts(spark, data_dir)), measures=QUALITY_METRICS
    )
    short_or_repetitive = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return evaluated.select(
        "doc_id", *QUALITY_METRICS, short_or_repetitive.alias("base_failed"), "kept"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(
        ensure_min_partitions(load(spark, data_dir, "pages")), starter_tree_model(spark)
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the original text."""
    vocabulary = load_vocabulary(tokenizer_file(SENTENCEPIECE_FILE))
    encoded = piece_codec.encode_and_verify(
        ensure_min_partitions(_load_texts(spark, data_dir)), vocabulary
    )
    return encoded.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "round_trip"
    )
