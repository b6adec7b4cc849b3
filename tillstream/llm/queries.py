"""Queries that run each corpus operator on a full exported table with production parameters.

Every query takes `(spark, data_dir)`. When an operator outputs text or tokens, the query returns
their digests, which are small enough to store and compare across runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lower, lpad, sha2, xxhash64

from tillstream.llm import (
    embedding_dedup,
    exact_dedup,
    html_text,
    mixing,
    packing,
    quality,
    simhash,
    substring_dedup,
)
from tillstream.llm.url_filter import Rule, judge_urls

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Target fraction of training tokens for each language.
LANGUAGE_TARGETS = {"en": 0.46, "de": 0.2, "fr": 0.2, "es": 0.14}
LABELLED_ROWS = 20_000


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def labelled_languages(
    spark: SparkSession, data_dir: str, max_rows: int = LABELLED_ROWS
) -> DataFrame:
    """Sample up to `max_rows` labelled documents as (`text`, `domain`), with language as domain."""
    labelled_ids = read_table(spark, data_dir, "labels").select("doc_id")
    sampled_ids = labelled_ids.orderBy(xxhash64("doc_id")).limit(max_rows)
    docs = read_table(spark, data_dir, "documents")
    return docs.join(broadcast(sampled_ids), "doc_id", "left_semi").selectExpr(
        "text", "lang as domain"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of each page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL filter's verdict and the reason for it for each page.

    A page is bad if the label with the same ID marks it as low quality or toxic.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels")
    labels = labels.selectExpr("doc_id as page_id", "quality = 0 or toxic = 1 as bad")
    return judge_urls(pages, pages.join(labels, "page_id"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the ID of the document to keep."""
    digest = sha2(exact_dedup.normalize_text(col("text")), 256).alias("text_sha256")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", digest)
    marked = exact_dedup.mark_copies(docs)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label matches (cosine threshold 0.93) and its duplicate group."""
    return embedding_dedup.near_vector_groups(read_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the corpus and return each document's score and `kept` flag."""
    docs = read_table(spark, data_dir, "documents")
    return (
        quality.fit_quality_model(docs)
        .classify(docs)
        .select("doc_id", "quality", "kept")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate group."""
    groups = simhash.near_copy_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and sample count for the `LANGUAGE_TARGETS` mix."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, labelled_languages(spark, data_dir), LANGUAGE_TARGETS)
    share_cols = [
        col("posteriors")[lang].alias(f"share_{lang}") for lang in LANGUAGE_TARGETS
    ]
    return plan.select("doc_id", "tokens", *share_cols, "rate", "draws")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word spans and return word counts and a digest of the remaining text."""
    cleaned = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)
