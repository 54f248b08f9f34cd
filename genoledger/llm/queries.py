"""Run the text operators with production settings on a directory's ``documents``, ``labels`` and ``pages`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoledger.llm import unigram
from genoledger.llm.corpus import read_table
from genoledger.llm.exact_dedup import find_duplicates_within_corpus
from genoledger.llm.fertility import evaluate_quality
from genoledger.llm.html_extraction import extract_main_text
from genoledger.llm.near_dedup import find_near_duplicates
from genoledger.llm.packing import pack_documents
from genoledger.llm.personal_data import PII_KINDS, locate_personal_data
from genoledger.llm.sharding import assign_shards
from genoledger.llm.toxicity import fit_toxicity, score_toxicity
from genoledger.llm.url_filter import classify_urls, create_rule_table

# URL filter rules for the crawl, as (action, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# The DuckDB SQL equivalent of ``exact_copies``.
EXACT_COPIES_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER ranked = 1 AS kept, text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
WINDOW ranked AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id NULLS LAST)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated toxicity probability, from a model trained with a 20% holdout."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(
        documents, fit_toxicity(documents, read_table(spark, data_dir, "labels"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and token metrics, and whether they are in the normal range for its language."""
    quality = evaluate_quality(read_table(spark, data_dir, "documents"))
    return quality.withColumn("outside", F.array_join("outside", ",")).drop("text_hash")


def unigram_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most probable unigram tokenization, and whether it decodes to the original text."""
    return unigram.encode(
        read_table(spark, data_dir, "documents"), unigram.load_unigram()
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_duplicates_within_corpus(read_table(spark, data_dir, "documents")).drop(
        "in_history", "text_hash"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's validated PII counts by kind, a hash of those spans, and all spans, including learned ones."""
    detections = locate_personal_data(read_table(spark, data_dir, "documents"))
    validated_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_span(span: Column) -> Column:
        kind = F.when(span["learned"], "identifier").otherwise(span["kind"])
        return F.concat_ws(":", kind, span["start"], span["end"])

    return detections.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        F.sha2(F.array_join(F.transform(validated_spans, format_span), ","), 256).alias(
            "base_sha256"
        ),
        F.array_join(F.transform("spans", format_span), ",").alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, keeping identical texts together."""
    return assign_shards(
        read_table(spark, data_dir, "documents"), shards=16
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a minimum similarity of 0.8."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the rule matching its URL, falling back to those matching its aliases."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    ).drop("url")
