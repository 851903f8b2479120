"""Queries that run each operator on a full input table with production settings and return counts and digests.

Digests make runs easy to compare without transferring the underlying texts, token ids or files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.llm.bpe import encode_documents
from stormledger.llm.decontamination import find_contamination
from stormledger.llm.quality import (
    BASE_POLICY,
    ablate_rules,
    apply_policy,
    compute_quality_metrics,
)
from stormledger.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, find_secrets
from stormledger.llm.simhash import find_near_duplicate_groups
from stormledger.llm.substrings import deduplicate_substrings
from stormledger.llm.token_files import read_token_files, write_token_files
from stormledger.llm.toxicity import score_toxicity, train_toxicity
from stormledger.llm.web_archives import read_archives, write_archives
from stormledger.llm.words import normalize_whitespace
from stormledger.sources.inputs import Inputs, read_raw_input
from stormledger.sources.scratch import materialize, create_scratch_folder

END_OF_DOCUMENT = 2
TOXICITY_THRESHOLD = 0.3


def quality_verdicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Materialize quality metrics for all documents and evaluate them against the base and current policies."""
    metrics = materialize(
        compute_quality_metrics(_read_documents(spark, inputs)), "quality-ledger"
    )
    return apply_policy(metrics).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~BASE_POLICY.accepts(F.col("failed_rules"))).alias("base_failed"),
        *("kept", "failed_rules", "policy_version"),
    )


def quality_rule_ablation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report how many documents and words each policy would retain with each rule toggled."""
    return ablate_rules(compute_quality_metrics(_read_documents(spark, inputs)))


def bpe_round_trip(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    return encode_documents(_read_documents(spark, inputs), decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write all documents to compressed token files and read back each document's offset, length and checksum."""
    folder = create_scratch_folder(spark, "token-files")
    write_token_files(_read_documents(spark, inputs), folder, END_OF_DOCUMENT)
    documents = read_token_files(spark, folder)
    return documents.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Train a toxicity model with the labels for a quarter of the ids held out, then score every document."""
    docs = _read_documents(spark, inputs)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_toxicity(
        docs, read_raw_input(spark, inputs, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document and return a digest of the remaining text."""
    return deduplicate_substrings(_read_documents(spark, inputs)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, inputs))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_spans(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return secret counts and spans for each document. The digest covers only ``SECRET_PATTERNS`` matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.concat_ws(",", spans)

    pattern_kinds = [rule.kind for rule in SECRET_PATTERNS]
    return find_secrets(_read_documents(spark, inputs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(RANDOM_KIND)).cast("bigint").alias(f"n_{RANDOM_KIND}"),
    )


def archived_pages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Archive all pages, using revisit records for duplicate payloads, and read back the record metadata."""
    folder = create_scratch_folder(spark, "web-archives")
    write_archives(read_raw_input(spark, inputs, "pages"), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the words in each document that overlap a benchmark item, with a digest of the matched item ids."""
    return find_contamination(
        _read_documents(spark, inputs), read_raw_input(spark, inputs, "benchmark")
    ).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _read_documents(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return read_raw_input(spark, inputs, "documents").select("doc_id", "text")
