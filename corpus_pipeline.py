"""Convert raw documents to token ids: filter, deduplicate, decontaminate, mask secrets and encode.

Each stage takes a SparkSession, the previous stage's output and the input folder. All stages except the last
preserve their input columns, including any extra ones. The first stage drops null and empty texts and the
second drops duplicate rows, but every stage also handles them when run standalone, as its operator documents.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from stormledger.llm.bpe import encode_documents
from stormledger.llm.decontamination import decontaminate
from stormledger.llm.quality import keep_good_documents
from stormledger.llm.secret_scan import mask_secrets
from stormledger.llm.simhash import drop_near_duplicates
from stormledger.session import start_session
from stormledger.sources.inputs import resolve_input_path, read_raw_input
from stormledger.sources.scratch import create_scratch_folder, short_lived_scratch
from stormledger.sources.table import Table

# A short document that quotes a benchmark item may also contain its answer, so it is dropped entirely.
# A long document stays below this threshold and only has the matching passage removed.
MAX_BENCHMARK_SHARE = 0.01

logger = logging.getLogger(__name__)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    return keep_good_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose benchmark overlap exceeds ``MAX_BENCHMARK_SHARE`` and strip the overlap from the rest."""
    return decontaminate(
        docs,
        read_raw_input(spark, sf_dir, "benchmark"),
        max_hit_share=MAX_BENCHMARK_SHARE,
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the document text."""
    return mask_secrets(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids, token count and decoded text."""
    return encode_documents(docs, decode=True).select(
        "doc_id", "n_tokens", "token_ids", "decoded"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", remove_benchmark_text),
    ("secret_scan", hide_secrets),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, checkpointing to Parquet between stages.

    Unless ``work_folder`` is given, checkpoints are written to the cluster's shared scratch folder and deleted
    when the application exits. Rerunning with the same ``work_folder`` skips completed stages, so use a new
    one whenever the input data or the stages change.
    """
    work_folder = work_folder or create_scratch_folder(spark, "pipeline")
    source_path = resolve_input_path(sf_dir, "documents")
    docs = read_raw_input(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        checkpoint = Table(spark, f"{work_folder}/{name}")
        if not checkpoint.version:
            with short_lived_scratch(spark):
                count = checkpoint.replace(stage(spark, docs, sf_dir), note=source_path)
            logger.info("%s kept %d documents", name, count)
        elif checkpoint.note != source_path:
            raise ValueError(f"{work_folder} belongs to a run over {checkpoint.note}")
        docs = checkpoint.read()
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "inputs", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    parser.add_argument(
        "--work",
        help="a folder that keeps the stages' results, so that a failed run can be resumed",
    )
    arguments = parser.parse_args()
    logging.basicConfig()
    logger.setLevel(logging.INFO)
    run(start_session(), arguments.inputs, arguments.work).write.parquet(
        arguments.output
    )
