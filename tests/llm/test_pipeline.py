"""End-to-end tests for the corpus pipeline, and parity tests between queries and their SQL definitions."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stormledger.definitions import load_sql_definition
from stormledger.llm import queries
from tests.comparing import assert_same_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, create_df, edge_case_documents, text

BENCHMARK_TEXT = text(100, 15)
# Dummy value for tests, not a real credential.
PASSWORD = "hunter2hunter2hunter2"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [row for row in edge_case_documents() if len(row[1] or "") < 1000] + [
        (101, text(1, 2000)),
        (102, text(1, 2000) + " more"),
        (103, text(2, 80).upper()),
        (104, f"{text(3, 3000)} {BENCHMARK_TEXT}"),
        (106, f"{text(6, 60)} {BENCHMARK_TEXT}"),
        (105, f"{text(4, 60)} password={PASSWORD}"),
        (105, f"{text(4, 60)} password={PASSWORD}"),
        (None, text(5, 60)),
    ]
    create_df(spark, rows).write.parquet(str(path / "documents.parquet"))
    benchmark_df = create_df(
        spark, [(1, BENCHMARK_TEXT), (None, "two words")], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_pipeline_applies_all_stages(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(str(row.doc_id) for row in rows) == ["101", "104", "105", "None"]
    decoded_by_id = {
        row.doc_id: row.decoded.replace("</w>", "").replace(" ", "") for row in rows
    }
    assert decoded_by_id[105].endswith("password=[secret]")
    assert decoded_by_id[104].endswith("]")


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, samples, tmp_path, monkeypatch
):
    calls = []

    def make_filter_stage(doc_id: int):
        def stage(spark, docs, sf_dir):
            calls.append(doc_id)
            if calls == [101, 102]:
                return docs.filter(F.raise_error(F.lit("made-up failure")).isNull())
            return docs.filter(F.col("doc_id") > doc_id)

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_filter_stage(101), make_filter_stage(102), make_filter_stage(105)],
    )
    with pytest.raises(Exception, match="made-up failure"):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    assert [
        row.doc_id
        for row in corpus_pipeline.run(spark, folder, str(tmp_path)).collect()
    ] == [106]
    assert calls == [101, 102, 102, 105]
    with pytest.raises(ValueError, match="belongs to a run over"):
        corpus_pipeline.run(spark, str(samples / "sf0.001"), str(tmp_path))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_extra_columns_of_any_name_and_type_pass_through(spark, folder, stage):
    extra_columns = [
        "n_chars",
        "FIRST",
        "Measured",
        "findings",
        "masked",
        "doc_rank",
        "first.doc_rank",
        "a `quoted` name",
    ]
    docs_df = create_df(
        spark, [(1, f"{text(3, 3000)} {BENCHMARK_TEXT} password={PASSWORD}")] * 2
    )
    docs_df = docs_df.select(
        "*",
        *(
            F.create_map(F.lit("name"), F.lit(name)).alias(name)
            for name in extra_columns
        ),
    )
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    assert list(result_df.first()[2:]) == [{"name": name} for name in extra_columns]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, folder, stage
):
    conflicting_columns = [
        "n_words",
        "kept",
        "fingerprint",
        "group",
        "n_hit",
        "secrets",
        "n_tokens",
        "decoded",
        "text_hash",
    ]
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"{name} string" for name in conflicting_columns)]
    )
    docs_df = create_df(
        spark, [(*row, *conflicting_columns) for row in edge_case_documents()], schema
    )
    result_df = stage(spark, docs_df, folder)
    assert result_df.toArrow().num_rows
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.select(*conflicting_columns).distinct().collect() == [
            tuple(conflicting_columns)
        ]
    assert stage(spark, docs_df.limit(0), folder).count() == 0


@pytest.mark.parametrize(
    "query",
    [queries.quality_verdicts, queries.repeated_passages, queries.benchmark_leaks],
)
def test_queries_match_sql_definitions(spark, folder, samples, query):
    for data_dir, glob_suffix in (
        (folder, "/*.parquet"),
        (str(samples / "sf0.001"), ""),
    ):
        with duckdb.connect() as connection:
            for name in ("documents", "benchmark"):
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet{glob_suffix}'"
                )
            assert_same_rows(
                query(spark, data_dir),
                pa.table(connection.sql(load_sql_definition(query.__name__))),
            )
