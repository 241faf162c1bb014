"""Tests for resuming an interrupted pipeline and for the CLI."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, isnotnull

from tests.llm.corpus import TEXT_SCHEMA, table, collect_tuples
from tickledger.llm import cli, queries
from tickledger.llm.stages import run_stages


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path):
    documents_path = str(tmp_path / "documents.parquet")
    stage_calls = []
    table(spark, TEXT_SCHEMA, [(1, "a"), (2, None), (3, "c")]).write.parquet(
        documents_path
    )

    def make_filter_stage(name, condition):
        def stage(session, docs_df, sf_dir):
            stage_calls.append(name)
            return docs_df.where(condition)

        return name, stage

    def run_pipeline(second_condition):
        stages = [
            make_filter_stage("first", isnotnull("text")),
            make_filter_stage("second", second_condition),
        ]
        result_df = run_stages(spark, stages, str(tmp_path), str(tmp_path / "output"))
        return sorted(doc_id for (doc_id,) in collect_tuples(result_df, "doc_id"))

    with pytest.raises(PySparkException):
        run_pipeline(assert_true(col("doc_id") < 3).isNull())
    assert run_pipeline("doc_id > 1") == run_pipeline("doc_id > 1") == [3]
    assert stage_calls == ["first", "second", "second"]

    table(spark, TEXT_SCHEMA, [(4, "d")]).write.mode("append").parquet(documents_path)
    assert run_pipeline("doc_id > 1") == [3, 4]


def test_cli_exposes_jobs_by_name():
    parser = cli.build_parser()
    args = parser.parse_args(["license-scan", "--extract", "in", "--output", "out"])
    assert (args.job, args.extract) == (queries.license_scan, "in")
    assert "85% alike" in " ".join(parser.format_help().split())
