"""Tests for the CLI entry points and for resuming a pipeline run. All texts are synthetic."""

import pytest
from pyspark.sql.functions import concat, lit

import corpus_pipeline
from sensorlake.llm.__main__ import QUERIES, main
from sensorlake.llm.sharding import Layout
from sensorlake.llm.stages import materialise_stages
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


@pytest.fixture
def data_dir(spark, tmp_path):
    texts = [
        generate_text(400),
        generate_text(400),
        generate_text(60, 1),
        "too short",
        None,
    ]
    documents(spark, texts, source=["site"] * 5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return str(tmp_path)


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {query.__name__ for query in QUERIES} <= set(capsys.readouterr().out.split())


def test_query_accepts_options_and_writes_output(spark, data_dir):
    shards_dir = f"{data_dir}/shards"
    report_dir = f"{data_dir}/report"
    main(
        [
            "min_cost_resharding",
            data_dir,
            "--location",
            shards_dir,
            "--output",
            report_dir,
        ]
    )
    stored_df = Layout.load(spark, shards_dir).read().select("doc_id", "shard", "slot")
    assert_same_rows(
        spark.read.parquet(report_dir).select(*stored_df.columns), stored_df
    )


def test_pipeline_writes_padded_sequences(spark, data_dir, capsys):
    corpus_pipeline.main([data_dir, f"{data_dir}/prepared"])
    lines = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert [int(row_count) for _, row_count, *_ in lines[:4]] == [3, 2, 2, 2]
    sequences_df = spark.read.parquet(lines[-1][-1])
    assert {len(row.token_ids) for row in sequences_df.collect()} == {2048 * 4}


def test_interrupted_run_resumes_and_changed_input_reruns_all_stages(spark, tmp_path):
    started_stages = []
    failing_stages = {"b"}
    output_dir = str(tmp_path / "odd name [1]")

    def make_append_stage(name):
        def stage(spark, docs_df, data_dir):
            started_stages.append(name)
            if name in failing_stages:
                raise InterruptedError
            return docs_df.withColumn("text", concat("text", lit(name)))

        return name, stage

    def run_stages(texts, stage_names):
        started_stages.clear()
        docs_df = with_conflicting_columns(documents(spark, texts))
        return materialise_stages(
            docs_df, [*map(make_append_stage, stage_names)], "", output_dir
        )

    with pytest.raises(InterruptedError):
        run_stages(["x", None], "abc")
    failing_stages.clear()
    resumed = run_stages(["x", None], "abc")
    assert started_stages == ["b", "c"]
    assert (run_stages(["x", None], "abc"), started_stages) == (resumed, [])
    assert (run_stages(["x", None], "ac")["a"], started_stages) == (resumed["a"], ["c"])
    for texts in (["y", None], []):
        run_stages(texts, "ac")
        assert started_stages == ["a", "c"]
