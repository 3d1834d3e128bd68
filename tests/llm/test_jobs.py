"""Tests for the jobs and the corpus pipeline, using stored tables and synthetic documents."""

import pytest

import corpus_pipeline
from capshare.llm import queries, queries_sql
from capshare.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from capshare.sources.outputs import write_parquet
from tests.helpers import assert_matches_sql, assert_rows, write_table
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.rule_verdicts, queries_sql.RULE_VERDICTS),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
    ],
    ids=["rule_verdicts", "url_verdicts"],
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


def test_toxicity_accuracy_on_held_out_labels(spark, data_dir):
    scores_df = queries.toxicity_scores(spark, data_dir).join(
        LABELS.load(spark, data_dir), "doc_id"
    )
    assert (
        scores_df.filter("held_out")
        .selectExpr("avg(int(predicted = toxic))")
        .first()[0]
        >= 0.95
    )


def test_each_pipeline_stage_handles_edge_case_rows(spark, tmp_path):
    benchmark_item = generate_text("item", 20)
    clean = [(i, generate_text(i, 60 + i), "en", "ab"[i % 2]) for i in range(40)]
    clean += [
        (40, generate_text(40, 9_000), None, None),
        (None, generate_text(41, 70), "en", "a"),
    ]
    # Deliberately corrupted texts, duplicates, and a leaked benchmark item.
    low_quality = [
        (i, generate_text(i, i).replace(" ", "$$$ "), "en", "ab"[i % 2])
        for i in range(60, 80)
    ]
    duplicates = [
        clean[0],
        (90, clean[1][1]),
        (91, replace_random_words(clean[39][1], 0, 1)),
    ]
    contaminated = [(92, f"{generate_text(92, 80)} {benchmark_item}", "en", "a")]
    empty = [(93, None, "en", "a"), (94, "", "en", "a")]
    labels = [
        {"doc_id": row[0], "quality": int(row not in low_quality)}
        for row in clean + low_quality + empty
    ]
    write_table(tmp_path, LABELS, labels)
    input_dir = write_table(
        tmp_path, BENCHMARK, [{"item_id": 1, "text": benchmark_item}]
    )

    stage_dfs = [
        with_conflicting_columns(
            make_documents_df(
                spark, clean + low_quality + duplicates + contaminated + empty
            )
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            write_parquet(stage(spark, stage_dfs[-1], input_dir), f"{input_dir}/{name}")
        )
    raw_df, filtered_df, deduplicated_df, decontaminated_df, mixed_df, records_df = (
        stage_dfs
    )
    assert all(
        df.dtypes == raw_df.dtypes
        for df in (filtered_df, deduplicated_df, decontaminated_df, mixed_df)
    )
    assert filtered_df.count() == raw_df.count() - len(low_quality)
    assert_rows(
        deduplicated_df.select(raw_df.columns[:4]), clean + contaminated + empty
    )
    assert_rows(decontaminated_df.select(raw_df.columns[:4]), clean + empty)
    assert_rows(
        mixed_df.select(raw_df.columns[:4]), clean + [row for row in clean if row[3]]
    )
    assert_rows(records_df.select("doc_id"), mixed_df.select("doc_id").collect())


def test_pipeline_handles_empty_inputs(spark, tmp_path):
    for table in (DOCUMENTS, LABELS, BENCHMARK):
        write_table(tmp_path, table, [])
    records_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        records_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and records_df.isEmpty()
    )
