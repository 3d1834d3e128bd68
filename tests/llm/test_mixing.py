from collections import Counter

import numpy as np
from hypothesis import settings
from pyspark.sql.functions import col

from capshare.llm.mixing import MixConfig, allocate_budget, mix_sources, plan_mix
from tests.helpers import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def test_excess_budget_of_capped_source_is_redistributed_by_weight():
    config = MixConfig(weights=(5, 2, 1), budget_ratio=1.5)
    source_sizes = {"B": 10, "a": 400, None: 290, "b": 300}
    assert config.targets(source_sizes) == {"B": 20, "a": 600, "b": 300, None: 580}


def test_unlisted_source_gets_zero_target_even_with_unused_budget():
    assert MixConfig({"a": 1}, budget_ratio=3).targets({"a": 10, "b": 10}) == {
        "a": 20,
        "b": 0,
    }


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(7, 30_000, 3)
    counts = 10**11 // lengths**2 + 1
    budget = int(lengths @ counts) * 3 // 10
    sampled_counts = allocate_budget(lengths, counts, budget, np.random.default_rng(0))
    is_long = lengths > 10_000
    assert lengths @ sampled_counts == budget
    assert abs(sampled_counts[is_long].sum() / counts[is_long].sum() - 0.3) < 0.01


def test_sources_meet_targets_regardless_of_partitioning(spark, settings):
    rows = [
        (i, generate_text(i, i % 37), "en", ("a", "b", None)[i % 3]) for i in range(300)
    ]
    rows += [(i, "one copied text", "en", "b") for i in range(300, 600)]
    docs_df = make_documents_df(spark, rows)
    config = MixConfig((5, 2, 1), budget_ratio=1.1, seed=3)
    plan = plan_mix(docs_df, config).collect()

    sampled_words = Counter()
    for row in plan:
        _, text, _, source = rows[row.doc_key.id]
        assert row.size == len(split_words(text)) and row.taken <= 2 * row.size
        sampled_words[source, row.target] += row.taken
    assert len(plan) == 600
    assert [
        n_words - round(target) for (_, target), n_words in sampled_words.items()
    ] == [0, 0, 0]

    settings({"spark.sql.shuffle.partitions": "3"})
    assert_rows(plan_mix(docs_df.repartition(5), config), plan)
    assert set(plan_mix(docs_df, MixConfig((5, 2, 1), 1.1, seed=4)).collect()) != set(
        plan
    )


def test_preserves_edge_case_rows_and_excludes_empty_texts(spark):
    rows = [
        (1, generate_text(1, 50_000)),
        (2, None),
        (3, " \n"),
        (None, "no id"),
        *[(4, "twice")] * 2,
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    mixed_df = mix_sources(docs_df, MixConfig([1], budget_ratio=2))
    assert mixed_df.dtypes == docs_df.dtypes
    assert_rows(
        mixed_df, 2 * [row for row in docs_df.collect() if split_words(row.text)]
    )


def test_duplicate_rows_are_sampled_separately_with_custom_size_column(spark):
    docs_df = make_documents_df(spark, [(1, "same")] * 4 + [(None, "sizeless")])
    mixed_df = mix_sources(
        docs_df, MixConfig([1], budget_ratio=0.75), col("doc_id") * 100
    )
    assert_rows(mixed_df.select("doc_id"), [(1,)] * 3)


def test_empty_input_produces_empty_mix(spark):
    assert_rows(mix_sources(make_documents_df(spark, []), MixConfig([1])), [])
