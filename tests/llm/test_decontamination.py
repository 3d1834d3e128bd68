import re
from fractions import Fraction

import pytest

from capshare.llm import decontamination
from capshare.llm.decontamination import (
    drop_contaminated,
    find_contained_items,
    flag_contaminated,
)
from capshare.llm.documents import with_doc_id
from capshare.runtime import create_inline_df
from tests.helpers import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text("item", 14)


def items(spark, rows):
    return create_inline_df(spark, rows, "item_id long, text string")


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


@pytest.mark.parametrize("threshold", [0.8, 0.35])
def test_containment_matches_brute_force(spark, threshold):
    item_rows = [
        (i, generate_text(f"item{i}", n))
        for i, n in enumerate([5, 6, 9, 14, 20, 21, 37, 70, 400])
    ]
    rows = []
    for _, text in item_rows:
        words = text.split()
        prefixes = [
            " ".join(words[: len(words) * tenths // 10]) for tenths in (4, 6, 8, 9, 10)
        ]
        for variant in [
            *prefixes,
            replace_random_words(text, 1, 1),
            replace_random_words(text, 2, 2),
        ]:
            rows.append(
                (
                    len(rows),
                    f"{generate_text(len(rows), 15 * len(rows))} {variant} {generate_text(-1, 9)}",
                )
            )
    expected = [
        (doc_id, item_id, containment)
        for doc_id, text in rows
        for item_id, item in item_rows
        if (containment := len(shingles(item) & shingles(text)) / len(shingles(item)))
        >= threshold
    ]
    matches_df = find_contained_items(
        make_documents_df(spark, rows), items(spark, item_rows), threshold=threshold
    )
    assert_rows(with_doc_id(matches_df), expected)
    assert len(expected) > len(item_rows) and not uses_python_udf(matches_df)


def test_shared_template_does_not_cause_join_explosion(spark):
    template = generate_text("template", 20)
    item_rows = [
        (i, f"{template} {generate_text(f'question{i}', 20)}") for i in range(40)
    ]
    rows = [
        (i, f"{generate_text(i, 30)} {template} then {generate_text(-i, 30)}")
        for i in range(50)
    ]
    item_shingles_df = decontamination._explode_shingles(
        items(spark, item_rows), "item_id", "item_key", 5
    )
    doc_shingles_df = decontamination._explode_shingles(
        make_documents_df(spark, rows), "doc_id", "doc_key", 5
    )
    assert doc_shingles_df.join(
        decontamination._build_sketches(item_shingles_df, Fraction(4, 5)), "hash"
    ).isEmpty()

    docs_df = make_documents_df(
        spark, [*rows, (50, f"{generate_text(50, 30)} {item_rows[7][1]}")]
    )
    matches_df = with_doc_id(
        find_contained_items(docs_df, items(spark, [*item_rows, (40, template)]))
    )
    assert_rows(
        matches_df, [(50, 7, 1.0), *[(doc_id, 40, 1.0) for doc_id in range(51)]]
    )


def test_handles_edge_case_documents_and_items(spark):
    first_12_words, first_11_words = (
        " ".join(BENCHMARK_ITEM.split()[:n]) for n in (12, 11)
    )
    rows = [
        (1, f"{generate_text(1, 60_000)} {BENCHMARK_ITEM}"),
        (2, BENCHMARK_ITEM.upper().replace(" ", " ,  ")),
        (3, f"{first_12_words} {first_12_words}"),
        (4, f"{first_11_words} {first_11_words}"),
        (5, None),
        (6, "?!"),
        (7, "Two words!"),
        (8, "Here two words stand inside a longer text."),
        *[(9, BENCHMARK_ITEM)] * 2,
        (9, "The same id, but another and harmless text."),
        (None, BENCHMARK_ITEM),
    ]
    item_rows = [
        (11, BENCHMARK_ITEM),
        (11, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM),
        (None, "two words"),
        (12, None),
        (13, ""),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    clean = (False, 0, 0.0, None)
    contaminated = (True, 2, 1.0, 10)
    assert_rows(
        with_doc_id(
            flag_contaminated(
                docs_df, with_conflicting_columns(items(spark, item_rows))
            )
        ),
        [(doc_id, *contaminated) for doc_id in (1, 2, 9, 9, None)]
        + [(doc_id, *clean) for doc_id in (4, 5, 6, 8, 9)]
        + [(3, True, 2, 0.8, 10), (7, True, 1, 1.0, None)],
    )
    decontaminated_df = drop_contaminated(docs_df, items(spark, item_rows))
    assert decontaminated_df.columns == docs_df.columns
    assert_rows(decontaminated_df.select("doc_id"), [(4,), (5,), (6,), (8,), (9,)])


def test_handles_empty_inputs(spark):
    assert_rows(
        flag_contaminated(
            make_documents_df(spark, []), items(spark, [(1, BENCHMARK_ITEM)])
        ),
        [],
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, BENCHMARK_ITEM)]), items(spark, [])
        ).count()
        == 1
    )
