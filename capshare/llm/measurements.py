"""Counts that describe the shape of a text, in SQL functions and without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
)

from capshare.llm.documents import WORD, with_materialized_column, build_ngram_columns

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_digits",
)


def _count_matching_chars(text: str, character_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{character_class}+", ""))


def _find_repeated_ngram_starts(windows: Column) -> Column:
    """Where the windows start that equal a neighbour, given all windows sorted by their words."""

    def equals(window: Column, position: Column) -> Column:
        other = get(windows, position)
        return (
            (window.w2 == other.w2) & (window.w1 == other.w1) & (window.w0 == other.w0)
        )

    repeated = F.filter(
        windows, lambda window, at: equals(window, at - 1) | equals(window, at + 1)
    )
    return sort_array(repeated.start)


def _count_covered_words(starts: Column) -> Column:
    """The number of words in the union of the three-word windows at ascending `starts`."""
    added = transform(
        starts, lambda start, at: least(lit(3), start - get(starts, at - 1))
    )
    return aggregate(added, lit(0), lambda total, more: total + more)


def compute_text_metrics(texts: DataFrame) -> DataFrame:
    """Replace a non-null `text` by its measurements, all of which are 0 for an empty one.

    Words are split at ASCII white space, lines at line feeds, and characters are code points.

    - `n_words`, and `word_chars` in them, of which `n_letters`, `n_capitals` and `n_digits`
    - `n_symbols`: characters among `#*$%&|<>`
    - `n_lines` that hold a word, and `n_dup_lines` of them that equal an earlier line
    - `n_repeat_words`: words in a three-word window that occurs twice or more, the first included
    """
    rows = with_materialized_column(
        texts, "words", regexp_extract_all("text", lit(WORD), 0)
    )
    n_windows = greatest(size("words") - 2, lit(0))
    starts = F.slice(sequence(lit(0), n_windows), 1, n_windows).alias("start")
    windows = arrays_zip(*build_ngram_columns(col("words"), 3, n_windows), starts)
    rows = with_materialized_column(rows, "windows", sort_array(windows))
    rows = with_materialized_column(
        rows, "repeats", _find_repeated_ngram_starts(col("windows"))
    )
    rows = with_materialized_column(
        rows, "lines", F.filter(split("text", "\n"), lambda line: line.rlike(WORD))
    )
    # Most of a text is small ASCII letters and white space. Classes are counted in what remains.
    rows = with_materialized_column(
        rows, "marks", regexp_replace("text", r"[a-z\x20\x09-\x0D]+", "")
    )
    rows = with_materialized_column(rows, "word_chars", length(concat_ws("", "words")))

    counts = {
        "n_words": size("words"),
        "word_chars": col("word_chars"),
        "n_symbols": _count_matching_chars("marks", "[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(col("repeats")),
        "n_lines": size("lines"),
        "n_letters": col("word_chars")
        - _count_matching_chars("marks", r"[^\p{L}\p{M}]"),
        "n_capitals": _count_matching_chars("marks", r"\p{Lu}"),
        "n_digits": _count_matching_chars("marks", r"\p{Nd}"),
    }
    carried = [name for name in texts.columns if name != "text"]
    return rows.select(
        *carried, *[counts[name].cast("long").alias(name) for name in MEASUREMENTS]
    )
