"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from capshare.runtime import create_inline_df

SYLLABLES = "ba de fi go lu ma ne pi ro su ta ve ki zo ya we".split()
DOCS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_key text_hash id row node n size words hash label score kept host path spans start "
    "document origin draw lane copies taken key n_words n_tokens failure_bits address rule verdict"
).split()


def generate_text(seed, n_words):
    """Generate random words, twelve per line. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return "".join(word + " \n"[i % 12 == 11] for i, word in enumerate(words)).rstrip()


def replace_random_words(text, seed, n_edits):
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark, rows):
    """Create a multi-partition DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_inline_df(spark, rows, DOCS_SCHEMA).repartition(3)


def with_conflicting_columns(docs):
    """Add columns whose names collide with the operators' internal columns or need quoting."""
    return docs.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "a.b c")]
    )


def make_labels_df(spark, rows):
    return create_inline_df(spark, rows, "doc_id long, label int")


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
