"""Allow or block URLs by host and path rules, using only built-in SQL functions.

Each URL is expanded into the *expressions* a rule could match: a host suffix followed by a path
prefix. Expressions are equi-joined to the rules on a SHA-256 hash prefix, matches are verified
against the full digest, and the longest matching rule determines the verdict.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    explode,
    expr,
    lit,
    raise_error,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    when,
)

from capshare.llm.documents import with_materialized_column
from capshare.operators.joins import join_lookup
from capshare.runtime import collect_small
from capshare.sources.outputs import write_scratch

URL_PATTERN = "://([^/?#]*)([^?#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
VERDICTS = ("allow", "block")


def _ascii_lower(text: Column) -> Column:
    return translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lower-cased host, from the first `://` up to a `/`, `?` or `#`, or ''."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), URL_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a `?` or `#`, or '' if there is none."""
    return regexp_extract(coalesce(url, lit("")), URL_PATTERN, 2)


def _with_hash_prefix(
    df: DataFrame, expression: Column, digest_col: str, prefix_bytes: int
) -> DataFrame:
    prefix = conv(substring(digest_col, 1, 2 * prefix_bytes), 16, 10).cast("long")
    return with_materialized_column(df, digest_col, sha2(expression, 256)).withColumn(
        "prefix", prefix
    )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Return one row per `rule` with its `verdict`, host label count `n_labels` and `path_length`."""
    path = regexp_replace(coalesce(rules["path"], lit("")), "^(?=[^/])", "/")
    verdict = when(rules["verdict"].isin(*VERDICTS), rules["verdict"]).otherwise(
        raise_error(concat(lit("unknown verdict: "), rules["verdict"]))
    )
    return (
        rules.filter((rules["host"] != "") & rules["verdict"].isNotNull())
        .groupBy(
            concat(_ascii_lower(rules["host"]), path).alias("rule"),
            size(split(rules["host"], r"\.")).alias("n_labels"),
            F.length(path).alias("path_length"),
        )
        .agg(F.max(verdict).alias("verdict"))
    )


def _expand_url_expressions(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each `address` into every `expression` with the same shape as some rule.

    A shape is a (host label count, path length) pair. Generating only the shapes found in `rules`
    loses no matches and limits the fan-out for very long URLs.
    """
    lengths_by_label_count = {}
    for n_labels, length in collect_small(
        rules.select("n_labels", "path_length").distinct()
    ):
        lengths_by_label_count.setdefault(n_labels, []).append(str(length))
    entries = ", ".join(
        f"{n}, array({', '.join(lengths)})"
        for n, lengths in lengths_by_label_count.items()
    )
    shapes = expr(f"cast(map({entries}) AS map<int, array<int>>)")
    host = col("address.host")
    path = col("address.path")
    return (
        addresses.select("address", explode(shapes).alias("n_labels", "lengths"))
        .filter(col("n_labels") <= regexp_count(host, lit(r"\.")) + 1)
        .select("address", "n_labels", explode("lengths").alias("length"))
        .filter(col("length") <= F.length(path))
        .select(
            "address",
            expr(
                "substring_index(address.host, '.', -n_labels) || left(address.path, length)"
            ).alias("expression"),
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return each page's `page_id` and the `host`, `path`, matched `rule` and `verdict` of its `url`.

    `rules` has a `host`, a `path` and a `verdict` (allow or block). A rule matches its host and all
    subdomains if the URL path starts with the rule path. A null or empty rule path matches any
    path, and a missing leading slash is added. The longest rule takes precedence, then the longer
    host, then block. Rules without a host or verdict are ignored. If no rule matches, as for a null
    URL or one without `://`, the rule is null and the verdict is `default`. Duplicate rows are kept.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "the default must be allow or block, and a prefix from 1 to 7 bytes"
        )
    rules = write_scratch(_normalise_rules(rules), "url-rules")
    url = pages["url"].cast("string")
    address_fields = [
        pages["page_id"],
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    ]
    addresses = pages.select(struct(*address_fields).alias("parsed"))
    addresses = with_materialized_column(addresses, "address", col("parsed")).select(
        "address"
    )

    probes = _with_hash_prefix(
        _expand_url_expressions(addresses, rules),
        col("expression"),
        "digest",
        prefix_bytes,
    )
    hashed_rules = _with_hash_prefix(rules, col("rule"), "rule_digest", prefix_bytes)
    precedence = struct(F.length("rule"), -col("path_length"), "verdict", "rule")
    best_matches = (
        join_lookup(probes.drop("expression"), hashed_rules, ["prefix"])
        .filter("digest = rule_digest")
        .groupBy("address")
        .agg(F.max(precedence).alias("winner"))
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return addresses.join(best_matches, "address", "left").select(
        "address.*", "winner.rule", verdict
    )
