"""Strict parsing of JSON records, on top of Spark's lenient parser."""

import json
import re
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    schema_of_variant,
    transform,
    udf,
    when,
    xxhash64,
)

from capshare.functions.numeric import quoted

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a string (possibly unterminated), a bracket, or a run of any other characters.
JSON_TOKEN_PATTERN = re.compile(
    r'"(?:[^"\\]++|\\.?)*+"?|[\[\]{}]|[^"\[\]{}]++', re.DOTALL
)
MAX_NESTING_DEPTH = 100
MAX_INTEGER_DIGITS = 100
NON_INTEGER_SENTINEL = 0.5


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _decode_strict(text: str) -> object:
    """Decode strict JSON, replacing numbers too large for Spark with floats it can represent."""
    return json.loads(
        text,
        parse_int=lambda digits: (
            int(digits) if len(digits) <= MAX_INTEGER_DIGITS else NON_INTEGER_SENTINEL
        ),
        parse_float=lambda digits: min(max(float(digits), -1e300), 1e300),
        parse_constant=_reject_constant,
    )


def _prune_deep_nesting(text: str) -> str:
    """Validate each deeply nested value separately and replace it with `[]` to bound the depth."""
    stack = [[]]
    for token in JSON_TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            value = "".join(stack.pop())
            if len(stack) > MAX_NESTING_DEPTH:
                _decode_strict(value)
                value = "[]"
            stack[-1].append(value)
    if len(stack) > 1:
        raise ValueError("the text is cut off")
    return "".join(chain(*stack))


def select_json_fields(text: str | None, fields: Sequence[str]) -> str | None:
    """Project a JSON object of any size to its top-level `fields`; return None for other input."""
    try:
        record = _decode_strict(_prune_deep_nesting(text)) if text else None
    except ValueError:
        return None
    if not isinstance(record, dict):
        return None
    return json.dumps({name: record[name] for name in fields if name in record})


def _parse_json_object(text: Column | str, fields: Sequence[str]) -> Column:
    # Spark's parser ignores anything after the first value. To detect trailing content, wrap the
    # text in an array and check that the second element is the sentinel appended after it. The
    # sentinel is a hash of the text, so the text cannot contain it.
    sentinel = xxhash64(text)
    wrapped = concat(
        lit("["), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    fields_ddl = "".join(f"{quoted(name)} variant, " for name in fields)
    parsed = from_json(
        wrapped, f"array<struct<{fields_ddl}_seal string>>", STRICT_JSON_OPTIONS
    )

    def unwrap_record(elements: Column) -> Column:
        return when(
            get(elements, 1)["_seal"] == sentinel.cast("string"), get(elements, 0)
        )

    return get(transform(array(parsed), unwrap_record), 0)


def _parse_json_integers(text: Column, fields: Sequence[str]) -> Column:
    fields_ddl = "".join(f"{quoted(name)} bigint, " for name in fields)
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    return from_json(text, f"{fields_ddl}misfit string", options)


def with_json_record(
    df: DataFrame,
    column: str,
    value_fields: Sequence[str],
    integer_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse the given top-level fields of a JSON column into `values` and `integers` structs.

    `values` is null unless the text is exactly one JSON object. Its fields are variants, so 7 and
    "7" remain distinct. `integers` also has a corrupt-record field, `misfit`, which is null only if
    every other field is absent, null or a 64-bit integer (7.0 and "7" do not qualify).

    Spark's parser also rejects valid JSON with very long keys or numbers, or with deep nesting.
    Only the records it rejects fall back to a Python UDF, which reparses them in linear time.
    """
    reparse_udf = udf(
        lambda text: select_json_fields(text, [*value_fields, *integer_fields]),
        "string",
        useArrow=True,
    )
    return (
        df.withColumn("values", _parse_json_object(column, value_fields))
        .withColumn("_reread", reparse_udf(when(isnull("values"), col(column))))
        .withColumn(
            "values", coalesce("values", _parse_json_object("_reread", value_fields))
        )
        .withColumn(
            "integers",
            _parse_json_integers(coalesce("_reread", column), integer_fields),
        )
        .drop("_reread")
    )


def is_string_field(field: Column | str) -> Column:
    """Return whether a field of `values` is present and is a string."""
    return schema_of_variant(field).eqNullSafe("STRING")
