"""Read and write CSV with a header row and RFC 4180 quoting (quotes are escaped by doubling)."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import StringType, StructField, StructType

from capshare.functions.numeric import quoted
from capshare.operators.columns import nullify_non_finite, require_columns

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable (one task per file), so keep the files small.
ROWS_PER_FILE = 200_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, overwriting any existing output.

    Nulls, empty strings, NaN and infinities become empty fields. Arrays are serialized as JSON.
    """
    json_columns = {
        name: to_json(quoted(name))
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    }
    output_df = nullify_non_finite(df).withColumns(json_columns)
    writer = output_df.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    writer.csv(path, "overwrite", emptyValue="", lineSep="\n")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read CSV files whose quoted fields may contain commas, quotes and line breaks.

    Columns in `schema` are matched by header name, ignoring order and case. The read fails if a
    column not listed in `optional` is missing, if headers differ between files, or if a value
    cannot be parsed as its type. Without a schema, types are inferred in an extra pass.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    fields_by_name = {field.name.lower(): field for field in schema}
    file_schema = StructType(
        [
            fields_by_name.get(name.lower(), StructField(name, StringType()))
            for name in reader.csv(path).columns
        ]
    )
    require_columns(
        file_schema.names, [name for name in schema.names if name not in optional], path
    )
    df = reader.csv(path, file_schema, enforceSchema=False, mode="FAILFAST")
    return df.select(*[name for name in schema.names if name in file_schema.names])
