"""Read and write standard CSV: a header row, comma delimiters, doubled quotes and quoted multiline fields.

These helpers are for exports and other trusted files. Deliveries that may contain malformed data are
read line by line in :mod:`tillhouse.sources.delivery`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_sink(df: DataFrame, path: str) -> None:
    """Overwrite the directory at ``path`` with CSV files, each with a header row and ISO dates.

    Nulls and empty strings are both written as empty fields. All other strings are preserved exactly.
    """
    df.write.mode("overwrite").options(**_CSV_OPTIONS, emptyValue="", lineSep="\n").csv(
        path
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files with headers, inferring the schema if none is given. Only empty fields become null.

    The read fails if a header or value does not match the schema. String fields may span lines, so
    files with string columns are not splittable: store large tables of this kind as many files.
    Files with only numeric and date columns, such as sales, are split across tasks.
    """
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    multiline = parsed_schema is None or any(
        isinstance(field.dataType, StringType) for field in parsed_schema
    )
    options = {
        **_CSV_OPTIONS,
        "multiLine": multiline,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    df = spark.read.options(**options).csv(
        path, schema=schema, inferSchema=schema is None
    )
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {name: F.nullif(F.col(f"`{name}`"), F.lit("")) for name in string_cols}
    )


def read_csv_as_text(
    spark: SparkSession, path: str, header_names: Sequence[str]
) -> DataFrame:
    """Read CSV files with headers as string columns, adding the source file ``path``. Empty fields become null.

    Records with too few or too many fields are kept, with their raw text in ``malformed_text``. Spark
    detects them only when it parses all fields, so materialize the result before selecting columns.
    The read fails on a header mismatch.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in (*header_names, "malformed_text")]
    )
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "columnNameOfCorruptRecord": "malformed_text",
    }
    fields = [F.nullif(F.col(name), F.lit("")).alias(name) for name in header_names]
    df = spark.read.options(**options).csv(path, schema=schema)
    return df.select(
        F.col("_metadata.file_path").alias("path"), *fields, "malformed_text"
    )
