"""CSV exchange files.

Spark writes a CSV "file" as a folder of part files, one per task, so an
export never funnels through a single task.  Fields with commas, quotes or
newlines are quoted with doubled quotes, which is what spreadsheet tools
and most loaders expect; reading back needs ``multiLine`` only when fields
hold newlines (a multi-line file cannot be split across tasks, so it is
opt-in).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` with a header row, columns in frame order and texts as they are."""
    (df.write.mode(mode).option("header", True).option("escape", '"').option("quote", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multi_line: bool = False) -> DataFrame:
    """Read a headered CSV.

    With ``schema`` the columns are typed by the schema; Spark binds an
    explicit schema by position, so the header is checked against the
    schema's names first and a mismatch raises instead of shifting columns.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("quote", '"')
              .option("multiLine", multi_line))
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    header = reader.csv(path).columns
    if list(header) != [f.name for f in schema.fields]:
        raise ValueError(f"CSV header {header} does not match schema {[f.name for f in schema.fields]}")
    return reader.schema(schema).option("enforceSchema", False).csv(path)


# Text that CSV exports use for a missing value, treated as NULL on read.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def snake_case(header: str) -> str:
    """Export header to column name: 'Geo Type Name' -> 'geo_type_name', 'y-2010' -> 'y_2010'."""
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")


def read_export_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False,
                    na_tokens: tuple[str, ...] = NA_TOKENS, required: Sequence[str] | None = None,
                    keep_order: bool = False) -> DataFrame:
    """Read a raw CSV export into the declared schema.

    Every field is read as text; headers are matched to the schema by their
    snake_case name, not by position, so reordered or extra export columns
    are fine.  A missing one raises if it is ``required`` (default: all of
    them) and is NULL otherwise.  The NA spellings become NULL (a CSV
    reader accepts one null token only), and each column is then cast to its
    declared type, failing on malformed values.

    With ``keep_order``, rows also have ``file_name`` and ``file_line``, by which
    they sort as in the export (``multi_line`` only, as then no file is split).
    """
    text = (spark.read.option("header", True).option("escape", '"').option("quote", '"')
            .option("multiLine", multi_line).csv(path))
    by_name = {snake_case(h): h for h in text.columns}
    missing = [name for name in (schema.names if required is None else required) if name not in by_name]
    if missing:
        raise ValueError(f"export at {path} lacks columns {missing}; has {text.columns}")
    cols = []
    for field in schema.fields:
        if field.name not in by_name:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        raw = F.col(f"`{by_name[field.name]}`")
        value = F.when(~raw.isin(list(na_tokens)), raw)
        cols.append(value.cast(field.dataType).alias(field.name))
    if keep_order:
        cols += [F.col("_metadata.file_path").alias("file_name"), F.monotonically_increasing_id().alias("file_line")]
    return text.select(*cols)
