"""Readers for the forum's CSV exports.

The export dialect: a header row, comma separators, fields holding a comma,
quote or line break are quoted and inner quotes doubled, empty fields are
nulls, times are ISO-8601. Columns bind by position: the reader declares the
header's names (so Spark does not warn about a mismatch) and renames them
afterwards. Parsing is permissive: a number or time that does not parse
becomes null and the row stays.

A quoted empty field (``""``) is an empty string and an unquoted empty field
is a null. Spark turns both into null by default, so quoted empties are read
as a marker character that never occurs in text and mapped back to ``""``.

A multi-line CSV file cannot be split, so each file is read by one task; large
exports should arrive as many files in a folder, which the readers accept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from forumlens import schemas

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "nullValue": "",
}

# Stands in for a quoted empty field while parsing (NUL never occurs in text).
EMPTY_MARKER = "\u0000"

OUR_NAMES = {
    "questions": ["id", "owner_id", "created_at", "closed_at", "score", "title", "body"],
    "answers": ["id", "owner_id", "created_at", "question_id", "score", "body"],
    "tags": ["question_id", "tag"],
}


def _header_schema(name: str) -> T.StructType:
    ours = schemas.RAW[name]
    return T.StructType([T.StructField(header, field.dataType, True)
                         for header, field in zip(schemas.CSV_HEADERS[name], ours.fields)])


def read_export_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one CSV export (``questions``, ``answers`` or ``tags``) with its declared schema."""
    if not path or not str(path).strip():
        raise ValueError(f"{name} path is empty")
    df = (spark.read.schema(_header_schema(name))
          .options(**CSV_OPTIONS)
          .option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false")
          .option("emptyValue", EMPTY_MARKER)
          .csv(path))
    restored = [F.when(F.col(c) == EMPTY_MARKER, F.lit("")).otherwise(F.col(c)).alias(c)
                if isinstance(df.schema[c].dataType, T.StringType) else F.col(c) for c in df.columns]
    return df.select(*restored).toDF(*OUR_NAMES[name])


def read_questions_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_export_csv(spark, path, "questions")


def read_answers_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_export_csv(spark, path, "answers")


def read_tags_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_export_csv(spark, path, "tags")


def read_exports(spark: SparkSession, questions: str, answers: str, tags: str,
                 fmt: str = "csv") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the three exports; ``fmt`` is ``"csv"`` or ``"parquet"``. Empty paths raise."""
    for what, path in (("questions", questions), ("answers", answers), ("tags", tags)):
        if not path or not str(path).strip():
            raise ValueError(f"{what} path is empty")
    if fmt == "csv":
        return (read_questions_csv(spark, questions), read_answers_csv(spark, answers),
                read_tags_csv(spark, tags))
    if fmt == "parquet":
        from forumlens.sources.tables import read_raw
        return (read_raw(spark, questions, "questions"), read_raw(spark, answers, "answers"),
                read_raw(spark, tags, "tags"))
    raise ValueError(f"unknown export format {fmt!r}")
