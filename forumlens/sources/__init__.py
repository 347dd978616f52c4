"""Readers and writers: CSV exports, Parquet tables and result views."""

from forumlens.sources.tables import (
    raw_path, read_forum_table, read_raw, read_table, register_results,
    write_curated, write_partitioned_by_tag, write_result,
)
from forumlens.sources.csv_export import read_answers_csv, read_questions_csv, read_tags_csv

__all__ = [
    "raw_path", "read_forum_table", "read_raw", "read_table", "register_results",
    "write_curated", "write_partitioned_by_tag", "write_result",
    "read_answers_csv", "read_questions_csv", "read_tags_csv",
]
