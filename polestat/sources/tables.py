"""Readers for the compilation's tables, stored as one Parquet file or folder each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column lists of the input tables, in stored order.
COLUMNS: dict[str, list[str]] = {
    "pole_master": ["master_row", "terrane", "unit", "age_ma", "age_min", "age_max", "rating",
                    "s_long", "s_lat", "p_long", "p_lat", "a95", "reference"],
    "source_grid": ["sheet", "row_idx", "cells"],
    "site_cells": ["sheet", "row_idx", "col_pos", "header", "value", "loaded_at"],
    "sheet_links": ["master_row", "pole_id", "unit", "age_ma", "rating", "reference", "sheet_name",
                    "sheet_rows", "match_status", "note"],
    "assessment_notes": ["pole_id", "unit", "geological_context", "magnetization_components",
                         "age_constraints", "psv_variation", "comparison_ab_poles",
                         "comparison_younger_poles", "assessment_status", "updated_by",
                         "date_updated", "notes"],
    "attention_items": ["unit", "issue", "action_needed", "responsible", "status", "initials",
                        "date_updated", "note"],
    "site_exclusions": ["sheet", "site", "reason"],
    "pole_alternates": ["unit", "source", "p_long", "p_lat", "a95"],
    "pole_pages": ["page", "html"],
    "terrane_refs": ["terrane", "ref_lat", "ref_lon"],
}

SITE_CELLS_DDL = ("sheet string, row_idx bigint, col_pos int, header string, value string, "
                  "loaded_at timestamp")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the compilation from ``base_dir``."""
    df = spark.read.parquet(table_path(base_dir, name))
    cols = COLUMNS.get(name)
    return df.select(*cols) if cols else df


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).pole_master``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in COLUMNS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
