"""Command-line entry."""

from __future__ import annotations

import os
import tempfile

from salesmart.__main__ import main, report_names


def test_report_names_cover_the_reports():
    names = report_names()
    assert "target_attainment" in names and "stratified_sales_sample" in names
    assert "sql_model" not in names and "raw_table_schemas" not in names


def test_report_writes_parquet(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "attainment")
    assert main(["report", "target_attainment", "--tables", small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).distinct().count() >= 0
    assert spark.read.parquet(out).columns == ["produto", "receita_total", "meta_receita", "atingiu_meta"]
