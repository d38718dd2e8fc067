import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from remanso.plans.lifecycle import run_table_lifecycle, insert_literals, select_ordered
from remanso.queries.catalog import (
    catalog_crawl_mixed_folders,
    catalog_discover_delivered_files,
)
from tests.support import (
    assert_rows,
    at,
    data_files,
    day,
    collect_rows,
    collect_sql_rows,
)


def write_files(root, files):
    for name, text in files.items():
        Path(root, name).parent.mkdir(parents=True, exist_ok=True)
        Path(root, name).write_text(text)


def test_discovery_catalogs_or_reports_every_visible_file(spark, retail_dir):
    visible_count_sql = "SELECT count(*) FROM arquivos_recebidos WHERE NOT regexp_matches(arquivo, '/[_.]') AND conteudo <> ''"
    discovered_df = catalog_discover_delivered_files(spark, retail_dir)
    assert collect_rows(discovered_df.select(F.sum("files"))) == collect_sql_rows(
        retail_dir, visible_count_sql
    )
    by_branch = discovered_df.filter(
        "table_name IS NOT NULL AND folder LIKE 'filiais/%'"
    ).groupBy("folder")
    dialects_df = by_branch.agg(
        *[F.max_by(column, "row_count") for column in ("delimiter", "encoding")]
    )
    assert_rows(
        dialects_df,
        [("filiais/norte/", ",", "UTF-8"), ("filiais/sul/", ";", "ISO-8859-1")],
    )


def test_discovered_tables_contain_all_exported_rows(spark, retail_dir):
    expected_sql = """
        SELECT 'parquet', 1, count(data_venda) FROM eventos_venda
        UNION ALL SELECT 'json', 1, count(*) FROM fila_mensagens
        UNION ALL SELECT 'csv', count(DISTINCT lower(replace(texto, '"', ''))) FILTER (linha = 1),
            count(*) FILTER (linha > 1 AND trim(texto) <> '') FROM linhas_csv"""
    counts_df = (
        catalog_crawl_mixed_folders(spark, retail_dir)
        .groupBy("format")
        .agg(F.count("*"), F.sum("row_count"))
    )
    assert collect_rows(counts_df) == collect_sql_rows(retail_dir, expected_sql)
