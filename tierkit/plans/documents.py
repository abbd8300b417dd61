"""Jobs that rebuild the vehicle-efficiency tables from cells extracted from PDF documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierkit.functions.numbers import parse_decimal_comma, zero_filled_integer
from tierkit.operators.grids import AREA_SCHEMA, cells_in_areas, cells_to_grid, name_cells, split_clumped, stitch_split_rows
from tierkit.operators.merge import create_table
from tierkit.session import new_work_dir
from tierkit.sinks.files import write_csv
from tierkit.sources.tables import read_table

# Column names of the efficiency tables, by position (24 in the current layout).
EFFICIENCY_COLUMNS = [
    "categoria", "marca", "modelo", "versao", "motor", "transmissao_velocidades", "ar_cond",
    "direcao_assistida", "propulsao", "combustivel", "poluentes_nmhc_g_km", "poluentes_co_g_km",
    "poluentes_nox_g_km", "poluentes_reducao_relativa", "efeito_estufa_etanol_co2_fossil_g_km",
    "efeito_estufa_gasolina_diesel_fossil_co2", "km_litro_etanol_cidade", "km_litro_etanol_estrada",
    "km_litro_gasolina_diesel_eletrico_cidade", "km_litro_gasolina_diesel_eletrico_estrada",
    "consumo_energetico_mj_km", "pbe_classificacao_relativa_categoria",
    "pbe_classificacao_absoluta_geral", "selo_conpet_eficiencia_energetica",
]
DECIMAL_COLUMNS = [
    "poluentes_nmhc_g_km", "poluentes_co_g_km", "poluentes_nox_g_km", "km_litro_etanol_cidade",
    "km_litro_etanol_estrada", "km_litro_gasolina_diesel_eletrico_cidade",
    "km_litro_gasolina_diesel_eletrico_estrada", "consumo_energetico_mj_km",
]
ZERO_FILLED_COLUMNS = ["efeito_estufa_etanol_co2_fossil_g_km", "efeito_estufa_gasolina_diesel_fossil_co2"]
# The 2021 layout lacks the last column.
LAYOUT_2021_WIDTH = 23


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "doc_cells")


def doc_cells_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table rows per page, with blank rows and columns and the three header rows dropped."""
    return cells_to_grid(_cells(spark, data_dir))


DOC_CELLS_TO_GRID_SQL = """
WITH f AS (SELECT doc_id, page, "row", col, text FROM doc_cells WHERE text IS NOT NULL AND text <> ''),
c AS (SELECT doc_id, page, col, dense_rank() OVER (PARTITION BY doc_id, page ORDER BY col) - 1 AS nc
      FROM (SELECT DISTINCT doc_id, page, col FROM f)),
w AS (SELECT doc_id, page, count(*) AS width FROM c GROUP BY ALL),
r AS (SELECT doc_id, page, "row" FROM (SELECT DISTINCT doc_id, page, "row" FROM f)
      QUALIFY row_number() OVER (PARTITION BY doc_id, page ORDER BY "row") > 3),
g AS (SELECT r.doc_id, r.page, r."row", w.width, s.i FROM r JOIN w USING (doc_id, page),
      LATERAL (SELECT unnest(range(w.width)) AS i) s)
SELECT g.doc_id, g.page, g."row", list(f.text ORDER BY g.i) AS cells
FROM g LEFT JOIN c ON c.doc_id = g.doc_id AND c.page = g.page AND c.nc = g.i
LEFT JOIN f ON f.doc_id = g.doc_id AND f.page = g.page AND f."row" = g."row" AND f.col = c.col
GROUP BY g.doc_id, g.page, g."row"
"""


def split_row_stitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows split over several lines joined back, in two passes."""
    return stitch_split_rows(cells_to_grid(_cells(spark, data_dir)))


def decimal_comma_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-NULL cell read as a decimal-comma number, and zero-filled as an integer."""
    cells = _cells(spark, data_dir).filter(F.col("text").isNotNull())
    num = parse_decimal_comma(F.col("text"))
    return cells.select(
        "doc_id", "page", "row", "col", "text", num.alias("num"), zero_filled_integer(num).alias("int_fill")
    )


DECIMAL_COMMA_PARSE_SQL = r"""
SELECT doc_id, page, "row", col, text, num, CAST(trunc(coalesce(num, 0)) AS BIGINT) AS int_fill
FROM (SELECT *, CASE WHEN regexp_matches(replace(text, ',', '.'), '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
                     THEN CAST(trim(replace(text, ',', '.')) AS DOUBLE) END AS num
      FROM doc_cells WHERE text IS NOT NULL)
"""


def split_clumped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells split into their run-together values, with the widest split per document column."""
    cells = _cells(spark, data_dir).filter(F.col("text").isNotNull())
    parts = cells.select("doc_id", "page", "row", "col", split_clumped(F.col("text")).alias("parts"))
    parts = parts.withColumn("n_parts", F.size("parts"))
    widest = parts.groupBy("doc_id", "col").agg(F.max("n_parts").alias("max_parts"))
    return parts.join(widest, ["doc_id", "col"]).select(
        "doc_id", "page", "row", "col", "parts", "n_parts", "max_parts"
    )


SPLIT_CLUMPED_COLUMNS_SQL = """
WITH p AS (SELECT doc_id, page, "row", col, string_split(replace(text, ' - ', '-'), ' ') AS parts
           FROM doc_cells WHERE text IS NOT NULL)
SELECT doc_id, page, "row", col, parts, len(parts)::INT AS n_parts,
       max(len(parts)) OVER (PARTITION BY doc_id, col)::INT AS max_parts
FROM p
"""


def type_efficiency_rows(stitched: DataFrame, doc_names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Names and types stitched rows; returns (typed table, quarantined rows).

    Cells are named by position; the 2021 layout has one column fewer. Decimal
    columns are read with a decimal comma, the two CO2 columns are zero-filled
    integers, and the year comes from the document name.
    """
    year = F.regexp_extract(F.col("doc_name"), r"tabela-eficiencia-(\d{4})", 1)
    rows = stitched.join(doc_names, "doc_id").withColumn(
        "year", F.when(year != "", year.cast("int"))
    )
    width = F.when(F.col("year") == 2021, F.lit(LAYOUT_2021_WIDTH)).otherwise(F.lit(len(EFFICIENCY_COLUMNS)))
    named, quarantined = name_cells(rows, EFFICIENCY_COLUMNS, width)
    typed = named.withColumns({c: parse_decimal_comma(F.col(c)) for c in DECIMAL_COLUMNS})
    typed = typed.withColumns(
        {c: zero_filled_integer(parse_decimal_comma(F.col(c))) for c in ZERO_FILLED_COLUMNS}
    )
    return typed.select(*EFFICIENCY_COLUMNS, "year", "doc_id", "row_no"), quarantined


def efficiency_tables_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuilds the efficiency tables: grid, stitch, name, type; reports counts and exports CSV.

    Writes below ``out_dir``: ``table`` (the typed rows, read back as the
    result), ``quarantine`` (rows longer than the layout), ``row_counts`` (rows
    per document and per categoria) and ``csv``.
    """
    out = out_dir or new_work_dir(spark, "efficiency_tables")
    cells = _cells(spark, data_dir)
    doc_names = cells.select("doc_id", "doc_name").distinct()
    typed, quarantined = type_efficiency_rows(stitch_split_rows(cells_to_grid(cells)), doc_names)
    create_table(typed, f"{out}/table")
    typed = spark.read.schema(typed.schema).parquet(f"{out}/table")
    create_table(quarantined.select("doc_id", "row_no", "cells"), f"{out}/quarantine")
    counts = typed.groupBy("doc_id", "categoria").agg(F.count(F.lit(1)).alias("n_rows"))
    per_doc = typed.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_rows"))
    create_table(
        counts.withColumn("level", F.lit("categoria")).unionByName(
            per_doc.withColumn("level", F.lit("document")), allowMissingColumns=True
        ),
        f"{out}/row_counts",
    )
    write_csv(typed, f"{out}/csv")
    return typed


def efficiency_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the rebuilt efficiency tables per document and per categoria, with document totals.

    ``level`` is ``document`` for a document's total (``categoria`` NULL) or
    ``categoria`` for one categoria within a document.
    """
    cells = _cells(spark, data_dir)
    doc_names = cells.select("doc_id", "doc_name").distinct()
    typed, _ = type_efficiency_rows(stitch_split_rows(cells_to_grid(cells)), doc_names)
    per_categoria = typed.groupBy("doc_id", "categoria").agg(F.count(F.lit(1)).alias("n_rows"))
    per_document = typed.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return per_categoria.select(F.lit("categoria").alias("level"), "doc_id", "categoria", "n_rows").unionByName(
        per_document.select(
            F.lit("document").alias("level"), "doc_id", F.lit(None).cast("string").alias("categoria"), "n_rows"
        )
    )


# The efficiency documents hold two tables side by side: what a vehicle is, in the first ten columns, and what was
# measured. The layout of 2021 has a column less, so its tables meet further to the right.
DOCUMENT_AREAS = [
    ("2021", "vehicles", 1, None, 0.0, 0.0, 100.0, 43.4),
    ("2021", "measurements", 1, None, 0.0, 43.4, 100.0, 100.0),
    ("2022", "vehicles", 1, None, 0.0, 0.0, 100.0, 41.6),
    ("2022", "measurements", 1, None, 0.0, 41.6, 100.0, 100.0),
]


def doc_table_areas(spark: SparkSession, data_dir: str, areas: Sequence[tuple] = tuple(DOCUMENT_AREAS)) -> DataFrame:
    """The tables chosen by page range and relative area of the page, with settings for each document layout.

    A document's layout is the year in its name. Output: a row per row of a table on a page, with the texts of
    its cells in order (blank ones NULL). Rows without any text are left out.
    """
    cells = _cells(spark, data_dir).withColumn("layout", F.regexp_extract("doc_name", r"(20\d\d)", 1))
    chosen = cells_in_areas(cells, spark.createDataFrame(list(areas), AREA_SCHEMA))
    text = F.when(F.col("text") != "", F.col("text"))
    rows = chosen.groupBy("doc_id", "layout", "table_name", "page", "row").agg(
        F.array_sort(F.collect_list(F.struct("col", text.alias("text")))).alias("cells")
    )
    filled = rows.withColumn("cells", F.col("cells.text"))
    return filled.filter(F.exists("cells", lambda cell: cell.isNotNull()))
