from pyspark.sql import functions as F

from oracle import assert_matches_sql
from tierkit.operators.grids import cells_to_grid, stitch_split_rows
from tierkit.plans import documents


def brute_stitch(rows, passes=2):
    """The stitch rule applied literally, row by row, to one document's rows."""
    width = max(len(r) for r in rows)
    for _ in range(passes):
        out, i = [], 0
        while i < len(rows):
            row = rows[i]
            blanks = max(len(row), width) - sum(x is not None for x in row)
            if blanks * 2 > width and i + 1 < len(rows):
                nxt = rows[i + 1]
                filled = [x for x in row if x is not None]
                first = nxt[0] if nxt else None
                if filled:
                    new = filled[:-1] + [filled[-1] if first is None else filled[-1] + " " + first]
                else:
                    new = [first] if first is not None else []
                new += [x for x in nxt[1:] if x is not None]
                out.append(new)
                i += 2
            else:
                out.append(row)
                i += 1
        rows = [r + [None] * (width - len(r)) for r in out]
    return rows


def _stitch(spark, docs, page_size=None):
    size = page_size or 10**9
    data = [(d, 1 + i // size, i % size, cells) for d, rows in docs.items() for i, cells in enumerate(rows)]
    grid = spark.createDataFrame(data, "doc_id long, page int, row int, cells array<string>")
    got = {}
    for r in stitch_split_rows(grid).orderBy("doc_id", "row_no").collect():
        got.setdefault(r.doc_id, []).append(list(r.cells))
    return got


def test_documented_stitch_example(spark):
    n = [None] * 6
    first = ["a", "b", "c", "d", "e"] + n
    second = ["f", "g", "h", "i"] + n + [None]
    dense = [str(i) for i in range(11)]
    got = _stitch(spark, {1: [first, second, dense]})
    assert got[1][0] == ["a", "b", "c", "d", "e f", "g", "h", "i"] + [None] * 3
    assert got[1] == brute_stitch([first, second, dense])


def test_stitch_matches_brute_force_on_patterns(spark):
    import itertools

    docs = {}
    for n, pattern in enumerate(itertools.product([0, 1], repeat=6)):
        rows = []
        for j, dense in enumerate(pattern):
            rows.append([f"{n}.{j}.{k}" for k in range(4)] if dense else [f"{n}.{j}", None, None, None])
        docs[n] = rows
    docs[999] = [[None, "x", None, None], ["y", None, None, None]]  # sparse rows led by blanks
    for page_size in (None, 1, 2, 3):  # page breaks anywhere must not change the result
        got = _stitch(spark, docs, page_size)
        for doc, rows in docs.items():
            assert got[doc] == brute_stitch(rows), (doc, page_size)


def test_grid_and_parsers_match_sql(spark, data_dir):
    assert_matches_sql(documents.doc_cells_to_grid(spark, data_dir), documents.DOC_CELLS_TO_GRID_SQL, data_dir)
    assert_matches_sql(documents.decimal_comma_parse(spark, data_dir), documents.DECIMAL_COMMA_PARSE_SQL, data_dir)
    assert_matches_sql(documents.split_clumped_columns(spark, data_dir),
                       documents.SPLIT_CLUMPED_COLUMNS_SQL, data_dir)


def test_stitch_on_document_cells_matches_brute_force(spark, data_dir):
    grid = cells_to_grid(spark.read.parquet(f"{data_dir}/doc_cells.parquet"))
    by_doc = {}
    for r in grid.orderBy("doc_id", "page", "row").collect():
        by_doc.setdefault(r.doc_id, []).append(list(r.cells))
    expected = {d: brute_stitch(rows) for d, rows in by_doc.items()}
    got = {}
    for r in documents.split_row_stitch(spark, data_dir).orderBy("doc_id", "row_no").collect():
        got.setdefault(r.doc_id, []).append(list(r.cells))
    assert got == expected


def test_efficiency_tables_are_typed_and_exported(spark, data_dir):
    out = documents.efficiency_tables_repair(spark, data_dir)
    stitched = documents.split_row_stitch(spark, data_dir)
    quarantined = stitched.filter(F.size("cells") > 24).count()
    assert out.count() + quarantined == stitched.count()
    assert out.schema["efeito_estufa_etanol_co2_fossil_g_km"].dataType.simpleString() == "bigint"
    assert out.filter(F.col("year").isNull()).count() == 0
    assert out.filter(F.col("efeito_estufa_etanol_co2_fossil_g_km").isNull()).count() == 0


def test_cells_within_takes_pages_and_an_area(spark):
    from tierkit.operators.grids import cells_within

    cells = spark.range(4 * 3 * 3).selectExpr(
        "1 AS doc_id", "int(id / 9) + 1 AS page", "int(id / 3) % 3 AS row", "int(id % 3) AS col", "'x' AS text")
    some = cells_within(cells, pages=(2, 3), rows=(1, 2), columns=(0, 0))
    assert sorted((r.page, r.row, r.col) for r in some.collect()) == [(2, 1, 0), (2, 2, 0), (3, 1, 0), (3, 2, 0)]
    assert cells_within(cells).count() == 36


def test_tables_are_chosen_by_area_and_layout(spark):
    from tierkit.operators.grids import AREA_SCHEMA, cells_in_areas

    # made-up pages of 10 rows and 4 columns; the second layout has its table in the lower right quarter
    rows = [(doc, layout, page, row, col, f"{row}.{col}") for doc, layout in ((1, "a"), (2, "b"), (3, "c")) for page in (1, 2)
            for row in range(10) for col in range(4)]
    cells = spark.createDataFrame(rows, "doc_id long, layout string, page int, row int, col int, text string")
    areas = spark.createDataFrame([
        ("a", "left", None, 1, 0.0, 0.0, 100.0, 50.0), ("a", "top", 2, None, 0.0, 0.0, 20.0, 100.0),
        ("b", "corner", None, None, 50.0, 50.0, 100.0, 100.0),
    ], AREA_SCHEMA)
    found = {}
    for r in cells_in_areas(cells, areas).collect():
        found.setdefault((r.doc_id, r.table_name, r.page), {})[r.row, r.col] = r.text
    grid = lambda down, across, first: {(i, j): f"{i + first[0]}.{j + first[1]}" for i in range(down) for j in range(across)}
    assert found == {
        (1, "left", 1): grid(10, 2, (0, 0)), (1, "top", 2): grid(2, 4, (0, 0)),
        (2, "corner", 1): grid(5, 2, (5, 2)), (2, "corner", 2): grid(5, 2, (5, 2)),
    }


def test_both_tables_of_every_page_are_found(spark, data_dir):
    found = documents.doc_table_areas(spark, data_dir)
    pages = spark.read.parquet(f"{data_dir}/doc_cells.parquet").select("doc_id", "page").distinct().count()
    assert found.select("doc_id", "page", "table_name").distinct().count() == 2 * pages
    assert found.filter("cells[0] = 'Categoria'").select("table_name").distinct().collect() == [("vehicles",)]
