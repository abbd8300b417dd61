"""Tables rebuilt from cells that a PDF extraction produced.

Cells arrive as ``(doc_id, page, row, col, text)``. Row order matters in these
tables, so every step carries explicit positions. Row windows are partitioned
by page, which bounds them by the page size; what must cross pages travels in
a frame of one row per page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierkit.session import materialize, release

PAGE = ["doc_id", "page"]


def is_blank(text: Column) -> Column:
    return text.isNull() | (text == "")


def cells_within(
    cells: DataFrame,
    pages: tuple[int, int] | None = None,
    rows: tuple[int, int] | None = None,
    columns: tuple[int, int] | None = None,
) -> DataFrame:
    """The cells of some pages and of an area on each page; every range includes both its ends.

    A document may hold other tables before, after or beside the wanted one. A
    range that is not given takes all.
    """
    for name, wanted in (("page", pages), ("row", rows), ("col", columns)):
        if wanted is not None:
            cells = cells.filter(F.col(name).between(*wanted))
    return cells


AREA_SCHEMA = (
    "layout string, table_name string, first_page int, last_page int, top double, left double, bottom double, right double"
)


def cells_in_areas(cells: DataFrame, areas: DataFrame) -> DataFrame:
    """The cells of each chosen table, where tables are set by page range and area per document layout.

    ``cells`` carries a ``layout`` besides ``doc_id, page, row, col, text``. ``areas`` has a row per table (see
    ``AREA_SCHEMA``): edges are percentages of the page, from its top and left; a page bound that is NULL is
    open. A cell belongs to an area that holds its middle, and to every such area where they overlap. Output:
    ``table_name`` and the columns of ``cells``, rows and columns numbered from the area's first one.

    A page is as large as its last row and column. Its size comes from a window over the page, so cells are
    dealt out once; the few areas are joined on the layout.
    """
    page = Window.partitionBy(*PAGE)
    place = lambda name: (F.col(name) + 0.5) * 100 / (F.max(name).over(page) + 1)
    scaled = cells.select("*", place("row").alias("__down"), place("col").alias("__across"))
    held = scaled.join(areas, "layout").filter(
        (F.col("page") >= F.coalesce("first_page", "page"))
        & (F.col("page") <= F.coalesce("last_page", "page"))
        & (F.col("__down") >= F.col("top")) & (F.col("__down") < F.col("bottom"))
        & (F.col("__across") >= F.col("left")) & (F.col("__across") < F.col("right"))
    )
    table = Window.partitionBy(*PAGE, "table_name")
    numbered = {name: (F.col(name) - F.min(name).over(table)).cast("int") for name in ("row", "col")}
    return held.withColumns(numbered).select("table_name", *cells.columns)


def cells_to_grid(cells: DataFrame, header_rows: int = 3) -> DataFrame:
    """Rows of each page with blank rows, blank columns and header rows dropped.

    A cell is blank when absent, NULL or empty. Per page, rows and columns
    whose cells are all blank are dropped and the remaining columns renumbered
    from 0; then the first ``header_rows`` remaining rows go. Output:
    ``doc_id, page, row`` (the original row number) and ``cells``, the texts of
    the remaining columns in order with blanks as NULL.
    """
    filled = cells.filter(~is_blank(F.col("text"))).select(*PAGE, "row", "col", "text")
    columns = filled.select(*PAGE, "col").distinct().withColumn(
        "new_col", F.dense_rank().over(Window.partitionBy(*PAGE).orderBy("col")) - 1
    )
    widths = columns.groupBy(*PAGE).agg(F.count(F.lit(1)).alias("width"))
    rows = filled.select(*PAGE, "row").distinct().withColumn(
        "rank", F.row_number().over(Window.partitionBy(*PAGE).orderBy("row"))
    ).filter(F.col("rank") > header_rows)
    placed = filled.join(columns, [*PAGE, "col"]).groupBy(*PAGE, "row").agg(
        F.map_from_entries(F.collect_list(F.struct("new_col", "text"))).alias("by_col")
    )
    grid = rows.join(placed, [*PAGE, "row"]).join(widths, PAGE)
    return grid.select(
        *PAGE,
        "row",
        F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda i: F.col("by_col")[i]).alias("cells"),
    )


def _pad(cells: Column, width: Column) -> Column:
    missing = F.greatest(width - F.size(cells), F.lit(0))
    return F.concat(cells, F.array_repeat(F.lit(None).cast("string"), missing))


def _absorb(cells: Column, following: Column) -> Column:
    """A sparse row joined with the next: its filled cells, the last one extended with the
    next row's first cell after a space, then the next row's other filled cells."""
    filled = F.filter(cells, lambda x: x.isNotNull())
    first_next = F.try_element_at(following, F.lit(1))
    rest = F.filter(
        F.slice(following, 2, F.greatest(F.size(following) - 1, F.lit(0))), lambda x: x.isNotNull()
    )
    last = F.try_element_at(filled, F.lit(-1))
    joined_last = F.when(first_next.isNull(), last).otherwise(F.concat_ws(" ", last, first_next))
    head = F.slice(filled, 1, F.greatest(F.size(filled) - 1, F.lit(0)))
    return F.when(
        F.size(filled) == 0, F.concat(F.filter(F.array(first_next), lambda x: x.isNotNull()), rest)
    ).otherwise(F.concat(head, F.array(joined_last), rest))


def _page_offsets(counts: DataFrame) -> DataFrame:
    """Rows before each page within its document, from one row per page."""
    before = Window.partitionBy("doc_id").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))


def stitch_pass(rows: DataFrame) -> DataFrame:
    """One left-to-right pass: each sparse row that is not itself absorbed absorbs the next row.

    ``rows`` holds ``doc_id, page, row``, ``cells`` and ``width``, ordered by
    page then row within a document. A row is sparse when more than half of the
    width's cells are blank. Scanning in order, a sparse row absorbs its
    successor exactly when it lies an odd number of rows after the latest dense
    row (or the start), so no loop is needed: a running maximum, ``lead`` and
    ``lag`` decide it. Row windows are partitioned by page; what crosses a page
    boundary (row offsets, the latest dense row so far, the next page's first
    row, whether the previous page's last row absorbs) comes from a small frame
    with one row per page. Rows are padded to the width afterwards.
    """
    in_page = Window.partitionBy(*PAGE).orderBy("row")
    running = in_page.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = F.size(F.filter("cells", lambda x: x.isNotNull()))
    blanks = F.greatest(F.size("cells"), F.col("width")) - filled
    local = rows.withColumns({
        "li": F.row_number().over(in_page) - 1,
        "sparse": blanks * 2 > F.col("width"),
        "following": F.lead("cells").over(in_page),
    })
    local = local.withColumn("local_dense", F.max(F.when(~F.col("sparse"), F.col("li"))).over(running))

    pages = local.groupBy(*PAGE).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(~F.col("sparse"), F.col("li"))).alias("page_dense"),
        F.max_by("cells", F.when(F.col("li") == 0, 1).otherwise(0)).alias("first_cells"),
        F.max_by("sparse", "li").alias("last_sparse"),
    )
    by_page = Window.partitionBy("doc_id").orderBy("page")
    before = by_page.rowsBetween(Window.unboundedPreceding, -1)
    pages = _page_offsets(pages).withColumns({
        "carry_dense": F.max(F.col("offset") + F.col("page_dense")).over(before),
        "next_first": F.lead("first_cells").over(by_page),
        "has_next_page": F.lead(F.lit(True)).over(by_page).isNotNull(),
    })
    last_pos = F.col("offset") + F.col("n") - 1
    dense_at_end = F.coalesce(F.col("offset") + F.col("page_dense"), F.col("carry_dense"), F.lit(-1))
    pages = pages.withColumn(
        "last_absorbs",
        F.col("last_sparse") & F.col("has_next_page") & (((last_pos - dense_at_end) % 2) == 1),
    )
    pages = pages.withColumn("prev_absorbs", F.coalesce(F.lag("last_absorbs").over(by_page), F.lit(False)))

    marked = local.join(
        pages.select(*PAGE, "n", "offset", "carry_dense", "next_first", "has_next_page", "prev_absorbs"), PAGE
    )
    is_last = F.col("li") == F.col("n") - 1
    marked = marked.withColumns({
        "pos": F.col("offset") + F.col("li"),
        "last_dense": F.coalesce(F.col("offset") + F.col("local_dense"), F.col("carry_dense"), F.lit(-1)),
        "following": F.when(is_last, F.col("next_first")).otherwise(F.col("following")),
        "has_next": ~is_last | F.col("has_next_page"),
    })
    marked = marked.withColumn(
        "absorbs", F.col("sparse") & F.col("has_next") & (((F.col("pos") - F.col("last_dense")) % 2) == 1)
    )
    marked = marked.withColumn(
        "absorbed",
        F.when(F.col("li") == 0, F.col("prev_absorbs")).otherwise(F.coalesce(F.lag("absorbs").over(in_page), F.lit(False))),
    )
    kept = marked.filter(~F.col("absorbed")).select(
        *PAGE, "row", "width",
        F.when(F.col("absorbs"), _absorb(F.col("cells"), F.col("following"))).otherwise(F.col("cells")).alias("cells"),
    )
    return kept.withColumn("cells", _pad(F.col("cells"), F.col("width")))


def stitch_split_rows(grid: DataFrame, passes: int = 2) -> DataFrame:
    """Joins rows an extraction split over several lines, in ``passes`` passes.

    ``grid`` holds ``doc_id, page, row, cells``; rows are ordered by page and
    row within a document, and rows of different documents never join. The
    width is the document's widest row. Output: ``doc_id``, ``row_no`` (1-based
    position after the passes) and ``cells``.

    Each pass windows by page and carries what crosses pages in a frame of one
    row per page, so a long document is never ordered in one task.
    """
    widths = grid.groupBy("doc_id").agg(F.max(F.size("cells")).alias("width"))
    rows = grid.join(widths, "doc_id").select(*PAGE, "row", "cells", "width")
    stored = []
    for _ in range(passes):
        # A pass reads its input twice (rows and page summary); storing each pass
        # keeps the plan from doubling, and the grid from being rebuilt, per pass.
        rows = materialize(stitch_pass(rows), "stitch_pass")
        stored.append(rows)
        if len(stored) > 1:
            release(stored[-2])
    counts = _page_offsets(rows.groupBy(*PAGE).agg(F.count(F.lit(1)).alias("n")))
    numbered = rows.withColumn("li", F.row_number().over(Window.partitionBy(*PAGE).orderBy("row")))
    numbered = numbered.join(counts.select(*PAGE, "offset"), PAGE)
    return numbered.select(
        "doc_id", (F.col("offset") + F.col("li")).cast("long").alias("row_no"), "cells"
    )


def split_clumped(text: Column) -> Column:
    """Parts of a cell holding several values: `` - `` closed up to ``-``, then split on single spaces.

    Repeated spaces leave empty parts.
    """
    return F.split(F.replace(text, F.lit(" - "), F.lit("-")), " ", -1)


def name_cells(rows: DataFrame, names: list[str], width: Column) -> tuple[DataFrame, DataFrame]:
    """Names the cells by position; returns (named rows, quarantined rows longer than ``width``).

    Shorter rows read NULL in the missing positions.
    """
    too_long = F.size("cells") > width
    named = rows.filter(~too_long).select(
        "*", *[F.try_element_at(F.col("cells"), F.lit(i + 1)).alias(n) for i, n in enumerate(names)]
    )
    return named, rows.filter(too_long)
