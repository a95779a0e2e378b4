"""Site-level sheets: header resolution and the canonical site table.

The workbook arrives in long form, one row per cell: (sheet, row_idx, col_pos,
header, value, loaded_at). All sheets are processed in one job; a sheet is a
column value, never a DataFrame of its own.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polestat.functions.text import is_blank, slugify, strip_ws, stripped_number

# Canonical site columns, in published order.
SITE_COLUMNS = ["site", "dir_dec", "dir_inc", "dir_k", "dir_alpha95", "dir_n_samples",
                "vgp_lat", "vgp_lon", "authors", "comment"]

# Header slugs that name each canonical site column.
SITE_ALIASES: dict[str, list[str]] = {
    "dir_dec": ["dec_ti", "dec", "d", "dir_dec_deg"],
    "dir_inc": ["inc_ti", "inc", "i", "dir_inc_deg"],
    "dir_n_samples": ["n", "dir_n", "n_samples"],
    "dir_k": ["k"],
    "dir_alpha95": ["a95", "alpha95", "dir_a95"],
    "vgp_lon": ["vgp_long", "vgp_lon", "p_long", "plon"],
    "vgp_lat": ["vgp_lat", "p_lat", "plat"],
    "authors": ["authors", "author", "reference", "source"],
    "comment": ["comment", "comments", "notes"],
    "site": ["site", "site_name", "locality"],
}

TEXT_COLUMNS = ["site", "authors", "comment"]
DOUBLE_COLUMNS = ["dir_dec", "dir_inc", "dir_k", "dir_alpha95", "vgp_lat", "vgp_lon"]

CANONICAL_SCHEMA = ("sheet string, row_idx bigint, site string, dir_dec double, dir_inc double, "
                    "dir_k double, dir_alpha95 double, dir_n_samples bigint, vgp_lat double, "
                    "vgp_lon double, authors string, comment string")


def canonical_name(header) -> F.Column:
    """Canonical site column named by a header, or null."""
    names = F.create_map(*(F.lit(x) for canon, aliases in SITE_ALIASES.items() for alias in aliases for x in (alias, canon)))
    # Most headers are an alias as they stand, which saves the regular expression.
    return F.coalesce(F.try_element_at(names, F.lower(header)), F.try_element_at(names, slugify(header)))


def resolve_site_headers(cells: DataFrame) -> DataFrame:
    """One row per distinct (sheet, col_pos, header) with its canonical column.

    ``used`` marks the column that supplies the canonical value: where several
    columns of a sheet map to one name, the smallest col_pos wins. The input is
    reduced to distinct columns first (map-side partial aggregation), so the
    window below runs on a table of sheets × columns, not on cells.
    """
    cols = cells.select("sheet", "col_pos", "header").distinct()
    cols = cols.withColumn("canonical", canonical_name("header"))
    w = Window.partitionBy("sheet", "canonical")
    first_pos = F.min("col_pos").over(w)
    return cols.withColumn(
        "used", F.col("canonical").isNotNull() & (F.col("col_pos") == first_pos)
    ).select("sheet", "col_pos", "header", "canonical", "used")


def unmapped_headers(cells: DataFrame) -> DataFrame:
    """Sheet-level report: columns whose header names no canonical column."""
    return (resolve_site_headers(cells).filter(F.col("canonical").isNull())
            .groupBy("sheet")
            .agg(F.sort_array(F.collect_set(F.struct("col_pos", "header"))).alias("unmapped"))
            .select("sheet", F.col("unmapped.header").alias("headers")))


def drop_empty_site_columns(cells: DataFrame) -> DataFrame:
    """Per sheet, columns dropped before canonical naming, with the reason.

    A column goes when its header is blank or 'Unnamed…', or when none of its
    cells in the sheet holds a non-blank value. Repeated cell rows do not
    matter: the result is an OR over cells.
    """
    per_col = cells.groupBy("sheet", "col_pos", "header").agg(
        F.max(F.when(~is_blank("value"), F.lit(1))).alias("has_value"))
    h = strip_ws(F.col("header"))
    blank_header = is_blank("header") | F.lower(h).startswith("unnamed")
    return (per_col.withColumn(
        "reason",
        F.when(blank_header, F.lit("blank header"))
        .when(F.col("has_value").isNull(), F.lit("no values")))
        .filter(F.col("reason").isNotNull())
        .select("sheet", "col_pos", "header", "reason"))


def canonical_site_rows(cells: DataFrame, columns: DataFrame | None = None) -> DataFrame:
    """All sheets to one canonical site table: one row per (sheet, row_idx).

    ``columns`` holds the distinct (sheet, col_pos, header) of whole sheets, for
    when ``cells`` are only some of their rows.

    Cells are pivoted by an aggregate on (sheet, row_idx), a row-level key, so
    one large sheet still spreads over all tasks. It takes each row's value from
    the row's first column of a canonical name, so no cell is joined to
    anything before it. Only then are the rows joined to the few sheets in which a
    name repeats: a row without a cell in the sheet's first column of that name has no
    value. Exact repeated cell rows collapse in the aggregate. Rows whose
    cells are all blank are dropped.
    """
    if columns is None:
        columns = cells.select("sheet", "col_pos", "header").distinct()
    c = cells.select("sheet", "row_idx", (-F.col("col_pos")).alias("_pos"), "value", strip_ws("value").alias("_stripped"),
                     canonical_name("header").alias("canonical"))
    c = c.select("sheet", "row_idx", "_pos", "canonical", F.when(F.col("_stripped") != "", F.lit(1)).alias("_nonblank"),
                 F.when(~F.col("canonical").isin(*TEXT_COLUMNS), stripped_number("_stripped")).alias("_num"),
                 F.when(F.col("canonical").isin(*TEXT_COLUMNS) & (F.col("value") != ""), F.col("value")).alias("_txt"))
    num = F.col("_num")
    values = {name: F.col("_txt") if name in TEXT_COLUMNS else num for name in SITE_COLUMNS}
    values["dir_n_samples"] = F.when(num == F.floor(num), num.try_cast("bigint"))
    # The greatest negative position is the first column.
    rows = c.groupBy("sheet", "row_idx").agg(F.max("_nonblank").alias("_any"), *(
        F.max(F.when(F.col("canonical") == name, F.struct("_pos", value.alias("value")))).alias(name) for name, value in values.items()))
    position = {name: F.when(F.col("canonical") == name, F.col("col_pos")) for name in SITE_COLUMNS}
    first = {name: F.min(position[name]).alias(f"_{name}") for name in SITE_COLUMNS}
    repeats = reduce(or_, (F.coalesce(F.min(p) < F.max(p), F.lit(False)) for p in position.values()))
    repeated = columns.withColumn("canonical", canonical_name("header")).groupBy("sheet").agg(*first.values(), repeats.alias("_repeats")).where("_repeats")
    rows = rows.where("_any is not null").join(repeated, "sheet", "left")
    return rows.select("sheet", "row_idx", *(
        F.when(F.col("_repeats").isNull() | (F.col(f"_{name}") == -F.col(name)["_pos"]), F.col(name)["value"]).alias(name) for name in SITE_COLUMNS))


def vgp_rows(sites: DataFrame) -> DataFrame:
    """Canonical rows with numeric VGP latitude and longitude."""
    return sites.filter(F.col("vgp_lat").isNotNull() & F.col("vgp_lon").isNotNull()
                        & ~F.isnan("vgp_lat") & ~F.isnan("vgp_lon"))


def direction_rows(sites: DataFrame) -> DataFrame:
    """Canonical rows with numeric declination and inclination."""
    return sites.filter(F.col("dir_dec").isNotNull() & F.col("dir_inc").isNotNull()
                        & ~F.isnan("dir_dec") & ~F.isnan("dir_inc"))


def comment_flags(sites: DataFrame) -> DataFrame:
    """Review flags read from site comments (case-insensitive word stems)."""
    low = F.lower(F.col("comment"))
    return (sites.filter(~is_blank("comment"))
            .select("sheet", "row_idx",
                    low.contains("accept").alias("accepted"),
                    low.contains("reject").alias("rejected"),
                    low.contains("digiti").alias("digitized"),
                    low.contains("invert").alias("inverted"),
                    low.contains("uncertain").alias("uncertain")))


def duplicate_sites(sites: DataFrame) -> DataFrame:
    """Sites listed on more than one row of a sheet, compared by slug.

    Aggregation key is (sheet, site slug), so a hot sheet spreads over its sites.
    """
    s = sites.filter(~is_blank("site")).withColumn("site_slug", slugify("site"))
    g = s.groupBy("sheet", "site_slug").agg(
        F.count_distinct("row_idx").alias("n"),
        F.sort_array(F.collect_set("row_idx")).alias("rows"))
    return g.filter(F.col("n") >= 2).select("sheet", "site_slug", "n", "rows")


def late_site_rows(cells: DataFrame, hours: float = 24.0) -> DataFrame:
    """Rows that arrived more than ``hours`` after the first row of their sheet."""
    rows = cells.groupBy("sheet", "row_idx").agg(F.min("loaded_at").alias("t"))
    starts = rows.groupBy("sheet").agg(F.min("t").alias("t0"))
    delay = F.timestamp_diff("MICROSECOND", F.col("t0"), F.col("t")) / 3.6e9
    return (rows.join(starts, "sheet")
            .select("sheet", "row_idx", delay.alias("delay_hours"))
            .filter(F.col("delay_hours") > hours))


def lost_site_columns(cells: DataFrame) -> DataFrame:
    """(header_slug, reason, canonical, n_sheets, n_values): data that the canonical site table leaves out, by header.

    A column is lost when its header is unknown, or when another column of the
    sheet already supplies its canonical column. Empty columns lose nothing.
    """
    values = cells.where(~is_blank("value")).select("sheet", "row_idx", "col_pos", "header", "value").distinct()
    filled = values.groupBy("sheet", "col_pos", "header").agg(F.count(F.lit(1)).alias("n_values"))
    column = ["sheet", "col_pos", "header"]
    lost = (resolve_site_headers(cells).where("not used").join(drop_empty_site_columns(cells), column, "left_anti").join(filled, column))
    reason = F.when(F.col("canonical").isNull(), "unknown header").otherwise("repeated column")
    return lost.groupBy(slugify("header").alias("header_slug"), reason.alias("reason")).agg(
        F.max("canonical").alias("canonical"), F.count_distinct("sheet").alias("n_sheets"), F.sum("n_values").alias("n_values"))
