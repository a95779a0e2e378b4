"""Publishing jobs: compilation rows and fragments, map markers, search, page refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polestat.functions import fmt
from polestat.functions.text import html_escape, slugify
from polestat.operators import linking as L
from polestat.operators import publish as PU
from polestat.operators import sites as S
from polestat.operators.joins import shuffled
from polestat.operators.poles import age_fraction_join
from polestat.operators.ranking import global_positions, positions_within
from polestat.sources.tables import read_table

# Default query of the compilation search box.
DEFAULT_SEARCH = "dyke"


def _poles(spark, base_dir):
    return read_table(spark, base_dir, "pole_master")


def _pages(spark, base_dir):
    return read_table(spark, base_dir, "pole_pages")


def compilation_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Formatted cells of each pole with its page link and its place in age order."""
    poles = _poles(spark, base_dir)
    cells = PU.compilation_cells(poles)
    links = L.link_pages_compilation(poles, _pages(spark, base_dir))
    ranked = global_positions(poles.select("master_row", "age_ma"),
                              [F.col("age_ma").asc_nulls_last(), F.col("master_row").asc()], out="sort_pos")
    j = cells.join(shuffled(links), "master_row").join(shuffled(ranked.select("master_row", "sort_pos")), "master_row")
    return j.select("master_row", "sort_pos", "terrane", "unit", "age_ma", "age_min", "age_max", "rating",
                    "grade_class", "s_lat", "s_long", "p_lat", "p_long", "a95", "reference", "page")


def compilation_fragment(spark: SparkSession, base_dir: str) -> DataFrame:
    """One HTML table fragment per terrane: rows in age order, with the row count."""
    rows = compilation_rows(spark, base_dir)
    tr = PU.compilation_row_html(F.col("page"))
    body = PU.concat_ordered(rows.select(F.coalesce("terrane", F.lit("")).alias("terrane"), "sort_pos",
                                         tr.alias("tr")), ["terrane"], "sort_pos", "tr")
    counts = rows.groupBy(F.coalesce("terrane", F.lit("")).alias("terrane")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    head = F.concat_ws("\n", F.lit('<div class="table-wrap">'), F.lit("<table class=\"compilation\">"),
                       F.lit(PU.compilation_header_html()), F.lit("<tbody>"))
    foot = F.concat(F.lit("</tbody>\n</table>\n</div>\n<p class=\"count\">"), F.col("n_rows").cast("string"),
                    F.lit(" poles</p>"))
    return counts.join(body, "terrane").select("terrane", "n_rows",
                                               F.concat_ws("\n", head, F.col("tr"), foot).alias("html"))


def compilation_fragment_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines of each terrane's compilation table in HTML."""
    poles = _poles(spark, base_dir)
    places = positions_within(poles.select("master_row", "age_ma", F.col("terrane").alias("group")), "group",
                              [F.col("age_ma").asc_nulls_last(), F.col("master_row").asc()]).select("master_row", "group", "pos")
    pages = L.link_pages_compilation(poles, _pages(spark, base_dir))
    return PU.compilation_lines(PU.compilation_cells(poles).join(shuffled(pages), "master_row").join(shuffled(places), "master_row"))


def publish_assessment_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written assessment of every linked pole as the numbered sections of its page."""
    return PU.assessment_sections(read_table(spark, base_dir, "sheet_links"), read_table(spark, base_dir, "assessment_notes"))


def write_compilation_fragments(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, object]:
    """Write the fragments as a (terrane, n_rows, html) table and return the row count per terrane."""
    path = f"{out_dir.rstrip('/')}/compilation_fragments"
    compilation_fragment(spark, base_dir).write.mode("overwrite").parquet(path)
    counts = {r["terrane"]: r["n_rows"] for r in spark.read.parquet(path).select("terrane", "n_rows").collect()}
    return {"path": path, "rows": counts}


def map_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marker records of the pole map."""
    poles = _poles(spark, base_dir).filter(F.col("s_lat").isNotNull() & F.col("s_long").isNotNull())
    links = L.link_pages_map(poles, _pages(spark, base_dir))
    blanks = F.regexp_replace(F.upper(F.coalesce(F.col("rating"), F.lit(""))), r"(?U)\s+", "")
    marker = (F.when(blanks.startswith("A"), "diamond").when(blanks.startswith("B"), "square")
              .otherwise("circle"))
    label = F.when(F.coalesce(F.trim("unit"), F.lit("")) == "", F.lit("Pole")).otherwise(F.col("unit"))
    m = poles.select(
        "master_row", label.alias("label"), "s_lat", "s_long", "age_ma",
        fmt.fixed_or_dash("age_ma", 0).alias("age_text"), fmt.fixed_or_dash("s_lat", 3).alias("s_lat_text"),
        fmt.fixed_or_dash("s_long", 3).alias("s_lon_text"), fmt.fixed_or_dash("p_lat", 2).alias("p_lat_text"),
        fmt.fixed_or_dash("p_long", 2).alias("p_lon_text"), fmt.fixed_or_dash("a95", 1).alias("a95_text"),
        marker.alias("marker"))
    m = age_fraction_join(m, "age_ma", "age_fraction")
    return m.join(shuffled(links), "master_row").select(
        "master_row", "label", "s_lat", "s_long", "age_text", "s_lat_text", "s_lon_text", "p_lat_text",
        "p_lon_text", "a95_text", "marker", "age_fraction", "page")


def search_rows(spark: SparkSession, base_dir: str, q: str = DEFAULT_SEARCH) -> DataFrame:
    """Compilation rows whose visible text contains ``q`` (any case), with shown and total counts."""
    cells = PU.compilation_cells(_poles(spark, base_dir))
    hit = F.lower(PU.visible_text(cells)).contains(q.lower())
    flagged = cells.select("master_row", hit.alias("_hit"))
    # Both counts are scalar subqueries: one value each, no join.
    shown = flagged.select(F.count_if("_hit")).scalar()
    total = flagged.select(F.count(F.lit(1))).scalar()
    return flagged.filter("_hit").select("master_row", shown.alias("shown"), total.alias("total"))


def replace_section(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page with its site-level section replaced by a stand-in text naming the page."""
    return PU.replace_section(_pages(spark, base_dir), PU.stand_in_section(F.col("page")))


def replace_figure_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page with its outdated figure sections replaced by one that names the page."""
    figures = F.concat(F.lit("<section id='site-level-vgp-globe'>"), "page", F.lit(" $1 \\1</section>"))
    return PU.replace_figures(_pages(spark, base_dir), figures)


def stale_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linked pages with the printed figures that no longer agree with the master table."""
    return PU.stale_pages(_poles(spark, base_dir), read_table(spark, base_dir, "sheet_links"), _pages(spark, base_dir))


def changed_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages whose text the section replacement changes, with old and new length."""
    pages = _pages(spark, base_dir)
    new = PU.replace_section(pages, PU.stand_in_section(F.col("page")))
    return PU.changed_pages(pages, new).select("page", "old_length", "new_length")


def write_changed_pages(pages: DataFrame, new_pages: DataFrame, out_dir: str) -> str:
    """Write only the pages whose text changed, as (page, html) Parquet under ``out_dir``."""
    path = f"{out_dir.rstrip('/')}/changed_pages"
    PU.changed_pages(pages, new_pages).select("page", "html").write.mode("overwrite").parquet(path)
    return path


def upsert_site_section(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page with a stand-in site section put in: replaced, around the old heading, or inserted."""
    pages = _pages(spark, base_dir)
    section = F.concat(F.lit(f"<section class=\"card\" id=\"{PU.SITE_SECTION_ID}\">\n{PU.SITE_HEADING}\n<p>"),
                       html_escape(F.col("page")), F.lit("</p>\n</section>"))
    return PU.upsert_section(pages, section, with_action=True)


def page_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per link row: its outcome and, for the link that owns its page, the regenerated page text.

    Link rows get a sheet (by slug) and a page (by substring of pole id or unit
    slug). When several links choose one page the one with the lowest
    master_row writes it; the others report 'page taken'. The site section of
    the page is the HTML table of the sheet's canonical rows, or a 'no rows'
    paragraph; the figure cards follow it.
    """
    links = read_table(spark, base_dir, "sheet_links")
    cells = read_table(spark, base_dir, "site_cells")
    pages = _pages(spark, base_dir)
    outcomes = L.link_outcomes(links, cells, pages)
    linked = outcomes.filter(F.col("outcome") == "linked")
    owner = linked.groupBy("page").agg(
        F.min(F.struct("master_row", "matched_sheet", "pole_id")).alias("o"))
    owner = owner.select("page", F.col("o.master_row").alias("_owner_row"),
                         F.col("o.matched_sheet").alias("_owner_sheet"), F.col("o.pole_id").alias("_owner_pole"))
    tables = PU.site_table_html(S.canonical_site_rows(cells)).select(
        F.col("sheet").alias("_owner_sheet"), F.col("html").alias("_table"))
    s = slugify("_owner_sheet")
    fig = PU.figure_cards(*[F.concat(F.lit(PU.FIGURE_ROOT), s, F.lit("/" + f)) for f in PU.FIGURE_FILES.values()])
    work = (pages.join(shuffled(owner), "page")
            .join(shuffled(tables), "_owner_sheet", "left")
            .withColumn("_section", PU.site_card(F.col("_owner_sheet"), F.col("_table")))
            .withColumn("_fig", fig))
    new = PU.upsert_section(work.select("page", "html", "_section", "_fig"), F.col("_section"), F.col("_fig"))
    compared = (new.join(shuffled(pages.select("page", F.col("html").alias("_old"))), "page")
                .join(shuffled(owner.select("page", "_owner_row", "_owner_sheet")), "page"))
    per_page = compared.select("page", "_owner_row", "_owner_sheet", "html",
                               (~F.col("html").eqNullSafe(F.col("_old"))).alias("changed"))
    j = outcomes.join(shuffled(per_page), "page", "left")
    is_owner = (F.col("outcome") == "linked") & (F.col("master_row") == F.col("_owner_row")) \
        & F.col("matched_sheet").eqNullSafe(F.col("_owner_sheet"))
    final = (F.when(F.col("outcome") != "linked", F.col("outcome"))
             .when(~is_owner, F.lit("page taken"))
             .when(F.col("changed"), F.lit("updated"))
             .otherwise(F.lit("no change")))
    return j.select("master_row", "pole_id", "sheet_name", "matched_sheet", "page", final.alias("outcome"),
                    F.when(is_owner, F.col("html")).alias("html"))


def refresh_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every link row when the site-level part of the linked pages is regenerated."""
    u = page_updates(spark, base_dir)
    return u.select("master_row", "pole_id", "sheet_name", "matched_sheet", "page", "outcome",
                    F.length("html").cast("bigint").alias("new_length"))


def write_refreshed_pages(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Regenerate linked pages; write the changed pages and the per-link report."""
    out = out_dir.rstrip("/")
    page_updates(spark, base_dir).write.mode("overwrite").parquet(f"{out}/_updates")
    u = spark.read.parquet(f"{out}/_updates")
    u.filter(F.col("outcome") == "updated").select("page", "html").dropDuplicates(["page"]).write.mode("overwrite").parquet(
        f"{out}/pages")
    u.drop("html").write.mode("overwrite").parquet(f"{out}/report")
    return {"pages": f"{out}/pages", "report": f"{out}/report"}
