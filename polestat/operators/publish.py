"""Publishing: HTML fragments of site tables and the compilation, page splicing.

Pages are a (page, html) table; every edit is a column expression over it, so
all pages are rewritten in one pass and only changed pages are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polestat.functions import fmt
from polestat.functions.geo import wrap_180
from polestat.functions.text import html_escape, html_unescape, normalize_grade, slugify, strip_ws
from polestat.operators.joins import shuffled
from polestat.operators.linking import link_pages, null_safe_join
from polestat.operators.sites import SITE_COLUMNS, TEXT_COLUMNS

# Rows per partial fragment when a sheet's table is concatenated in two levels.
FRAGMENT_CHUNK_ROWS = 4096

SITE_SECTION_ID = "site-level-data"
SITE_HEADING = "<h2>Site-level data</h2>"

# Figure file names of a site sheet, under the figure folder of its slug.
FIGURE_ROOT = "../figures/site_level_examples/"
FIGURE_FILES = {"direction": "direction_stereonet.png", "globe": "vgp_globe.png", "psv": "deenen_psv.png"}
# Ids of the figure sections that are removed and re-added next to the data.
OUTDATED_FIGURE_IDS = ["site-level-direction-scatter", "site-level-vgp-distribution", "site-level-vgp-globe",
                       "site-level-psv-deenen", "site-level-psv-envelope"]
FIGURE_SECTION_IDS = [*OUTDATED_FIGURE_IDS, "site-level-figures"]


_HEADING = r"<h2>\s*Site-level data\s*</h2>"


def _card_content(levels: int) -> str:
    """What a card holds: anything but sections and, up to some levels, whole ``div`` elements."""
    inner = rf"|<div\b[^>]*+>{_card_content(levels - 1)}</div>" if levels else ""
    return rf"(?:[^<]++|<(?!/?(?:div|section)\b){inner})*+"


def _old_card(tag: str) -> str:
    """A card of one element that starts with the site heading, with the table in it."""
    return rf"<{tag}\b[^>]*>\s*{_HEADING}{_card_content(3)}</{tag}>"


# What an old page has in place of the section: the heading's card, or the heading with the paragraph below it.
OLD_HEADING = rf"\s*(?:{_old_card('section')}|{_old_card('div')}|{_HEADING}(?:\s*<p>[^<]*</p>)?)\s*"


def section_pattern(section_id: str) -> str:
    """First ``<section …id="ID"…>`` up to the nearest ``</section>``, any case, across lines."""
    return rf"""<section[^>]*id=(?:"{section_id}"|'{section_id}')[^>]*>.*?</section>"""


def _replace_first(html: F.Column, pattern: str, new_text: F.Column) -> tuple[F.Column, F.Column]:
    """(html with the first match replaced literally, whether a match existed)."""
    full = r"(?is)^(.*?)(" + pattern + r")(.*)$"
    found = html.rlike(r"(?is)" + pattern)
    pre = F.regexp_extract(html, full, 1)
    post = F.regexp_extract(html, full, 3)
    return F.when(found, F.concat(pre, new_text, post)).otherwise(html), found


def replace_section(pages: DataFrame, new_text: F.Column, section_id: str = SITE_SECTION_ID) -> DataFrame:
    """(page, replaced, html): the first matching section replaced by ``new_text``."""
    out, found = _replace_first(F.col("html"), section_pattern(section_id), new_text)
    return pages.select("page", found.alias("replaced"), out.alias("html"))


def stand_in_section(page: F.Column) -> F.Column:
    """Placeholder section text naming the page; carries '$1' and a backslash on purpose."""
    return F.concat(F.lit(f"<section id='{SITE_SECTION_ID}'>"), page, F.lit(" $1 \\0</section>"))


def changed_pages(old: DataFrame, new: DataFrame) -> DataFrame:
    """(page, old_length, new_length, html) for pages whose text differs."""
    o = old.select("page", F.col("html").alias("_old"))
    j = o.join(new.select("page", F.col("html").alias("_new")), "page")
    return (j.filter(~F.col("_old").eqNullSafe(F.col("_new")))
            .select("page", F.length("_old").cast("bigint").alias("old_length"),
                    F.length("_new").cast("bigint").alias("new_length"), F.col("_new").alias("html")))


def upsert_section(pages: DataFrame, new_section: F.Column, figures: F.Column | None = None,
                   with_action: bool = False) -> DataFrame:
    """Put ``new_section`` into every page and move the figure cards next to it.

    Order of tries: replace the existing section; else put it in place of a
    bare 'Site-level data' heading with its placeholder text; else insert
    before the last ``</main>``; else append. Old
    figure sections are removed with the blank lines around them, so running
    the edit twice gives the same page.
    """
    html = F.col("html")
    sec_pat = section_pattern(SITE_SECTION_ID)
    replaced, had_section = _replace_first(html, sec_pat, new_section)
    wrapped, has_heading = _replace_first(html, OLD_HEADING, F.concat(F.lit("\n"), new_section, F.lit("\n")))
    main_pat = r"(?is)^(.*)(</main>.*)$"
    has_main = html.rlike(r"(?i)</main>")
    inserted = F.concat(F.regexp_extract(html, main_pat, 1), new_section, F.lit("\n"),
                        F.regexp_extract(html, main_pat, 2))
    appended = F.concat(html, F.lit("\n"), new_section)
    body = (F.when(had_section, replaced).when(has_heading, wrapped)
            .when(has_main, inserted).otherwise(appended))
    action = (F.when(had_section, "replaced").when(has_heading, "wrapped")
              .when(has_main, "inserted").otherwise("appended"))
    if figures is not None:
        for fid in FIGURE_SECTION_IDS:
            body = F.regexp_replace(body, r"(?is)\s*" + section_pattern(fid), "")
        after, _ = _replace_first(body, sec_pat, F.concat(new_section, F.lit("\n"), figures))
        body = after
    if with_action:
        return pages.select("page", action.alias("action"), body.alias("html"))
    return pages.select("page", body.alias("html"))


def replace_figures(pages: DataFrame, new_figures: F.Column) -> DataFrame:
    """(page, n_removed, placed, html): outdated figure sections taken out, and ``new_figures`` put behind the site table.

    They go directly behind the first site-level section ("section"), else before the
    last ``</main>`` ("main"), else nowhere ("none"). All other text stays as it is, and
    a second run changes nothing if ``new_figures`` is itself one of the outdated sections.
    """
    outdated = "(?is)" + "|".join(section_pattern(i) for i in OUTDATED_FIGURE_IDS)
    site_section = "(?is)" + section_pattern(SITE_SECTION_ID)
    cut = pages.select("page", F.regexp_count("html", F.lit(outdated)).alias("n_removed"), F.regexp_replace("html", outdated, "").alias("html"))
    cut = cut.select("*", F.split("html", site_section, 2).alias("_parts"), F.regexp_substr("html", F.lit(site_section)).alias("_section"),
                     F.instr(F.reverse(F.translate("html", "MAIN", "main")), ">niam/<").alias("_from_end"))
    before_main = F.length("html") - F.col("_from_end") - len("</main>") + 1
    placed = F.when(F.size("_parts") > 1, "section").when(F.col("_from_end") > 0, "main").otherwise("none")
    html = (F.when(placed == "section", F.concat(F.col("_parts")[0], "_section", new_figures, F.get("_parts", F.lit(1))))
            .when(placed == "main", F.concat(F.substring("html", F.lit(1), before_main), new_figures,
                                             F.substring("html", before_main + 1, F.length("html"))))
            .otherwise(F.col("html")))
    return cut.select("page", "n_removed", placed.alias("placed"), html.alias("html"))


def figure_refs(cells: DataFrame) -> DataFrame:
    """Relative paths of the three figures of each sheet."""
    s = slugify("sheet")
    cols = {k: F.concat(F.lit(FIGURE_ROOT), s, F.lit("/" + v)) for k, v in FIGURE_FILES.items()}
    return cells.select("sheet").distinct().select("sheet", *[c.alias(k) for k, c in cols.items()])


def figure_cards(direction: F.Column, globe: F.Column, psv: F.Column) -> F.Column:
    """One figure section holding the three figure cards."""
    def card(title, path):
        return F.concat(F.lit(f"<div class=\"card\"><h3>{title}</h3><img src=\""), path, F.lit("\"></div>"))
    return F.concat_ws("\n", F.lit("<section class=\"card\" id=\"site-level-figures\">"),
                       card("Site directions", direction), card("Site VGPs", globe),
                       card("Paleosecular variation", psv), F.lit("</section>"))


def _cell_text(name: str) -> F.Column:
    v = F.col(name)
    t = v if name in TEXT_COLUMNS else fmt.sig6(v.cast("double"))
    return html_escape(t, "")


def concat_ordered(df: DataFrame, group: list[str], order: str, text: str, sep: str = "\n") -> DataFrame:
    """Join ``text`` per group in ``order``, in two levels so no single sort holds a huge group."""
    chunk = F.floor(F.col(order) / F.lit(FRAGMENT_CHUNK_ROWS))
    part = (df.groupBy(*group, chunk.alias("_chunk"))
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, text))),
                                          lambda s: s[text]), sep).alias("_part")))
    return (part.groupBy(*group)
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_chunk", "_part"))),
                                          lambda s: s["_part"]), sep).alias(text)))


def site_table_html(sites: DataFrame) -> DataFrame:
    """(sheet, n_rows, html): the HTML table of each sheet's canonical rows."""
    # Per-sheet column flags, joined back to the rows with a plain join: the
    # flags come out of a shuffle, so adaptive execution sees their measured
    # size and broadcasts them when small, and both branches share one
    # exchange of the site rows instead of computing them twice.
    shown = sites.groupBy("sheet").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.max(F.col(c).isNotNull().cast("int")).alias(f"_has_{c}") for c in SITE_COLUMNS])
    rows = sites.join(shown, "sheet")
    tds = [F.when(F.col(f"_has_{c}") == 1, F.concat(F.lit("<td>"), _cell_text(c), F.lit("</td>")))
           for c in SITE_COLUMNS]
    tr = F.concat_ws("\n", F.lit("<tr>"), *tds, F.lit("</tr>"))
    body = concat_ordered(rows.select("sheet", "row_idx", tr.alias("tr")), ["sheet"], "row_idx", "tr")
    ths = [F.when(F.col(f"_has_{c}") == 1, F.lit(f"<th>{c}</th>")) for c in SITE_COLUMNS]
    head = F.concat_ws("\n", F.lit('<div class="table-wrap">'), F.lit("<table>"), F.lit("<thead><tr>"),
                       *ths, F.lit("</tr></thead>"), F.lit("<tbody>"))
    tail = F.lit("</tbody>\n</table>\n</div>")
    return (shown.join(body, "sheet")
            .select("sheet", F.col("n_rows").cast("bigint"),
                    F.concat_ws("\n", head, F.col("tr"), tail).alias("html")))


def site_card(sheet: F.Column, table_html: F.Column) -> F.Column:
    """The site-level section of a page: a card naming the sheet around its table."""
    empty = F.lit("<p>No site-level rows found in this sheet.</p>")
    return F.concat(F.lit(f"<section class=\"card\" id=\"{SITE_SECTION_ID}\">\n{SITE_HEADING}\n<p>Sheet: "),
                    html_escape(sheet), F.lit("</p>\n"), F.coalesce(table_html, empty), F.lit("\n</section>"))


# --- compilation table -------------------------------------------------------

COMPILATION_TEXT_CELLS = ["terrane", "unit", "age_ma", "age_min", "age_max", "rating", "s_lat",
                          "s_long", "p_lat", "p_long", "a95", "reference"]
_DECIMALS = {"age_ma": 0, "age_min": 0, "age_max": 0, "s_lat": 2, "s_long": 2, "p_lat": 2, "p_long": 2,
             "a95": 1}


def grade_class(rating="rating") -> F.Column:
    g = F.upper(F.trim(F.col(rating)))
    return F.when(g.startswith("A"), "grade-a").when(g.startswith("B"), "grade-b").otherwise("grade-c")


def compilation_cells(poles: DataFrame) -> DataFrame:
    """Formatted, escaped cells of each pole (no page link, no order)."""
    cols = [F.col("master_row"), F.col("age_ma").alias("_age")]
    for c in COMPILATION_TEXT_CELLS:
        if c in _DECIMALS:
            cols.append(fmt.fixed_or_int(F.col(c), _DECIMALS[c]).alias(c))
        else:
            cols.append(html_escape(c, "").alias(c))
    cols.append(grade_class().alias("grade_class"))
    return poles.select(*cols)


def visible_text(cells: DataFrame) -> F.Column:
    """Text a reader sees in a compilation row: cells unescaped, joined by tab."""
    return F.concat_ws("\t", *[html_unescape(F.col(c)) for c in COMPILATION_TEXT_CELLS])


def compilation_header_html() -> str:
    """Header row of the compilation table, columns in the order of ``compilation_row_html``."""
    names = ["Terrane", "Unit", "Age (Ma)", "Age min", "Age max", "Grade", "Site lat", "Site lon",
             "Pole lat", "Pole lon", "A95", "Reference"]
    return "<thead><tr>" + "".join(f"<th>{n}</th>" for n in names) + "</tr></thead>"


def compilation_row_html(page: F.Column) -> F.Column:
    """One <tr> of the compilation table, the unit linked to its page when there is one."""
    unit = F.when(page != "", F.concat(F.lit("<a href=\"pole_assessments/"), page, F.lit("\">"),
                                       F.col("unit"), F.lit("</a>"))).otherwise(F.col("unit"))
    tds = [F.concat(F.lit("<td>"), unit if c == "unit" else F.col(c), F.lit("</td>"))
           for c in COMPILATION_TEXT_CELLS if c != "rating"]
    grade = F.concat(F.lit("<td class=\""), F.col("grade_class"), F.lit("\">"), F.col("rating"), F.lit("</td>"))
    return F.concat(F.lit("<tr>"), *tds[:5], grade, *tds[5:], F.lit("</tr>"))


# --- pages against the master table ------------------------------------------

_NUMBER = r"(-?\d+(?:\.\d+)?)"
# The line in which a page states its pole.
SUMMARY = rf"Age {_NUMBER} Ma; grade ([^;]*); pole {_NUMBER} / {_NUMBER}; A95 {_NUMBER}\."
SUMMARY_VALUES = ["age_ma", "rating", "p_lat", "p_long", "a95"]
# Pages print one decimal.
PRINTED_TOLERANCE = 0.05


def page_summaries(pages: DataFrame) -> DataFrame:
    """(page, has_summary, and the values of its first summary as texts)."""
    line = pages.select("page", F.regexp_substr("html", F.lit(SUMMARY)).alias("line"))
    return line.select("page", F.col("line").isNotNull().alias("has_summary"),
                       *(F.regexp_extract("line", SUMMARY, i).alias(f"page_{c}") for i, c in enumerate(SUMMARY_VALUES, 1)))


def stale_pages(poles: DataFrame, links: DataFrame, pages: DataFrame) -> DataFrame:
    """(master_row, page, has_summary, differs) for every linked pole and its page.

    ``differs`` names the values that the page states otherwise than the master
    row. A page shared by several poles is compared with each. Only the pages' summaries are joined, not their texts.
    """
    found = link_pages(links, pages).where("page is not null").select("pole_id", "unit", "page")
    linked = null_safe_join(links.select("master_row", "pole_id", "unit"), found, ["pole_id", "unit"]).where("page is not null")
    linked = linked.select("master_row", "page").distinct()

    def apart(column: str) -> F.Column:
        if column == "rating":
            return normalize_grade("rating") != normalize_grade("page_rating")
        apart = F.col(column) - F.col(f"page_{column}").try_cast("double")
        apart = F.abs(wrap_180(apart) if column == "p_long" else apart)
        return F.coalesce(apart > PRINTED_TOLERANCE + 1e-9, F.lit(True))

    differs = F.array_compact(F.array(*(F.when(F.col("has_summary") & apart(c), F.lit(c)) for c in SUMMARY_VALUES)))
    return (linked.join(shuffled(poles.select("master_row", *SUMMARY_VALUES)), "master_row").join(shuffled(page_summaries(pages)), "page")
            .select("master_row", "page", "has_summary", differs.alias("differs")))


# --- assessment texts --------------------------------------------------------

# Number and heading of each assessment section on a page; section 4 is the site table.
ASSESSMENT_SECTIONS = {
    "geological_context": (1, "Geological context"),
    "magnetization_components": (2, "Magnetization components"),
    "age_constraints": (3, "Age constraints"),
    "psv_variation": (5, "PSV variation"),
    "comparison_ab_poles": (6, "Comparison to A-/B-grade poles"),
    "comparison_younger_poles": (7, "Comparison to younger poles"),
}
NOT_ENTERED = "<p>Not yet entered.</p>"


def assessment_sections(links: DataFrame, notes: DataFrame) -> DataFrame:
    """(pole_id, section, heading, filled, body): the written assessment of every linked pole as page sections.

    Different texts of a section become one paragraph each, in code-point order. Sections without text say so.
    """
    sections = F.array(*(F.struct(F.lit(number).alias("section"), F.lit(heading).alias("heading")) for number, heading in ASSESSMENT_SECTIONS.values()))
    wanted = links.select("pole_id").dropna().distinct().select("pole_id", F.inline(sections))
    texts = F.array(*(F.struct(F.lit(number).alias("section"), strip_ws(column).alias("text")) for column, (number, _) in ASSESSMENT_SECTIONS.items()))
    written = notes.select("pole_id", F.inline(texts)).where("text != ''")
    paragraphs = F.transform(F.sort_array(F.collect_set("text")), lambda t: F.concat(F.lit("<p>"), html_escape(t), F.lit("</p>")))
    bodies = written.groupBy("pole_id", "section").agg(F.array_join(paragraphs, "\n").alias("body"))
    return wanted.join(bodies, ["pole_id", "section"], "left").select(
        "pole_id", "section", "heading", F.col("body").isNotNull().alias("filled"), F.coalesce("body", F.lit(NOT_ENTERED)).alias("body"))


# --- compilation table, line by line -----------------------------------------

COMPILATION_TABLE = {"Terrane": "terrane", "Unit": "unit", "Age Ma": "age_ma", "Age min": "age_min", "Age max": "age_max", "Rating": "rating",
                     "Site lon": "s_long", "Site lat": "s_lat", "Plon": "p_long", "Plat": "p_lat", "A95": "a95", "Reference": "reference"}


def compilation_lines(rows: DataFrame) -> DataFrame:
    """(terrane, pos, line) of each terrane's HTML table: a header line, one line per pole in order, and a count.

    ``rows`` holds the cells of ``compilation_cells`` with ``page``, the exact terrane as ``group`` and the
    place in it from 1 as ``pos``. No task holds a whole table.
    """
    def cell(column: str) -> F.Column:
        text = F.col(column)
        if column == "rating":
            text = F.concat(F.lit('<span class="badge '), "grade_class", F.lit('">'), text, F.lit("</span>"))
        if column == "unit":
            link = F.concat(F.lit('<a href="../pole_assessments/'), html_escape("page"), F.lit('">'), text, F.lit("</a>"))
            text = F.when(F.col("page") != "", link).otherwise(text)
        tag = {"unit": '<td class="unit">', "reference": '<td class="ref">'}.get(column, "<td>")
        return F.concat(F.lit(tag), text, F.lit("</td>"))

    head = "<table><thead><tr>" + "".join(f"<th>{name}</th>" for name in COMPILATION_TABLE) + "</tr></thead><tbody>"
    poles = rows.select(F.col("group").alias("terrane"), "pos", F.concat(F.lit("<tr>"), *map(cell, COMPILATION_TABLE.values()), F.lit("</tr>")).alias("line"))
    n = F.col("n").cast("string")
    foot = F.concat(F.lit('</tbody></table><p class="count">Showing '), n, F.lit(" of "), n, F.lit(" poles.</p>"))
    ends = F.array(F.struct(F.lit(0).cast("long").alias("pos"), F.lit(head).alias("line")), F.struct((F.col("n") + 1).alias("pos"), foot.alias("line")))
    return poles.unionByName(rows.groupBy(F.col("group").alias("terrane")).agg(F.count(F.lit(1)).alias("n")).select("terrane", F.inline(ends)))
