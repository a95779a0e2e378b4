"""Entity linking: link rows ↔ site sheets, poles ↔ published pages.

Sheet links are equi-joins on normalised names. Page links are containment
joins (a slug inside a page name), done by exact n-gram blocking in
``joins``; the first page by name wins, made explicit with
``min`` aggregates rather than input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polestat.functions.text import clean_text, is_blank, simple_slug, slugify
from polestat.operators.joins import contains_join, shuffled, texts_containing

# Slug values that stand for a missing key.
EMPTY_SLUGS = ["", "nan"]

# Minimum token length used by the two-token page fallback.
TOKEN_MIN_LENGTH = 4

# Workbooks cut sheet names at this length.
SHEET_NAME_LENGTH = 31


def page_stems(pages: DataFrame) -> DataFrame:
    """(page, stem): file name without a final '.html'."""
    return pages.select("page", F.regexp_replace("page", r"\.html$", "").alias("stem"))


def sheet_slugs(cells: DataFrame) -> DataFrame:
    """(slug, sheet): one sheet per slug (the smallest name when several share it)."""
    return (cells.select("sheet").distinct()
            .groupBy(slugify("sheet").alias("slug")).agg(F.min("sheet").alias("sheet")))


def all_sheet_slugs(cells: DataFrame) -> DataFrame:
    """(slug, sheet) for every distinct sheet."""
    return cells.select("sheet").distinct().select(slugify("sheet").alias("slug"), "sheet")


def link_sheets(links: DataFrame, cells: DataFrame) -> DataFrame:
    """Each link row with outcome 'no sheet' / 'sheet not in workbook' / 'matched'."""
    sl = sheet_slugs(cells).withColumnRenamed("sheet", "matched_sheet")
    l = links.withColumn("_key", slugify("sheet_name"))
    j = l.join(sl, l["_key"] == sl["slug"], "left")
    outcome = (F.when(is_blank("sheet_name"), "no sheet")
               .when(F.col("matched_sheet").isNull(), "sheet not in workbook")
               .otherwise("matched"))
    return j.select("master_row", "pole_id", "sheet_name", outcome.alias("outcome"),
                    F.when(~is_blank("sheet_name"), F.col("matched_sheet")).alias("matched_sheet"))


def link_sheets_exact(links: DataFrame, cells: DataFrame) -> DataFrame:
    """Each link row, ``found`` when its sheet name is byte for byte a sheet."""
    sheets = cells.select(F.col("sheet").alias("_sheet")).distinct()
    j = links.join(sheets, links["sheet_name"] == sheets["_sheet"], "left")
    return j.select("master_row", "sheet_name", F.col("_sheet").isNotNull().alias("found"))


def matched_link_sheets(links: DataFrame, cells: DataFrame) -> DataFrame:
    """(link columns…, sheet) for every sheet whose slug equals the link's key."""
    sl = all_sheet_slugs(cells)
    l = links.filter(~is_blank("sheet_name")).withColumn("_key", slugify("sheet_name"))
    return l.join(sl, l["_key"] == sl["slug"]).drop("_key", "slug")


def links_or_all_sheets(links: DataFrame, cells: DataFrame) -> DataFrame:
    """The work list: distinct (pole_id, sheet_name) of the links, or every sheet."""
    if links.limit(1).count() > 0:
        l = links.filter(~is_blank("sheet_name"))
        return l.select(F.coalesce("pole_id", "sheet_name").alias("pole_id"), "sheet_name").distinct()
    s = cells.select("sheet").distinct()
    return s.select(F.col("sheet").alias("pole_id"), F.col("sheet").alias("sheet_name"))


def site_rows_for_pole(links: DataFrame, cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Canonical site rows of each linked pole via every sheet its link matches."""
    m = matched_link_sheets(links, cells).select("master_row", "sheet").distinct()
    return (sites.join(m, "sheet")
            .select("master_row", "sheet", "row_idx", "dir_dec", "dir_inc", "vgp_lat", "vgp_lon"))


def _first_page(targets: DataFrame, key: list[str], pages: DataFrame) -> DataFrame:
    """For targets (key…, target_no, need): the first target with a hit and its first page.

    A page is hit when its name holds every string of ``need``. An empty string
    matches every page, as a substring test does. Poles of one name share its search.
    """
    blank = F.col("need") == F.array(F.lit(""))
    found = texts_containing(targets.where(~blank), page_stems(pages), "need", "page", "stem").groupBy("need").agg(F.min("page").alias("page"))
    hits = targets.where(~blank).join(shuffled(found), "need").select(*key, "target_no", "page")
    # Blank targets take the first page name of all, a scalar subquery (no join).
    first_any = pages.select(F.min("page")).scalar()
    hits_empty = targets.where(blank).select(*key, "target_no", first_any.alias("page")).filter(F.col("page").isNotNull())
    all_hits = hits.unionByName(hits_empty)
    best = all_hits.groupBy(*key).agg(F.min(F.struct("target_no", "page")).alias("b"))
    return best.select(*key, F.col("b.target_no").alias("target_no"), F.col("b.page").alias("page"))


def null_safe_join(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Left join, by shuffle, on key columns in which null equals null."""
    cond = None
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in key],
                     *[c for c in right.columns if c not in key])
    for k in key:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(shuffled(r), cond, "left").drop(*[f"_r_{k}" for k in key])


def link_pages(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Page of each distinct (pole_id, unit): slug(pole_id) first, then slug(unit)."""
    keys = links.select("pole_id", "unit").distinct()
    t = keys.select("pole_id", "unit", F.explode(F.array(
        F.struct(F.lit(1).alias("target_no"), slugify("pole_id").alias("target")),
        F.struct(F.lit(2).alias("target_no"), slugify("unit").alias("target")))).alias("t"))
    t = t.select("pole_id", "unit", "t.*").filter(~F.col("target").isin(*EMPTY_SLUGS)).withColumn("need", F.array("target"))
    best = _first_page(t, ["pole_id", "unit"], pages)
    return null_safe_join(keys, best, ["pole_id", "unit"]).select(
        "pole_id", "unit", "page", F.col("target_no").cast("int"))


def unique_page_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """(pole_id, n_pages, status, page): a page only where pole and page have no other match.

    A pole's candidates are the pages whose name holds its id's slug, or, without any, the slug of one
    of its units. ``status`` is "no page", "several pages", "shared page" (its only candidate is one of
    another pole too) or "linked".
    """
    poles = links.where("pole_id is not null").select("pole_id", "unit").distinct()
    wanted = poles.select("pole_id", F.explode(F.array(
        F.struct(F.lit(1).alias("target_no"), slugify("pole_id").alias("target")),
        F.struct(F.lit(2).alias("target_no"), slugify("unit").alias("target")))).alias("t")).select("pole_id", "t.*").distinct()
    wanted = wanted.where(~F.col("target").isin(*EMPTY_SLUGS)).withColumn("_need", F.array("target"))
    hits = contains_join(wanted, page_stems(pages), ["pole_id", "target_no", "target"], "_need", "page", "stem")
    # By id if that finds any page, else by unit.
    first = hits.groupBy("pole_id").agg(F.min("target_no").alias("target_no"))
    candidates = hits.join(first, ["pole_id", "target_no"]).select("pole_id", "page").distinct()
    shared = candidates.groupBy("page").agg((F.count("*") > 1).alias("shared"))
    found = candidates.join(shared, "page").groupBy("pole_id").agg(F.count("*").alias("n"), F.min("page").alias("only"), F.max("shared").alias("shared"))
    n = F.coalesce("n", F.lit(0))
    status = F.when(n == 0, "no page").when(n > 1, "several pages").when(F.col("shared"), "shared page").otherwise("linked")
    return (poles.select("pole_id").distinct().join(found, "pole_id", "left")
            .select("pole_id", n.cast("bigint").alias("n_pages"), status.alias("status"), F.when(status == "linked", F.col("only")).alias("page")))


def link_pages_map(poles: DataFrame, pages: DataFrame) -> DataFrame:
    """Page of each master pole by its unit slug, then the simplified slug; '' if none."""
    s = slugify("unit")
    t = poles.select("master_row", F.explode(F.array(
        F.struct(F.lit(1).alias("target_no"), s.alias("target")),
        F.struct(F.lit(2).alias("target_no"), simple_slug(s).alias("target")))).alias("t"))
    t = t.select("master_row", "t.*").filter(F.col("target") != "").withColumn("need", F.array("target"))
    best = _first_page(t, ["master_row"], pages)
    return (poles.select("master_row").join(shuffled(best), "master_row", "left")
            .select("master_row", F.coalesce("page", F.lit("")).alias("page")))


def link_pages_compilation(poles: DataFrame, pages: DataFrame) -> DataFrame:
    """Page of each master pole by unit slug, else by its first two long tokens; '' if none."""
    s = slugify("unit")
    tokens = F.slice(F.filter(F.split(s, "_"), lambda x: F.length(x) >= TOKEN_MIN_LENGTH), 1, 2)
    targets = poles.select("master_row", F.inline(F.array(
        F.struct(F.lit(1).alias("target_no"), F.array(s).alias("need")),
        F.struct(F.lit(2).alias("target_no"), F.when(F.size(tokens) == 2, tokens).alias("need"))))).where("need is not null")
    found = _first_page(targets, ["master_row"], pages).select("master_row", "page")
    return (poles.select("master_row").join(shuffled(found), "master_row", "left")
            .select("master_row", F.coalesce("page", F.lit("")).alias("page")))


def link_outcomes(links: DataFrame, cells: DataFrame, pages: DataFrame) -> DataFrame:
    """Each link row with its publishing outcome: sheet, then page, else 'linked'."""
    lp = link_pages(links, pages).select("pole_id", "unit", F.col("page").alias("_page"))
    l = links.select("master_row", "pole_id", "unit", "sheet_name")
    key = slugify("sheet_name")
    sl = sheet_slugs(cells).withColumnRenamed("sheet", "matched_sheet")
    j = l.join(sl, key == sl["slug"], "left")
    j = null_safe_join(j, lp, ["pole_id", "unit"])
    outcome = (F.when(is_blank("sheet_name"), "no sheet")
               .when(F.col("matched_sheet").isNull(), "sheet not in workbook")
               .when(F.col("_page").isNull(), "no page")
               .otherwise("linked"))
    return j.select("master_row", "pole_id", "unit", "sheet_name", "matched_sheet",
                    F.col("_page").alias("page"), outcome.alias("outcome"))


def link_outcome_counts(links: DataFrame, cells: DataFrame, pages: DataFrame) -> DataFrame:
    return link_outcomes(links, cells, pages).groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))


def slug_words(slug) -> F.Column:
    """The distinct words of a slug; none for an empty one."""
    return F.array_distinct(F.filter(F.split(slug, "_"), lambda w: w != ""))


def similar_slugs(left: DataFrame, right: DataFrame) -> DataFrame:
    """(left, right, score) for slugs that share at least half of the words that either has.

    ``left`` and ``right`` hold distinct slugs in a column of that name. Two such slugs
    have one of their rarer words in common: of n words, the int(n / 2) + 1 rarest are enough. Only slugs
    that share one of those are compared, so a word in every name brings no pairs.
    """
    def words(df: DataFrame, side: str) -> DataFrame:
        return df.select(side, F.explode(slug_words(side)).alias("word"))

    counts = words(left, "left").select("word").unionAll(words(right, "right").select("word")).groupBy("word").agg(F.count("*").alias("n"))

    def by_rare_word(df: DataFrame, side: str) -> DataFrame:
        ranked = words(df, side).join(counts, "word").groupBy(side).agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked"))
        rarest = F.slice("ranked", F.lit(1), F.floor(F.size("ranked") / 2).cast("int") + 1)
        return ranked.select(side, F.explode(rarest["word"]).alias("word"))

    pairs = by_rare_word(left, "left").join(by_rare_word(right, "right"), "word").select("left", "right").distinct()
    a, b = slug_words("left"), slug_words("right")
    return pairs.withColumn("score", F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))).where("score >= 0.5")


def draft_sheet_links(poles: DataFrame, cells: DataFrame, sites: DataFrame) -> DataFrame:
    """(master_row, sheet, score, match_status, sheet_rows): for each pole the sheet whose name fits its unit best.

    A sheet of the same slug comes first, then the one that shares the most words,
    then the one that names more of the pole's reference, then the first by name.
    """
    sheets = sheet_slugs(cells)
    named = poles.select("master_row", slugify(F.substring(clean_text("unit"), 1, SHEET_NAME_LENGTH)).alias("left"),
                         slug_words(slugify("reference")).alias("cited"))
    units, names = named.select("left").distinct(), sheets.select(F.col("slug").alias("right"))
    # No other name fits a unit better than its own, so only units without a sheet of their name are compared by words.
    same = units.where("left <> ''").join(names, F.col("left") == F.col("right")).withColumn("score", F.lit(1.0))
    similar = same.unionByName(similar_slugs(units.join(same.select("left"), "left", "left_anti"), names))
    # All but the reference is decided once for each unit name.
    fit = F.struct((F.col("left") == F.col("right")).alias("same"), "score")
    best = similar.groupBy("left").agg(F.max(fit).alias("fit"))
    similar = similar.join(best, "left").where(fit == F.col("fit")).select("left", "right", "fit")
    cited = F.size(F.array_intersect(slug_words("right"), "cited"))
    found = (named.join(similar, "left").join(sheets, F.col("right") == F.col("slug"))
             .groupBy("master_row").agg(F.min(F.struct((-cited).alias("uncited"), "sheet", "fit")).alias("best"))
             .select("master_row", "best.sheet", "best.fit.*"))
    rows = sites.groupBy("sheet").agg(F.count("*").alias("n"))
    drafted = poles.select("master_row").join(found.join(rows, "sheet", "left"), "master_row", "left")
    sheet_rows = F.when(F.col("sheet").isNotNull(), F.coalesce("n", F.lit(0)))
    status = (F.when(F.col("sheet").isNull(), "missing").when(~F.col("same"), "uncertain")
              .when(sheet_rows == 0, "exact_empty").otherwise("exact"))
    return drafted.select("master_row", "sheet", "score", status.alias("match_status"), sheet_rows.cast("bigint").alias("sheet_rows"))
