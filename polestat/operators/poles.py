"""Master pole table: cleaning, age checks, paleolatitudes and plot series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polestat.functions import fmt, geo
from polestat.functions.text import clean_text, html_escape, normalize_grade, repaired_text, simple_slug, slugify
from polestat.operators.fisher import fisher_from_sums


def age_bounds(age="age_ma", lo="age_min", hi="age_max") -> tuple[F.Column, F.Column]:
    """Least / greatest of the non-null bounds; both null → the age itself."""
    a, l, h = F.col(age), F.col(lo), F.col(hi)
    return F.coalesce(F.least(l, h), a), F.coalesce(F.greatest(l, h), a)


def age_errors(age="age_ma", lo="age_min", hi="age_max") -> tuple[F.Column, F.Column]:
    return F.abs(F.col(age) - F.col(lo)), F.abs(F.col(hi) - F.col(age))


def age_range_flag(age="age_ma", lo="age_min", hi="age_max") -> F.Column:
    """'missing age range' / 'ok' / 'check age range' (a null age is checked)."""
    a, l, h = F.col(age), F.col(lo), F.col(hi)
    inside = F.coalesce((F.least(l, h) <= a) & (a <= F.greatest(l, h)), F.lit(False))
    return (F.when(l.isNull() | h.isNull(), "missing age range")
            .when(inside, "ok")
            .otherwise("check age range"))


def age_checks(poles: DataFrame) -> DataFrame:
    lo, hi = age_bounds()
    em, ep = age_errors()
    return poles.select("master_row", lo.alias("lo"), hi.alias("hi"), em.alias("err_minus"),
                        ep.alias("err_plus"), age_range_flag().alias("flag"))


def age_range(poles: DataFrame) -> DataFrame:
    return poles.agg(F.min("age_ma").alias("min_age"), F.max("age_ma").alias("max_age"),
                     F.count(F.lit(1)).alias("n_rows"), F.count("age_ma").alias("n_aged"))


def grade_counts(poles: DataFrame) -> DataFrame:
    return poles.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def clean_text_units(poles: DataFrame) -> DataFrame:
    return poles.select("master_row", clean_text("unit").alias("unit_clean"),
                        clean_text("terrane").alias("terrane_clean"),
                        clean_text("reference").alias("reference_clean"))


def normalize_grades(poles: DataFrame) -> DataFrame:
    return poles.select("master_row", "rating", normalize_grade("rating").alias("grade"))


def slugify_units(poles: DataFrame) -> DataFrame:
    s = slugify("unit")
    return poles.select("master_row", "unit", s.alias("slug"), simple_slug(s).alias("simple_slug"))


def html_escape_poles(poles: DataFrame) -> DataFrame:
    return poles.select("master_row", html_escape("unit").alias("unit_html"),
                        html_escape("reference").alias("reference_html"))


def format_numbers(poles: DataFrame, column: str = "p_lat") -> DataFrame:
    x = F.col(column)
    return poles.select("master_row", fmt.compact(x).alias("compact"),
                        fmt.fixed_or_int(x, 2).alias("fixed2"),
                        fmt.fixed_or_dash(x, 2).alias("dash2"), fmt.sig6(x).alias("sig6"))


def wrap_longitudes(poles: DataFrame) -> DataFrame:
    return poles.select("master_row", geo.wrap_360("p_long").alias("lon360"),
                        geo.wrap_180("p_long").alias("lon180"))


def _has_pole() -> F.Column:
    return F.col("p_lat").isNotNull() & F.col("p_long").isNotNull()


def paleolatitudes(poles: DataFrame, ref_lat=geo.DEFAULT_REF_LAT, ref_lon=geo.DEFAULT_REF_LON) -> DataFrame:
    pl = F.when(_has_pole(), geo.paleolatitude("p_lat", "p_long", ref_lat, ref_lon))
    return poles.select("master_row", pl.alias("paleolatitude"))


def predicted_direction(poles: DataFrame, ref_lat=geo.DEFAULT_REF_LAT,
                        ref_lon=geo.DEFAULT_REF_LON) -> DataFrame:
    pl = geo.paleolatitude("p_lat", "p_long", ref_lat, ref_lon)
    return poles.select(
        "master_row",
        F.when(_has_pole(), geo.predicted_inclination(pl)).alias("pred_inc"),
        F.when(_has_pole(), geo.predicted_declination("p_lat", "p_long", ref_lat, ref_lon)).alias("pred_dec"))


def paleolatitude_table(poles: DataFrame, ref_lat: float = geo.DEFAULT_REF_LAT,
                        ref_lon: float = geo.DEFAULT_REF_LON) -> DataFrame:
    """Standardised poles with age checks, paleolatitude and predicted direction."""
    em, ep = age_errors()
    pl = geo.paleolatitude("p_lat", "p_long", ref_lat, ref_lon)
    has = _has_pole()
    rating = F.when(F.col("rating").isNull(), F.lit("unrated")).otherwise(F.trim("rating"))
    return poles.select(
        "master_row", "unit", "age_ma", "age_min", "age_max", rating.alias("rating"),
        "p_long", "p_lat", "a95", em.alias("age_err_minus"), ep.alias("age_err_plus"),
        age_range_flag().alias("age_range_flag"),
        F.lit(float(ref_lat)).alias("ref_lat"), F.lit(float(ref_lon)).alias("ref_lon"),
        F.when(has, pl).alias("paleolatitude"),
        F.when(has, geo.predicted_inclination(pl)).alias("pred_inc"),
        F.when(has, geo.predicted_declination("p_lat", "p_long", ref_lat, ref_lon)).alias("pred_dec"))


def plottable_poles(poles: DataFrame, table: DataFrame | None = None) -> DataFrame:
    """Poles with age and paleolatitude; ``ab`` for a stored rating exactly A or B."""
    table = table if table is not None else paleolatitude_table(poles)
    t = table.filter(F.col("age_ma").isNotNull() & F.col("paleolatitude").isNotNull())
    raw = poles.select("master_row", F.col("rating").alias("raw_rating"))
    return (t.select("master_row", "age_ma", "paleolatitude").join(raw, "master_row")
            .select("master_row", "age_ma", "paleolatitude", F.col("raw_rating").alias("rating"),
                    F.coalesce(F.col("raw_rating").isin("A", "B"), F.lit(False)).alias("ab")))


def series_rows(poles: DataFrame) -> DataFrame:
    """Plottable poles as plot-series rows (no rank): series is the trimmed rating, else 'unrated'."""
    t = paleolatitude_table(poles).filter(F.col("age_ma").isNotNull() & F.col("paleolatitude").isNotNull())
    series_src = poles.select("master_row", F.when(F.col("rating").isNull() | (F.trim("rating") == ""),
                                                   F.lit("unrated")).otherwise(F.trim("rating")).alias("series"))
    t = t.join(series_src, "master_row")
    return t.select(
        "series", "master_row",
        F.col("age_ma").alias("x"), F.col("paleolatitude").alias("y"),
        F.col("age_err_minus").alias("x_err_minus"), F.col("age_err_plus").alias("x_err_plus"),
        F.col("a95").alias("y_err"), F.col("series").isin("A", "B").alias("ab_only"))


def map_center(poles: DataFrame) -> DataFrame:
    """Exact medians of the sampling coordinates (even count: mean of the middle two)."""
    p = poles.filter(F.col("s_lat").isNotNull() & F.col("s_long").isNotNull())
    return p.agg(F.median("s_lat").alias("lat"), F.median("s_long").alias("lon"),
                 F.count(F.lit(1)).alias("n"))


def map_center_approx(poles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Medians by a mergeable quantile sketch: one pass, bounded memory per task."""
    p = poles.filter(F.col("s_lat").isNotNull() & F.col("s_long").isNotNull())
    return p.agg(F.percentile_approx("s_lat", 0.5, accuracy).alias("lat"),
                 F.percentile_approx("s_long", 0.5, accuracy).alias("lon"),
                 F.count(F.lit(1)).alias("n"))


def age_fraction_join(rows: DataFrame, age: str = "age_ma", out: str = "fraction") -> DataFrame:
    """Add the age colour fraction; the age range is two scalar subqueries (no join)."""
    lo = rows.select(F.min(age)).scalar()
    hi = rows.select(F.max(age)).scalar()
    a = F.col(age)
    frac = (F.when(a.isNull(), F.lit(None).cast("double"))
            .when(hi == lo, F.lit(0.0))
            .otherwise((a - lo) / (hi - lo)))
    return rows.withColumn(out, frac)


def map_age_color(poles: DataFrame) -> DataFrame:
    p = poles.filter(F.col("s_lat").isNotNull() & F.col("s_long").isNotNull())
    return age_fraction_join(p.select("master_row", "age_ma")).select(
        "master_row", "fraction", F.col("fraction").isNull().alias("grey"))


def great_circle_endpoint(poles: DataFrame) -> DataFrame:
    p = poles.filter(F.col("p_long").isNotNull() & F.col("p_lat").isNotNull() & F.col("a95").isNotNull())
    lat, lon = geo.destination("p_lat", "p_long", "a95", 0.0)
    return p.select("master_row", lon.alias("lon"), lat.alias("lat"))


def terrane_component(terrane="terrane") -> F.Column:
    """Text after the first '-' of a terrane, trimmed; else the trimmed terrane."""
    t = F.col(terrane)
    pos = F.instr(t, "-")
    return F.when(pos > 0, F.trim(F.substring(t, pos + 1, 1 << 30))).otherwise(F.trim(t))


def paleolatitude_by_terrane(poles: DataFrame, refs: DataFrame, default_terrane: str) -> DataFrame:
    """Paleolatitude at the reference location of each pole's terrane component.

    The reference table has one row per terrane. Spark broadcasts it if it is small enough.
    """
    p = poles.select("master_row", "p_lat", "p_long", terrane_component().alias("component"))
    pl = F.when(_has_pole(), geo.paleolatitude("p_lat", "p_long", "ref_lat", "ref_lon"))
    return with_reference_location(p, refs, default_terrane).select("master_row", "component", "ref_lat", "ref_lon", pl.alias("paleolatitude"))


def with_reference_location(rows: DataFrame, refs: DataFrame, default_terrane: str) -> DataFrame:
    """``rows`` with ``ref_lat`` and ``ref_lon`` of their ``component``, or those of the default terrane."""
    r = refs.select(F.lower(F.trim("terrane")).alias("_key"), F.col("ref_lat").alias("_lat"), F.col("ref_lon").alias("_lon"))
    # The default terrane's location: scalar subqueries over its (unique) row.
    d = r.filter(F.col("_key") == default_terrane.lower())
    d_lat, d_lon = d.select(F.max("_lat")).scalar(), d.select(F.max("_lon")).scalar()
    j = rows.join(r, F.lower(rows["component"]) == r["_key"], "left")
    return j.withColumns({"ref_lat": F.coalesce("_lat", d_lat), "ref_lon": F.coalesce("_lon", d_lon)}).drop("_key", "_lat", "_lon")


def wander_path(poles: DataFrame, refs: DataFrame, default_terrane: str, window: int = 50, step: int = 25) -> DataFrame:
    """Running mean poles: one row per terrane component and window of ``window`` Ma, at every multiple of ``step`` that has poles.

    A- and B-rated poles with an age and a position count in every window whose range, both ends included, holds their age.
    ``paleolatitude`` is that of the component's reference location for the mean pole.
    """
    good = poles.where(normalize_grade("rating").isin("A", "B") & ~F.isnan("age_ma") & _has_pole())
    half = window / 2
    centres = F.sequence(F.ceil((F.col("age_ma") - half) / step).cast("int"), F.floor((F.col("age_ma") + half) / step).cast("int"))
    placed = good.select(terrane_component().alias("component"), "age_ma", "p_lat", "p_long", F.explode(centres).alias("i"))
    x, y, z = geo.unit_vector("p_lat", "p_long")
    sums = placed.groupBy("component", (F.col("i") * step).cast("int").alias("centre")).agg(
        F.count("*").alias("n"), F.avg("age_ma").alias("mean_age"), F.sum(x).alias("sx"), F.sum(y).alias("sy"), F.sum(z).alias("sz"))
    means = sums.select("component", "centre", "mean_age", fisher_from_sums(sums).alias("f")).select("component", "centre", "mean_age", "f.*")
    return with_reference_location(means, refs, default_terrane).select(
        "component", "centre", "n", "mean_age", "mean_lon", "mean_lat", "k", "a95",
        F.when(F.col("mean_lat").isNotNull(), geo.paleolatitude("mean_lat", "mean_lon", "ref_lat", "ref_lon")).alias("paleolatitude"))


COMPARED = ["age_ma", "age_min", "age_max", "rating", "s_long", "s_lat", "p_long", "p_lat", "a95", "reference"]


def master_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What a new master table adds to, removes from or changes in the old one, by cleaned terrane and unit.

    ``status`` is "added", "removed", "repeated" (several rows on a side), "changed" or "same". ``changed`` lists the
    columns that differ: numbers by more than 1e-6, longitudes on the circle, ratings by grade and references as cleaned texts.
    """
    key = [F.lower(clean_text(c)).alias(c) for c in ("terrane", "unit")]

    def side(poles: DataFrame, name: str) -> DataFrame:
        return poles.select(*key, F.struct(*COMPARED).alias("row")).groupBy("terrane", "unit").agg(
            F.count("*").alias(f"n_{name}"), F.first("row").alias(name))

    def differs(column: str) -> F.Column:
        a, b = F.col(f"old.{column}"), F.col(f"new.{column}")
        if column in ("rating", "reference"):
            read = normalize_grade if column == "rating" else clean_text
            return read(a) != read(b)
        a, b = (F.when(~F.isnan(x), x) for x in (a, b))
        apart = F.abs(geo.wrap_180(a - b) if column == "p_long" else a - b)
        return F.coalesce(apart > 1e-6, a.isNotNull() | b.isNotNull())

    both = side(old, "old").join(side(new, "new"), ["terrane", "unit"], "full")
    both = both.withColumns({c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("n_old", "n_new")})
    once = (F.col("n_old") == 1) & (F.col("n_new") == 1)
    both = both.withColumn("changed", F.when(once, F.array_compact(F.array(*(F.when(differs(c), F.lit(c)) for c in COMPARED))))
                           .otherwise(F.array().cast("array<string>")))
    status = (F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "removed").when(~once, "repeated")
              .when(F.size("changed") > 0, "changed").otherwise("same"))
    return both.select("terrane", "unit", "n_old", "n_new", status.alias("status"), "changed")


def reference_list(poles: DataFrame) -> DataFrame:
    """(entry, n_poles, n_repaired): each cited work with the number of poles that rest on it, and of those where its text was damaged."""
    parts = F.transform(F.split("reference", ";"), lambda part: F.struct(part.alias("part"), repaired_text(part).alias("repaired")))
    entries = F.transform(parts, lambda p: F.struct(clean_text(F.coalesce(p["repaired"], p["part"])).alias("entry"), p["repaired"].isNotNull().alias("repaired")))
    # A pole that names a work twice counts once, as repaired if one of the two was.
    rows = poles.select(entries.alias("found")).select(F.explode(F.array_distinct(F.transform("found", lambda e: F.struct(
        e["entry"].alias("entry"), F.array_contains("found", F.struct(e["entry"].alias("entry"), F.lit(True).alias("repaired"))).alias("repaired"))))).alias("e"))
    return rows.where("e.entry <> ''").groupBy("e.entry").agg(F.count("*").alias("n_poles"), F.count_if("e.repaired").alias("n_repaired"))
