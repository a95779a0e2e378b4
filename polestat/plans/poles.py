"""Jobs over the master pole table: cleaning views, age checks, paleolatitudes, map data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polestat.operators import poles as P
from polestat.operators.grid import build_master_from_grid
from polestat.operators.ranking import positions_within
from polestat.sources.tables import read_table

# Reference location of the paleolatitude tables (degrees north, east).
REF_LAT = 64.0
REF_LON = 28.0
# Main terrane whose reference location is used for components without one.
MAIN_TERRANE = "Norvalia"


def _poles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pole_master")


def age_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age bounds, errors and the age-range flag of each pole."""
    return P.age_checks(_poles(spark, base_dir))


AGE_CHECKS_SQL = """
select master_row,
       coalesce(least(age_min, age_max), age_ma) as lo,
       coalesce(greatest(age_min, age_max), age_ma) as hi,
       abs(age_ma - age_min) as err_minus,
       abs(age_max - age_ma) as err_plus,
       case when age_min is null or age_max is null then 'missing age range'
            when coalesce(least(age_min, age_max) <= age_ma and age_ma <= greatest(age_min, age_max), false)
                 then 'ok'
            else 'check age range' end as flag
from pole_master
"""


def age_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Youngest and oldest age and the row counts."""
    return P.age_range(_poles(spark, base_dir))


AGE_RANGE_SQL = """
select min(age_ma) as min_age, max(age_ma) as max_age, count(*) as n_rows, count(age_ma) as n_aged
from pole_master
"""


def grade_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Poles per stored rating text."""
    return P.grade_counts(_poles(spark, base_dir))


GRADE_COUNTS_SQL = "select rating, count(*) as n from pole_master group by rating"


def clean_text_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit, terrane and reference text with white space and missing markers cleaned."""
    return P.clean_text_units(_poles(spark, base_dir))


def normalize_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade of each pole as A, B, C+, D or ''."""
    return P.normalize_grades(_poles(spark, base_dir))


NORMALIZE_GRADE_SQL = r"""
with g as (
  select master_row, rating,
         replace(regexp_replace(upper(coalesce(rating, '')), '[\s\pZ]+', '', 'g'), '−', '-') as t
  from pole_master)
select master_row, rating,
       case when starts_with(t, 'A') then 'A'
            when starts_with(t, 'B') then 'B'
            when starts_with(t, 'C') and not contains(t, 'D') then 'C+'
            when contains(t, 'D') then 'D'
            else '' end as grade
from g
"""


def slugify_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slug and simplified slug of each unit."""
    return P.slugify_units(_poles(spark, base_dir))


SLUGIFY_UNITS_SQL = r"""
with s as (
  select master_row, unit,
         regexp_replace(regexp_replace(lower(trim(coalesce(unit, ''))), '[^a-z0-9]+', '_', 'g'),
                        '^_+|_+$', '', 'g') as slug
  from pole_master)
select master_row, unit, slug,
       regexp_replace(slug, '(_c|_precise|_group_a|_group_b)$', '') as simple_slug
from s
"""


def html_escape(spark: SparkSession, base_dir: str) -> DataFrame:
    """HTML-escaped unit and reference of each pole."""
    return P.html_escape_poles(_poles(spark, base_dir))


HTML_ESCAPE_SQL = """
select master_row,
  replace(replace(replace(replace(replace(coalesce(unit, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
          '"', '&quot;'), '''', '&#x27;') as unit_html,
  replace(replace(replace(replace(replace(coalesce(reference, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
          '"', '&quot;'), '''', '&#x27;') as reference_html
from pole_master
"""


def format_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text forms of the pole latitude used in files and pages."""
    return P.format_numbers(_poles(spark, base_dir), "p_lat")


def wrap_longitudes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pole longitudes in [0,360) and [-180,180)."""
    return P.wrap_longitudes(_poles(spark, base_dir))


WRAP_LONGITUDES_SQL = """
with w as (select master_row, p_long - 360 * floor(p_long / 360) as lon360 from pole_master)
select master_row, lon360, case when lon360 >= 180 then lon360 - 360 else lon360 end as lon180 from w
"""


def paleolatitude(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paleolatitude of the reference location from each pole."""
    return P.paleolatitudes(_poles(spark, base_dir), REF_LAT, REF_LON)


_PALEOLAT_EXPR = """(case when p_lat is not null and p_long is not null then 90 - degrees(acos(least(1.0, greatest(-1.0,
    sin(radians({rlat})) * sin(radians(p_lat))
    + cos(radians({rlat})) * cos(radians(p_lat)) * cos(radians(p_long - {rlon})))))) end)"""

PALEOLATITUDE_SQL = f"""
select master_row, {_PALEOLAT_EXPR.format(rlat=REF_LAT, rlon=REF_LON)} as paleolatitude
from pole_master
"""


def predicted_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected dipole inclination and declination at the reference location."""
    return P.predicted_direction(_poles(spark, base_dir), REF_LAT, REF_LON)


_PRED_DEC_EXPR = """(degrees(atan2(sin(radians(p_long - {rlon})) * cos(radians(p_lat)),
    cos(radians({rlat})) * sin(radians(p_lat))
    - sin(radians({rlat})) * cos(radians(p_lat)) * cos(radians(p_long - {rlon})))) + 360) % 360"""

PREDICTED_DIRECTION_SQL = f"""
select master_row,
  degrees(atan(2 * tan(radians({_PALEOLAT_EXPR.format(rlat=REF_LAT, rlon=REF_LON)})))) as pred_inc,
  {_PRED_DEC_EXPR.format(rlat=REF_LAT, rlon=REF_LON)} as pred_dec
from pole_master
"""


def paleolatitude_by_terrane(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paleolatitude at the reference location of each pole's own terrane component."""
    return P.paleolatitude_by_terrane(_poles(spark, base_dir), read_table(spark, base_dir, "terrane_refs"),
                                      MAIN_TERRANE)


def apparent_polar_wander_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running mean poles through time for each terrane component, in windows of 50 Ma every 25 Ma."""
    return P.wander_path(_poles(spark, base_dir), read_table(spark, base_dir, "terrane_refs"), MAIN_TERRANE)


def master_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a rebuild from the source grid would change in the master table."""
    return P.master_changes(_poles(spark, base_dir), build_master_from_grid(read_table(spark, base_dir, "source_grid")))


def reference_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cited work once, with the number of poles that rest on it."""
    return P.reference_list(_poles(spark, base_dir))


PALEOLATITUDE_BY_TERRANE_SQL = f"""
with p as (
  select master_row, p_lat, p_long,
         case when position('-' in terrane) > 0 then trim(substr(terrane, position('-' in terrane) + 1))
              else trim(terrane) end as component
  from pole_master),
j as (
  select p.*, coalesce(r.ref_lat, d.ref_lat) as rl, coalesce(r.ref_lon, d.ref_lon) as ro
  from p left join terrane_refs r on lower(trim(r.terrane)) = lower(p.component)
         left join terrane_refs d on lower(trim(d.terrane)) = lower('{MAIN_TERRANE}'))
select master_row, component, rl as ref_lat, ro as ref_lon,
  case when p_lat is not null and p_long is not null then
    90 - degrees(acos(least(1.0, greatest(-1.0, sin(radians(rl)) * sin(radians(p_lat))
    + cos(radians(rl)) * cos(radians(p_lat)) * cos(radians(p_long - ro)))))) end as paleolatitude
from j
"""


def paleolatitude_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The standardised paleolatitude table of all poles."""
    return P.paleolatitude_table(_poles(spark, base_dir), REF_LAT, REF_LON)


PALEOLATITUDE_TABLE_SQL = f"""
select master_row, unit, age_ma, age_min, age_max,
  case when rating is null then 'unrated' else trim(rating) end as rating,
  p_long, p_lat, a95,
  abs(age_ma - age_min) as age_err_minus, abs(age_max - age_ma) as age_err_plus,
  case when age_min is null or age_max is null then 'missing age range'
       when coalesce(least(age_min, age_max) <= age_ma and age_ma <= greatest(age_min, age_max), false) then 'ok'
       else 'check age range' end as age_range_flag,
  {REF_LAT} as ref_lat, {REF_LON} as ref_lon,
  {_PALEOLAT_EXPR.format(rlat=REF_LAT, rlon=REF_LON)} as paleolatitude,
  degrees(atan(2 * tan(radians({_PALEOLAT_EXPR.format(rlat=REF_LAT, rlon=REF_LON)})))) as pred_inc,
  {_PRED_DEC_EXPR.format(rlat=REF_LAT, rlon=REF_LON)} as pred_dec
from pole_master
"""


def plottable_poles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Poles with age and paleolatitude, flagged when graded exactly A or B."""
    return P.plottable_poles(_poles(spark, base_dir))


PLOTTABLE_POLES_SQL = f"""
select master_row, age_ma, {_PALEOLAT_EXPR.format(rlat=REF_LAT, rlon=REF_LON)} as paleolatitude, rating,
       coalesce(rating in ('A', 'B'), false) as ab
from pole_master
where age_ma is not null and p_lat is not null and p_long is not null
"""


def series_by_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plot series of paleolatitude against age per rating, ranked by age descending.

    Ranks come from range-partitioned positions, so one large series is
    numbered by many tasks.
    """
    poles = _poles(spark, base_dir)
    s = P.series_rows(poles)
    ranked = positions_within(s, "series", [F.col("x").desc(), F.col("master_row").asc()])
    return ranked.select("series", "pos", "master_row", "x", "y", "x_err_minus", "x_err_plus", "y_err",
                         "ab_only")


SERIES_BY_RATING_SQL = f"""
with t as (
  select master_row,
    case when rating is null or trim(rating) = '' then 'unrated' else trim(rating) end as series,
    age_ma as x, {_PALEOLAT_EXPR.format(rlat=REF_LAT, rlon=REF_LON)} as y,
    abs(age_ma - age_min) as x_err_minus, abs(age_max - age_ma) as x_err_plus, a95 as y_err
  from pole_master where age_ma is not null and p_lat is not null and p_long is not null)
select series, row_number() over (partition by series order by x desc, master_row) as pos, master_row,
       x, y, x_err_minus, x_err_plus, y_err, series in ('A', 'B') as ab_only
from t
"""


def map_center(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median sampling latitude and longitude."""
    return P.map_center(_poles(spark, base_dir))


MAP_CENTER_SQL = """
select median(s_lat) as lat, median(s_long) as lon, count(*) as n
from pole_master where s_lat is not null and s_long is not null
"""


def map_center_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate medians by a mergeable quantile sketch."""
    return P.map_center_approx(_poles(spark, base_dir))


def map_age_color(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age scaled to the data range for the map colour ramp."""
    return P.map_age_color(_poles(spark, base_dir))


MAP_AGE_COLOR_SQL = """
with p as (select master_row, age_ma from pole_master where s_lat is not null and s_long is not null),
m as (select min(age_ma) as lo, max(age_ma) as hi from p)
select master_row,
  case when age_ma is null then null when hi = lo then 0.0 else (age_ma - lo) / (hi - lo) end as fraction,
  age_ma is null as grey
from p, m
"""


def great_circle_endpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point at distance A95 due north of each pole."""
    return P.great_circle_endpoint(_poles(spark, base_dir))


GREAT_CIRCLE_ENDPOINT_SQL = """
with p as (
  select master_row, radians(p_lat) as f, radians(p_long) as l, radians(a95) as d from pole_master
  where p_long is not null and p_lat is not null and a95 is not null),
q as (select master_row, f, l, d, asin(least(1.0, greatest(-1.0, sin(f) * cos(d) + cos(f) * sin(d)))) as f2
      from p),
r as (select master_row, degrees(f2) as lat, degrees(l + atan2(0.0, cos(d) - sin(f) * sin(f2))) as lon0 from q)
select master_row,
  case when lon0 - 360 * floor(lon0 / 360) >= 180 then lon0 - 360 * floor(lon0 / 360) - 360
       else lon0 - 360 * floor(lon0 / 360) end as lon,
  lat
from r
"""
