"""Jobs over the site-level workbook: canonical rows, per-sheet statistics and figures data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polestat.functions import geo
from polestat.operators import fisher as FI
from polestat.operators import polarity as PO
from polestat.operators import publish as PU
from polestat.operators import qc as QC
from polestat.operators import scatter
from polestat.operators import sites as S
from polestat.session import new_run_dir
from polestat.sources.tables import read_table


def _cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "site_cells")


def _sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.canonical_site_rows(_cells(spark, base_dir))


def resolve_site_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical column of every sheet column, and whether it supplies the value."""
    return S.resolve_site_headers(_cells(spark, base_dir))


def drop_empty_site_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns dropped before canonical naming: blank headers and columns without values."""
    return S.drop_empty_site_columns(_cells(spark, base_dir))


def canonical_site_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sheets as one canonical site table."""
    return _sites(spark, base_dir)


def fisher_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fisher mean pole of each sheet's site VGPs."""
    return FI.fisher_mean(S.vgp_rows(_sites(spark, base_dir)))


def psv_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sheet's A95 against the paleosecular-variation envelope."""
    return FI.psv_test(fisher_mean(spark, base_dir))


def psv_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """A95 envelope expected from paleosecular variation, N = 2 up to the largest sheet (at least 80)."""
    return FI.psv_envelope(fisher_mean(spark, base_dir))


def polarity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Downward and upward site directions per sheet."""
    return FI.polarity_counts(S.direction_rows(_sites(spark, base_dir)))


def vgp_mean_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One text line per sheet with its mean VGP."""
    m = fisher_mean(spark, base_dir).filter(F.col("mean_lat").isNotNull())
    return m.select("sheet", FI.mean_summary().alias("summary"))


def equal_area_xy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schmidt-net coordinates and polarity of each site direction."""
    d = S.direction_rows(_sites(spark, base_dir))
    x, y = geo.equal_area_xy("dir_dec", "dir_inc")
    return d.select("sheet", "row_idx", x.alias("x"), y.alias("y"), geo.polarity("dir_inc").alias("polarity"))


def vgp_unit_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit vectors of site VGPs and the longitude/latitude they give back."""
    v = S.vgp_rows(_sites(spark, base_dir))
    x, y, z = geo.unit_vector("vgp_lat", "vgp_lon")
    v = v.select("sheet", "row_idx", x.alias("x"), y.alias("y"), z.alias("z"))
    return v.select("sheet", "row_idx", "x", "y", "z", geo.vector_lon("x", "y").alias("lon"),
                    geo.vector_lat("x", "y", "z").alias("lat"))


def a95_circle(spark: SparkSession, base_dir: str) -> DataFrame:
    """361 points of the 95% cone round each sheet's mean VGP."""
    return FI.a95_circle(fisher_mean(spark, base_dir))


def sheet_vgp_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean pole, polarity counts, PSV status and summary per sheet, in one aggregate."""
    return FI.sheet_statistics(_sites(spark, base_dir))


def unify_polarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fisher mean per sheet after flipping reversed VGPs to a common polarity."""
    return PO.unify_polarity(S.vgp_rows(_sites(spark, base_dir)))


def mean_excluding_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fisher mean of each sheet with and without its listed excluded sites."""
    return QC.mean_excluding_sites(_sites(spark, base_dir), read_table(spark, base_dir, "site_exclusions"))


def duplicate_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites listed on more than one row of a sheet."""
    return S.duplicate_sites(_sites(spark, base_dir))


def comment_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review flags read from the site comments."""
    return S.comment_flags(_sites(spark, base_dir))


def late_site_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that arrived more than a day after the first row of their sheet."""
    return S.late_site_rows(_cells(spark, base_dir))


def site_table_html(spark: SparkSession, base_dir: str) -> DataFrame:
    """The HTML site table of each sheet."""
    return PU.site_table_html(_sites(spark, base_dir))


def figure_refs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative paths of each sheet's three figures."""
    return PU.figure_refs(_cells(spark, base_dir))


def write_sheet_statistics(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the sheet statistics table and the A95 circles from one computed mean.

    The statistics are written first; the circle points are generated from the
    written table, so the mean is computed once and shared.
    """
    stats_path = f"{out_dir.rstrip('/')}/sheet_statistics"
    circle_path = f"{out_dir.rstrip('/')}/a95_circles"
    sheet_vgp_statistics(spark, base_dir).write.mode("overwrite").parquet(stats_path)
    stats = spark.read.parquet(stats_path)
    FI.a95_circle(stats, keep=("n", "mean_lon", "mean_lat", "a95")).write.mode("overwrite").parquet(circle_path)
    return {"sheet_statistics": stats_path, "a95_circles": circle_path}


def sheet_statistics_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The A95 circles as written beside the statistics table of all sheets, each point with its sheet's mean."""
    written = write_sheet_statistics(spark, base_dir, new_run_dir(spark, "sheet-statistics"))
    return spark.read.parquet(written["a95_circles"])


def lost_site_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site data that the canonical table leaves out, by header and reason."""
    return S.lost_site_columns(_cells(spark, base_dir))


def reversal_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each sheet's downward and upward directions are antipodal."""
    return FI.reversal_test(S.direction_rows(_sites(spark, base_dir)))


def scatter_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sheet's mean VGP and dispersion without transitional VGPs."""
    return scatter.scatter_cutoff(PO.unified_vectors(S.vgp_rows(_sites(spark, base_dir))))


# Canonical site rows in plain SQL: header slug → canonical name, smallest
# column position per name, numbers only where the whole trimmed text is a
# plain decimal number. Used by the SQL statements of the site jobs below.
CANONICAL_SITE_ROWS_SQL = r"""
with c as (select distinct sheet, row_idx, col_pos, header, value from site_cells),
h as (
  select distinct sheet, col_pos, header,
    regexp_replace(regexp_replace(lower(trim(coalesce(header, ''))), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')
      as s
  from c),
m as (
  select sheet, col_pos, header,
    case when s in ('dec_ti', 'dec', 'd', 'dir_dec_deg') then 'dir_dec'
         when s in ('inc_ti', 'inc', 'i', 'dir_inc_deg') then 'dir_inc'
         when s in ('n', 'dir_n', 'n_samples') then 'dir_n_samples'
         when s in ('k') then 'dir_k'
         when s in ('a95', 'alpha95', 'dir_a95') then 'dir_alpha95'
         when s in ('vgp_long', 'vgp_lon', 'p_long', 'plon') then 'vgp_lon'
         when s in ('vgp_lat', 'p_lat', 'plat') then 'vgp_lat'
         when s in ('authors', 'author', 'reference', 'source') then 'authors'
         when s in ('comment', 'comments', 'notes') then 'comment'
         when s in ('site', 'site_name', 'locality') then 'site' end as canonical
  from h),
u as (
  select sheet, col_pos, header, canonical from (
    select *, col_pos = min(col_pos) over (partition by sheet, canonical) as used from m
    where canonical is not null) where used),
v as (
  select c.sheet, c.row_idx, u.canonical, c.value,
    case when regexp_matches(trim(c.value, ' ' || chr(9) || chr(10) || chr(13)),
                             '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         then try_cast(trim(c.value, ' ' || chr(9) || chr(10) || chr(13)) as double) end as num
  from c left join u on c.sheet = u.sheet and c.col_pos = u.col_pos and c.header = u.header),
r as (
  select sheet, row_idx,
    max(case when trim(coalesce(value, ''), ' ' || chr(9) || chr(10) || chr(13)) <> '' then 1 end) as any_value,
    max(case when canonical = 'site' and value <> '' then value end) as site,
    max(case when canonical = 'dir_dec' then num end) as dir_dec,
    max(case when canonical = 'dir_inc' then num end) as dir_inc,
    max(case when canonical = 'dir_k' then num end) as dir_k,
    max(case when canonical = 'dir_alpha95' then num end) as dir_alpha95,
    max(case when canonical = 'dir_n_samples' and num = floor(num) then cast(num as bigint) end) as dir_n_samples,
    max(case when canonical = 'vgp_lat' then num end) as vgp_lat,
    max(case when canonical = 'vgp_lon' then num end) as vgp_lon,
    max(case when canonical = 'authors' and value <> '' then value end) as authors,
    max(case when canonical = 'comment' and value <> '' then value end) as comment
  from v group by sheet, row_idx)
select sheet, row_idx, site, dir_dec, dir_inc, dir_k, dir_alpha95, dir_n_samples, vgp_lat, vgp_lon, authors, comment
from r where any_value is not null
"""

_FISHER_SQL_BODY = """
s as (
  select sheet, count(*) as n,
    sum(cos(radians(vgp_lat)) * cos(radians(vgp_lon))) as sx,
    sum(cos(radians(vgp_lat)) * sin(radians(vgp_lon))) as sy,
    sum(sin(radians(vgp_lat))) as sz
  from canon where vgp_lat is not null and vgp_lon is not null group by sheet),
f as (select sheet, n, sx, sy, sz, sqrt(sx * sx + sy * sy + sz * sz) as r from s),
g as (
  select *, n > 1 and n - r >= 1e-9 * n as scatter, r >= 1e-12 * n as has_mean,
    case when n > 1 and r > 0 then 1 - ((n - r) / r) * (pow(20.0, 1.0 / (n - 1)) - 1) end as arg
  from f),
fm as (
  select sheet, n,
    case when has_mean then (degrees(atan2(sy, sx)) + 360) % 360 end as mean_lon,
    case when has_mean then degrees(atan2(sz, sqrt(sx * sx + sy * sy))) end as mean_lat,
    r,
    case when scatter then (n - 1) / (n - r) end as k,
    case when scatter and arg between -1 and 1 then degrees(acos(arg)) end as a95
  from g)
"""

FISHER_MEAN_SQL = ("with canon as (" + CANONICAL_SITE_ROWS_SQL + ")," + _FISHER_SQL_BODY
                   + "select sheet, n, mean_lon, mean_lat, r, k, a95 from fm")

PSV_TEST_SQL = ("with canon as (" + CANONICAL_SITE_ROWS_SQL + ")," + _FISHER_SQL_BODY + """
select sheet, n, a95, 12 * pow(n, -0.40) as a95_min, 82 * pow(n, -0.63) as a95_max,
  case when a95 < 12 * pow(n, -0.40) then 'below' when a95 > 82 * pow(n, -0.63) then 'above' else 'within' end
    as status
from fm where n >= 2 and a95 is not null
""")

POLARITY_COUNTS_SQL = ("with canon as (" + CANONICAL_SITE_ROWS_SQL + """)
select sheet, count(*) filter (where dir_inc >= 0) as n_down, count(*) filter (where dir_inc < 0) as n_up
from canon where dir_dec is not null and dir_inc is not null group by sheet
""")

EQUAL_AREA_XY_SQL = ("with canon as (" + CANONICAL_SITE_ROWS_SQL + """)
select sheet, row_idx,
  sqrt(2) * sin(radians(90 - abs(dir_inc)) / 2) * sin(radians(dir_dec)) as x,
  sqrt(2) * sin(radians(90 - abs(dir_inc)) / 2) * cos(radians(dir_dec)) as y,
  case when dir_inc >= 0 then 'down' else 'up' end as polarity
from canon where dir_dec is not null and dir_inc is not null
""")

VGP_UNIT_VECTORS_SQL = ("with canon as (" + CANONICAL_SITE_ROWS_SQL + """),
v as (
  select sheet, row_idx, cos(radians(vgp_lat)) * cos(radians(vgp_lon)) as x,
    cos(radians(vgp_lat)) * sin(radians(vgp_lon)) as y, sin(radians(vgp_lat)) as z
  from canon where vgp_lat is not null and vgp_lon is not null)
select sheet, row_idx, x, y, z, (degrees(atan2(y, x)) + 360) % 360 as lon,
  degrees(atan2(z, sqrt(x * x + y * y))) as lat
from v
""")

COMMENT_FLAGS_SQL = ("with canon as (" + CANONICAL_SITE_ROWS_SQL + """)
select sheet, row_idx, contains(lower(comment), 'accept') as accepted, contains(lower(comment), 'reject') as rejected,
  contains(lower(comment), 'digiti') as digitized, contains(lower(comment), 'invert') as inverted,
  contains(lower(comment), 'uncertain') as uncertain
from canon where trim(coalesce(comment, ''), ' ' || chr(9) || chr(10) || chr(13)) <> ''
""")

DUPLICATE_SITES_SQL = ("with canon as (" + CANONICAL_SITE_ROWS_SQL + r"""),
s as (
  select sheet, row_idx,
    regexp_replace(regexp_replace(lower(trim(site)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') as site_slug
  from canon where trim(coalesce(site, ''), ' ' || chr(9) || chr(10) || chr(13)) <> '')
select sheet, site_slug, count(distinct row_idx) as n, list(distinct row_idx order by row_idx) as rows
from s group by sheet, site_slug having count(distinct row_idx) >= 2
""")

LATE_SITE_ROWS_SQL = """
with r as (select sheet, row_idx, min(loaded_at) as t from site_cells group by sheet, row_idx),
s as (select sheet, min(t) as t0 from r group by sheet)
select r.sheet, r.row_idx, (epoch_us(r.t) - epoch_us(s.t0)) / 3.6e9 as delay_hours
from r join s using (sheet)
where (epoch_us(r.t) - epoch_us(s.t0)) / 3.6e9 > 24
"""

FIGURE_REFS_SQL = r"""
with s as (select distinct sheet from site_cells),
g as (select sheet,
  regexp_replace(regexp_replace(lower(trim(sheet)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') as slug from s)
select sheet,
  '../figures/site_level_examples/' || slug || '/direction_stereonet.png' as direction,
  '../figures/site_level_examples/' || slug || '/vgp_globe.png' as globe,
  '../figures/site_level_examples/' || slug || '/deenen_psv.png' as psv
from g
"""


def _slug_sql(expr: str) -> str:
    """The slug rule in DuckDB SQL: lower-case, runs outside [a-z0-9] to '_', edge '_' cut."""
    return (f"regexp_replace(regexp_replace(lower(trim(coalesce({expr}, ''))), '[^a-z0-9]+', '_', 'g'), "
            f"'^_+|_+$', '', 'g')")


def _fisher_sql(n: str, sx: str, sy: str, sz: str, prefix: str) -> str:
    """Select-list of n, mean_lon, mean_lat, a95 (named ``prefix``_…) from vector sums, in SQL."""
    r = f"sqrt({sx} * {sx} + {sy} * {sy} + {sz} * {sz})"
    scatter = f"({n} > 1 and {n} - {r} >= 1e-9 * {n})"
    arg = f"(1 - (({n} - {r}) / {r}) * (pow(20.0, 1.0 / ({n} - 1)) - 1))"
    has_mean = f"({r} >= 1e-12 * {n} and {n} > 0)"
    return (f"case when {n} > 0 then {n} end as {prefix}_n, "
            f"case when {has_mean} then (degrees(atan2({sy}, {sx})) + 360) % 360 end as {prefix}_lon, "
            f"case when {has_mean} then degrees(atan2({sz}, sqrt({sx} * {sx} + {sy} * {sy}))) end as {prefix}_lat, "
            f"case when {scatter} and {r} > 0 and {arg} between -1 and 1 then degrees(acos({arg})) end "
            f"as {prefix}_a95")


_SITE_CANONICAL_CASE = """
    case when s in ('dec_ti', 'dec', 'd', 'dir_dec_deg') then 'dir_dec'
         when s in ('inc_ti', 'inc', 'i', 'dir_inc_deg') then 'dir_inc'
         when s in ('n', 'dir_n', 'n_samples') then 'dir_n_samples'
         when s in ('k') then 'dir_k'
         when s in ('a95', 'alpha95', 'dir_a95') then 'dir_alpha95'
         when s in ('vgp_long', 'vgp_lon', 'p_long', 'plon') then 'vgp_lon'
         when s in ('vgp_lat', 'p_lat', 'plat') then 'vgp_lat'
         when s in ('authors', 'author', 'reference', 'source') then 'authors'
         when s in ('comment', 'comments', 'notes') then 'comment'
         when s in ('site', 'site_name', 'locality') then 'site' end"""

# Each distinct sheet column with the canonical column its header slug names,
# and whether it is the first column of its sheet with that name.
RESOLVE_SITE_HEADERS_SQL = (f"""
with h as (select distinct sheet, col_pos, header, {_slug_sql('header')} as s from site_cells),
m as (select sheet, col_pos, header, {_SITE_CANONICAL_CASE} as canonical from h)
select sheet, col_pos, header, canonical,
  coalesce(canonical is not null and col_pos = min(col_pos) over (partition by sheet, canonical), false) as used
from m
""")

# Columns with a blank or 'Unnamed' header, or with no non-blank value in their sheet.
DROP_EMPTY_SITE_COLUMNS_SQL = r"""
with c as (
  select sheet, col_pos, header,
    max(case when trim(coalesce(value, ''), ' ' || chr(9) || chr(10) || chr(13)) <> '' then 1 end) as has_value
  from site_cells group by sheet, col_pos, header),
r as (
  select sheet, col_pos, header,
    case when trim(coalesce(header, ''), ' ' || chr(9) || chr(10) || chr(13)) = ''
           or starts_with(lower(trim(header, ' ' || chr(9) || chr(10) || chr(13))), 'unnamed') then 'blank header'
         when has_value is null then 'no values' end as reason
  from c)
select sheet, col_pos, header, reason from r where reason is not null
"""

_SUMMARY_SQL = ("'Mean VGP: lat ' || printf('%.1f', mean_lat) || ', lon ' || printf('%.1f', mean_lon) "
                "|| ', A95 ' || coalesce(printf('%.1f', a95), '—') || ', N=' || cast(n as varchar)")

# Fisher mean, polarity counts, PSV status and summary line per sheet.
SHEET_VGP_STATISTICS_SQL = ("with canon as (" + CANONICAL_SITE_ROWS_SQL + ")," + _FISHER_SQL_BODY + f""",
d as (
  select sheet,
    count(*) filter (where dir_dec is not null and dir_inc is not null and dir_inc >= 0) as n_down,
    count(*) filter (where dir_dec is not null and dir_inc is not null and dir_inc < 0) as n_up
  from canon group by sheet
  having count(dir_inc) > 0 or count(*) filter (where vgp_lat is not null and vgp_lon is not null) > 0)
select d.sheet, n, mean_lon, mean_lat, r, k, a95, n_down, n_up,
  case when n >= 2 and a95 is not null then
    case when a95 < 12 * pow(n, -0.40) then 'below' when a95 > 82 * pow(n, -0.63) then 'above' else 'within' end
  end as psv_status,
  case when mean_lat is not null then {_SUMMARY_SQL} end as summary
from d left join fm using (sheet)
""")

VGP_MEAN_SUMMARY_SQL = ("with canon as (" + CANONICAL_SITE_ROWS_SQL + ")," + _FISHER_SQL_BODY + f"""
select sheet, {_SUMMARY_SQL} as summary from fm where mean_lat is not null
""")

# 361 points at angular distance A95 round each mean, bearings 0..360.
A95_CIRCLE_SQL = ("with canon as (" + CANONICAL_SITE_ROWS_SQL + ")," + _FISHER_SQL_BODY + """,
p as (
  select sheet, radians(mean_lat) as phi, radians(mean_lon) as lam, radians(a95) as dl, b.bearing,
    radians(b.bearing) as beta
  from fm cross join range(0, 361) b(bearing)
  where a95 is not null and a95 > 0 and mean_lat is not null),
q as (
  select *, asin(least(1, greatest(-1, sin(phi) * cos(dl) + cos(phi) * sin(dl) * cos(beta)))) as lat2 from p),
w as (
  select *, ((degrees(lam + atan2(sin(beta) * sin(dl) * cos(phi), cos(dl) - sin(phi) * sin(lat2))) % 360) + 360)
    % 360 as lon360
  from q)
select sheet, cast(bearing as integer) as bearing,
  case when lon360 >= 180 then lon360 - 360 else lon360 end as lon, degrees(lat2) as lat
from w
""")

# Fisher mean of every sheet with exclusions, over all VGPs and without the listed sites.
MEAN_EXCLUDING_SITES_SQL = ("with canon as (" + CANONICAL_SITE_ROWS_SQL + f"""),
ex as (select distinct {_slug_sql('sheet')} as ss, {_slug_sql('site')} as site_s from site_exclusions),
v as (
  select sheet, {_slug_sql('sheet')} as ss, {_slug_sql('site')} as site_s,
    cos(radians(vgp_lat)) * cos(radians(vgp_lon)) as x, cos(radians(vgp_lat)) * sin(radians(vgp_lon)) as y,
    sin(radians(vgp_lat)) as z
  from canon where vgp_lat is not null and vgp_lon is not null),
j as (
  select v.*, e.site_s is not null as excluded
  from v left join ex e on v.ss = e.ss and v.site_s = e.site_s
  where v.ss in (select ss from ex)),
s as (
  select sheet, count(*) as an, sum(x) as ax, sum(y) as ay, sum(z) as az,
    count(*) filter (where not excluded) as kn, sum(x) filter (where not excluded) as kx,
    sum(y) filter (where not excluded) as ky, sum(z) filter (where not excluded) as kz
  from j group by sheet)
select sheet, all_n, all_lon, all_lat, all_a95, kept_n, kept_lon, kept_lat, kept_a95, an - kn as n_excluded
from (select sheet, an, kn, {_fisher_sql('an', 'ax', 'ay', 'az', 'all')},
             {_fisher_sql('kn', 'kx', 'ky', 'kz', 'kept')} from s)
""")

# Envelope points N = 2 .. max(80, largest sheet n): A95min = 12 N^-0.40, A95max = 82 N^-0.63.
PSV_ENVELOPE_SQL = ("with canon as (" + CANONICAL_SITE_ROWS_SQL + ")," + _FISHER_SQL_BODY + """,
t as (select greatest(80, coalesce(max(n), 80)) as top from fm)
select cast(g.n as bigint) as n, 12 * pow(g.n, -0.40) as a95_min, 82 * pow(g.n, -0.63) as a95_max
from t, range(2, t.top + 1) g(n)
""")
