"""Fisher statistics of site VGPs, per sheet or any other grouping.

The mean is algebraic: sums of unit vectors and a count. Spark computes them
with a partial (map-side) and a final hash aggregate, so a sheet holding a
large share of all rows costs one small buffer per task, not one hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polestat.functions import geo
from polestat.functions.fmt import MISSING_DASH

FISHER_COLUMNS = ["n", "mean_lon", "mean_lat", "r", "k", "a95"]

# Relative tolerances: a vector sum shorter than this has no direction, and a
# scatter below this is treated as none (identical VGPs).
NULL_MEAN_TOL = 1e-12
NO_SCATTER_TOL = 1e-9

# Deenen et al. (2011) envelope of A95 expected from paleosecular variation:
# A95min = 12 N^-0.40, A95max = 82 N^-0.63.
PSV_MIN_COEF, PSV_MIN_EXP = 12.0, -0.40
PSV_MAX_COEF, PSV_MAX_EXP = 82.0, -0.63


def with_unit_vectors(df: DataFrame, lat: str = "vgp_lat", lon: str = "vgp_lon") -> DataFrame:
    x, y, z = geo.unit_vector(lat, lon)
    return df.withColumns({"x": x, "y": y, "z": z})


def vector_sums(df: DataFrame, keys: list[str], lat: str = "vgp_lat", lon: str = "vgp_lon",
                weight: F.Column | None = None) -> DataFrame:
    """(keys, n, sx, sy, sz) with optional per-row sign/weight on the vectors."""
    x, y, z = geo.unit_vector(lat, lon)
    w = F.lit(1.0) if weight is None else weight
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x * w).alias("sx"), F.sum(y * w).alias("sy"), F.sum(z * w).alias("sz"))


def fisher_from_sums(sums: DataFrame, n: str = "n", sx: str = "sx", sy: str = "sy",
                     sz: str = "sz") -> F.Column:
    """Struct column (n, mean_lon, mean_lat, r, k, a95) from vector sums."""
    N = F.col(n).cast("double")
    X, Y, Z = F.col(sx), F.col(sy), F.col(sz)
    r = F.sqrt(X * X + Y * Y + Z * Z)
    has_mean = r >= F.lit(NULL_MEAN_TOL) * N
    scatter = (N > 1) & ((N - r) >= F.lit(NO_SCATTER_TOL) * N)
    k = F.when(scatter, F.try_divide(N - 1.0, N - r))
    arg = F.lit(1.0) - F.try_divide(N - r, r) * (F.pow(F.lit(20.0), F.try_divide(F.lit(1.0), N - 1.0)) - 1.0)
    a95 = F.when(scatter & (r > 0) & (arg >= -1.0) & (arg <= 1.0), F.degrees(F.acos(arg)))
    return F.struct(
        F.col(n).cast("bigint").alias("n"),
        F.when(has_mean, geo.vector_lon(X, Y)).alias("mean_lon"),
        F.when(has_mean, geo.vector_lat(X, Y, Z)).alias("mean_lat"),
        r.alias("r"), k.alias("k"), a95.alias("a95"))


def fisher_mean(vgps: DataFrame, keys: list[str] | None = None, lat: str = "vgp_lat",
                lon: str = "vgp_lon") -> DataFrame:
    """Fisher mean per group: keys, n, mean_lon, mean_lat, r, k, a95."""
    keys = keys or ["sheet"]
    sums = vector_sums(vgps, keys, lat, lon)
    return sums.select(*keys, fisher_from_sums(sums).alias("f")).select(*keys, "f.*")


def psv_bounds(n) -> tuple[F.Column, F.Column]:
    N = (F.col(n) if isinstance(n, str) else n).cast("double")
    return (F.lit(PSV_MIN_COEF) * F.pow(N, F.lit(PSV_MIN_EXP)),
            F.lit(PSV_MAX_COEF) * F.pow(N, F.lit(PSV_MAX_EXP)))


def psv_status(n: str = "n", a95: str = "a95") -> F.Column:
    """'below' / 'within' / 'above' the envelope; null if n < 2 or a95 is null."""
    lo, hi = psv_bounds(n)
    ok = (F.col(n) >= 2) & F.col(a95).isNotNull()
    return (F.when(~ok, F.lit(None).cast("string"))
            .when(F.col(a95) < lo, "below")
            .when(F.col(a95) > hi, "above")
            .otherwise("within"))


def psv_test(means: DataFrame) -> DataFrame:
    """Compare each sheet's A95 with the paleosecular-variation envelope at its N."""
    lo, hi = psv_bounds("n")
    return (means.filter((F.col("n") >= 2) & F.col("a95").isNotNull())
            .select("sheet", "n", "a95", lo.alias("a95_min"), hi.alias("a95_max"),
                    psv_status().alias("status")))


def psv_envelope(means: DataFrame, n_from: int = 2, n_to: int = 80) -> DataFrame:
    """Envelope curve points for the PSV figure: one row per N from ``n_from`` to the larger of
    ``n_to`` and the largest ``n`` in ``means``, so every sheet's (N, A95) lies within the curve's range.

    The range comes from a global max (a one-row aggregate), then one generator
    row per N; no join.
    """
    top = means.agg(F.greatest(F.lit(n_to), F.coalesce(F.max("n"), F.lit(n_to))).cast("int").alias("top"))
    pts = top.select(F.explode(F.sequence(F.lit(n_from), F.col("top"))).alias("n"))
    lo, hi = psv_bounds("n")
    return pts.select(F.col("n").cast("bigint").alias("n"), lo.alias("a95_min"), hi.alias("a95_max"))


def mean_summary(mean_lat: str = "mean_lat", mean_lon: str = "mean_lon", a95: str = "a95",
                 n: str = "n") -> F.Column:
    """'Mean VGP: lat …, lon …, A95 …, N=…' with one decimal; null without a mean."""
    a = F.when(F.col(a95).isNull(), F.lit(MISSING_DASH)).otherwise(F.format_string("%.1f", F.col(a95)))
    text = F.concat(F.lit("Mean VGP: lat "), F.format_string("%.1f", F.col(mean_lat)),
                    F.lit(", lon "), F.format_string("%.1f", F.col(mean_lon)),
                    F.lit(", A95 "), a, F.lit(", N="), F.col(n).cast("string"))
    return F.when(F.col(mean_lat).isNotNull() & F.col(mean_lon).isNotNull(), text)


def polarity_counts(directions: DataFrame) -> DataFrame:
    """Downward (inc ≥ 0) and upward (inc < 0) site directions per sheet."""
    return directions.groupBy("sheet").agg(
        F.count_if(F.col("dir_inc") >= 0).alias("n_down"),
        F.count_if(F.col("dir_inc") < 0).alias("n_up"))


def a95_circle(means: DataFrame, steps: int = 360, keep: tuple[str, ...] = ()) -> DataFrame:
    """Points of each mean's 95% cone: ``steps + 1`` bearings 0..360 (generator, no join). Columns in ``keep`` are repeated in each point."""
    m = means.filter(F.col("a95").isNotNull() & (F.col("a95") > 0) & F.col("mean_lat").isNotNull())
    pts = m.select("sheet", *dict.fromkeys(("mean_lat", "mean_lon", "a95", *keep)),
                   F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("bearing"))
    lat, lon = geo.destination("mean_lat", "mean_lon", "a95", F.col("bearing").cast("double"))
    return pts.select("sheet", F.col("bearing").cast("int"), *keep, lon.alias("lon"), lat.alias("lat"))


def sheet_statistics(sites: DataFrame) -> DataFrame:
    """Per sheet in one hash aggregate: Fisher mean of VGPs, polarity counts, PSV status, summary.

    Sheets appear when they have a numeric inclination or a VGP pair. The VGP
    sums and the direction counts are conditional aggregates over the same
    canonical rows, so the table is read once and the mean computed once.
    """
    has_vgp = (F.col("vgp_lat").isNotNull() & F.col("vgp_lon").isNotNull()
               & ~F.isnan("vgp_lat") & ~F.isnan("vgp_lon"))
    has_dir = F.col("dir_dec").isNotNull() & F.col("dir_inc").isNotNull()
    x, y, z = geo.unit_vector("vgp_lat", "vgp_lon")
    g = sites.groupBy("sheet").agg(
        F.count_if(has_vgp).alias("_n"),
        F.sum(F.when(has_vgp, x)).alias("sx"), F.sum(F.when(has_vgp, y)).alias("sy"),
        F.sum(F.when(has_vgp, z)).alias("sz"),
        F.count_if(has_dir & (F.col("dir_inc") >= 0)).alias("n_down"),
        F.count_if(has_dir & (F.col("dir_inc") < 0)).alias("n_up"),
        F.count_if(F.col("dir_inc").isNotNull()).alias("_n_inc"))
    g = g.filter((F.col("_n_inc") > 0) | (F.col("_n") > 0))
    f = g.select("sheet", "n_down", "n_up", "_n",
                 fisher_from_sums(g, "_n", "sx", "sy", "sz").alias("f"))
    some = F.col("_n") > 0
    cols = {c: F.when(some, F.col(f"f.{c}")).alias(c) for c in FISHER_COLUMNS}
    s = f.select("sheet", *cols.values(), "n_down", "n_up")
    return s.select("sheet", *FISHER_COLUMNS, "n_down", "n_up", psv_status().alias("psv_status"),
                    mean_summary().alias("summary"))


def reversal_test(directions: DataFrame) -> DataFrame:
    """(sheet, n_down, n_up, angle, critical, result): are a sheet's two polarities antipodal (McFadden and McElhinny, 1990)?

    ``angle`` lies between the mean of the downward directions and the reverse
    of the upward ones. It is compared with the critical angle at 95% confidence,
    which also grades a passed test: A up to 5 degrees, B up to 10, C up to 20. Sheets with
    fewer than two directions of either polarity are left out.
    """
    x, y, z = geo.unit_vector("dir_inc", "dir_dec")
    down = F.col("dir_inc") >= 0
    sums = directions.groupBy("sheet").agg(
        F.count_if(down).alias("n_down"), F.count_if(~down).alias("n_up"),
        *(F.sum(F.when(side, c)).alias(f"{name}{axis}") for name, side in (("d", down), ("u", ~down)) for axis, c in zip("xyz", (x, y, z))))

    def length(name: str) -> F.Column:
        return F.sqrt(sum((F.col(f"{name}{axis}") ** 2 for axis in "xyz"), F.lit(0.0)))

    total = F.col("n_down") + F.col("n_up")
    sums = sums.where("n_down > 1 and n_up > 1").withColumns({"r1": length("d"), "r2": length("u"), "n": total.cast("double")})
    n, r1, r2 = F.col("n"), F.col("r1"), F.col("r2")
    has_means = F.least(r1, r2) >= NULL_MEAN_TOL * n
    # The angle by its half chord, which stays exact for small angles.
    chord = F.sqrt(sum(((F.col(f"d{a}") / r1 + F.col(f"u{a}") / r2) ** 2 for a in "xyz"), F.lit(0.0)))
    angle = F.degrees(2 * F.asin(F.least(chord / 2, F.lit(1.0))))
    cosine = 1 - (n - r1 - r2) * (r1 + r2) / (r1 * r2) * (F.pow(F.lit(20.0), 1 / (n - 2)) - 1)
    critical = F.when(cosine >= -1, F.degrees(F.acos(F.least(cosine, F.lit(1.0)))))

    def rounded(value: F.Column) -> F.Column:
        return F.when(has_means, F.when(value < 1e-4, 0.0).otherwise(value))

    found = sums.select("sheet", "n_down", "n_up", rounded(angle).alias("angle"), rounded(critical).alias("critical"))
    result = (F.when(F.col("critical").isNull(), "indeterminate").when(F.col("angle") > F.col("critical"), "negative")
              .when(F.col("critical") <= 5, "A").when(F.col("critical") <= 10, "B").when(F.col("critical") <= 20, "C").otherwise("indeterminate"))
    return found.withColumn("result", result)
