"""Common-polarity Fisher means: reversed VGPs flipped to their antipodes.

The iteration runs for all open sheets at once. Each pass is one hash aggregate of
their VGP vectors against the current per-sheet mean (a table of one row per
sheet). The per-sheet state is checkpointed to the shared folder after each pass so the plan stays short; the VGP vectors are
checkpointed once and re-read by every pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polestat.functions import geo
from polestat.operators.fisher import fisher_from_sums
from polestat.session import shared_dir

# Upper bound on flip-and-recompute passes.
MAX_PASSES = 20
# Sheets up to which their means are sent to every task, about 150 bytes each.
SENT_SHEETS = 100_000
NULL_MEAN_TOL = 1e-12


def _dot(mx: str, my: str, mz: str) -> F.Column:
    return F.col("x") * F.col(mx) + F.col("y") * F.col(my) + F.col("z") * F.col(mz)


def unified_sums(vgps: DataFrame, max_passes: int = MAX_PASSES) -> tuple[DataFrame, DataFrame]:
    """The VGPs' unit vectors, and each sheet's vector sum (mx, my, mz) after polarity unification.

    Start from the plain vector sum; in each pass a VGP is flipped when its
    vector points away from the current mean, and the mean is recomputed from
    the flipped set. A sheet is done when no VGP changes side, and later passes leave it out; the loop ends
    when every sheet is done or after ``max_passes`` passes. Sheets whose plain
    sum has no direction are left out. (px, py, pz) is the mean that the last sides were taken from.
    """
    spark = vgps.sparkSession
    shared_dir(spark)
    x, y, z = geo.unit_vector("vgp_lat", "vgp_lon")
    v = vgps.select("sheet", x.alias("x"), y.alias("y"), z.alias("z")).checkpoint(eager=True)

    start = v.groupBy("sheet").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("mx"),
                                   F.sum("y").alias("my"), F.sum("z").alias("mz"))
    r = F.sqrt(F.col("mx") ** 2 + F.col("my") ** 2 + F.col("mz") ** 2)
    state = (start.filter(r >= F.lit(NULL_MEAN_TOL) * F.col("n"))
             .select("sheet", "n", "mx", "my", "mz",
                     F.lit(0.0).alias("px"), F.lit(0.0).alias("py"), F.lit(0.0).alias("pz"),
                     F.lit(True).alias("first"), F.lit(0).cast("bigint").alias("n_flipped"))
             .checkpoint(eager=True))

    done = []
    n_open = state.count()
    for _ in range(max_passes):
        # Few open sheets are sent to the vectors, which then need no shuffle.
        j = v.join(F.broadcast(state) if n_open <= SENT_SHEETS else state, "sheet")
        prev_side = F.when(F.col("first"), F.lit(False)).otherwise(_dot("px", "py", "pz") < 0)
        side = _dot("mx", "my", "mz") < 0
        sign = F.when(side, F.lit(-1.0)).otherwise(F.lit(1.0))
        nxt = j.groupBy("sheet").agg(
            F.first("n").alias("n"),
            F.sum(F.col("x") * sign).alias("mx"), F.sum(F.col("y") * sign).alias("my"),
            F.sum(F.col("z") * sign).alias("mz"),
            F.first("mx").alias("px"), F.first("my").alias("py"), F.first("mz").alias("pz"),
            F.lit(False).alias("first"), F.count_if(side).alias("n_flipped"),
            F.count_if(side != prev_side).alias("_changed"))
        nxt = nxt.checkpoint(eager=True)
        done.append(nxt.where("_changed = 0").drop("_changed"))
        state = nxt.where("_changed > 0").drop("_changed")
        n_open = state.count()
        if n_open == 0:
            break
    return v, reduce(DataFrame.unionByName, done, state)


def unified_vectors(vgps: DataFrame) -> DataFrame:
    """(sheet, x, y, z) of every VGP on its sheet's common polarity: flipped ones are their antipodes."""
    v, state = unified_sums(vgps)
    sign = F.when(_dot("px", "py", "pz") < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    return v.join(state, "sheet").select("sheet", *((F.col(c) * sign).alias(c) for c in "xyz"))


def unify_polarity(vgps: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """(sheet, n, n_flipped, mean_lon, mean_lat, k, a95) after polarity unification."""
    _, state = unified_sums(vgps, max_passes)
    f = state.select("sheet", "n_flipped", fisher_from_sums(state, "n", "mx", "my", "mz").alias("f"))
    return f.select("sheet", F.col("f.n").alias("n"), "n_flipped", F.col("f.mean_lon").alias("mean_lon"),
                    F.col("f.mean_lat").alias("mean_lat"), F.col("f.k").alias("k"), F.col("f.a95").alias("a95"))
