"""Means without transitional VGPs, left out by each sheet's own scatter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polestat.operators.fisher import fisher_from_sums
from polestat.session import shared_dir

# A VGP goes when it lies further from the mean than 1.8 times the dispersion plus 5 degrees (Vandamme, 1994).
CUTOFF_SLOPE, CUTOFF_OFFSET = 1.8, 5.0
# Dispersions below this many degrees are rounding.
NO_DISPERSION = 1e-4


def scatter_cutoff(vectors: DataFrame) -> DataFrame:
    """(sheet, n_all, n_cut, dispersion, mean_lon, mean_lat, k, a95) of each sheet's VGPs within the cutoff.

    ``vectors`` holds unit vectors (sheet, x, y, z) on one polarity. Every pass
    takes the mean and the dispersion of the VGPs still kept, for all open
    sheets at once, and drops those beyond the cutoff. A sheet is done when it
    loses none, and only open sheets are read again. Sheets with one VGP are left out.
    """
    shared_dir(vectors.sparkSession)
    start = vectors.groupBy("sheet").agg(F.count(F.lit(1)).alias("n_all")).where("n_all > 1")
    kept = vectors.join(start, "sheet").checkpoint()
    done = []
    while True:
        sums = kept.groupBy("sheet").agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(f"s{c}") for c in "xyz"))
        length = F.sqrt(F.col("sx") ** 2 + F.col("sy") ** 2 + F.col("sz") ** 2)
        cosine = (F.col("x") * F.col("sx") + F.col("y") * F.col("sy") + F.col("z") * F.col("sz")) / length
        apart = kept.join(sums, "sheet").withColumn("apart", F.degrees(F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0)))))
        spread = apart.groupBy("sheet").agg(F.sqrt(F.sum(F.col("apart") ** 2) / (F.count(F.lit(1)) - 1)).alias("dispersion"), F.max("apart").alias("furthest"))
        limit = CUTOFF_SLOPE * F.col("dispersion") + CUTOFF_OFFSET
        judged = apart.join(spread, "sheet").withColumn("open", F.col("furthest") > limit).checkpoint()
        done.append(judged.where("not open").groupBy("sheet").agg(
            *(F.first(c).alias(c) for c in ("n_all", "n", "dispersion", "sx", "sy", "sz"))).checkpoint())
        kept = judged.where(F.col("open") & (F.col("apart") <= limit)).select("sheet", "x", "y", "z", "n_all")
        if kept.isEmpty():
            break
    means = reduce(DataFrame.unionByName, done)
    return means.withColumn("mean", fisher_from_sums(means)).select(
        "sheet", "n_all", (F.col("n_all") - F.col("n")).alias("n_cut"),
        F.when(F.col("dispersion") < NO_DISPERSION, 0.0).otherwise(F.col("dispersion")).alias("dispersion"),
        "mean.mean_lon", "mean.mean_lat", "mean.k", "mean.a95")
