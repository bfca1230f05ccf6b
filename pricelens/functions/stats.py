"""Statistical column expressions that stay in the JVM."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def t_two_sided_p(z: Column, df: Column) -> Column:
    """Two-sided Student-t p-value written through the incomplete beta function.

    For a t statistic with ``df`` degrees of freedom, p = I_z(df/2, 1/2) with
    z = df / (df + t^2). For a least-squares slope z equals SSE / Syy, which
    avoids forming t at all. The regularised incomplete beta comes from
    commons-math3, which ships with Spark, so no Python worker is involved.
    """
    zc = F.least(F.greatest(z.cast("double"), F.lit(0.0)), F.lit(1.0))
    a = df.cast("double") / F.lit(2.0)
    beta = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        zc,
        a,
        F.lit(0.5),
    ).cast("double")
    return F.when(z.isNotNull() & (df > 0), beta)


def equal_width_bin_right_closed(x: Column, lo: Column, hi: Column, n: int) -> Column:
    """1-based equal-width bin between lo and hi, right-closed like ``pandas.cut``.

    The bin is 1 plus the number of inner edges ``i * ((hi - lo) / n) + lo``,
    i = 1..n-1, strictly below x. A constant column lands in bin ceil(n / 2).
    A null value gets bin 1.
    """
    xd = x.cast("double")
    step = (hi - lo) / F.lit(float(n))
    below = None
    for i in range(1, n):
        edge = F.lit(float(i)) * step + lo
        term = F.when(edge < xd, F.lit(1)).otherwise(F.lit(0))
        below = term if below is None else below + term
    bin_ = F.lit(1) + (below if below is not None else F.lit(0))
    return (
        F.when(xd.isNull(), F.lit(1))
        .when(hi == lo, F.lit((n + 1) // 2))
        .otherwise(bin_)
        .cast("int")
    )


def equal_width_bin_left_closed(x: Column, lo: Column, width: Column, n: int) -> Column:
    """1-based left-closed equal-width bin; the last bin also holds the maximum."""
    return (
        F.when(width == 0, F.lit(1))
        .otherwise(F.least(F.floor((x - lo) / width) + F.lit(1), F.lit(n)))
        .cast("int")
    )


def _special(function: str, *arguments: Column) -> Column:
    """A static function of commons-math3's ``special`` package."""
    owner, name = function.split(".")
    return F.reflect(F.lit(f"org.apache.commons.math3.special.{owner}"), F.lit(name), *arguments).cast("double")


def chi_square_upper_p(x: Column, df: Column) -> Column:
    """Probability that a chi-square variable with ``df`` degrees of freedom exceeds x."""
    return _special("Gamma.regularizedGammaQ", df.cast("double") / F.lit(2.0), F.greatest(x.cast("double"), F.lit(0.0)) / F.lit(2.0))


def t_critical(df: Column, alpha: float = 0.05) -> Column:
    """The value that a Student t variable exceeds in size with probability ``alpha``, at most 0.3.

    Newton steps on the two-sided tail. It falls and flattens, so steps from
    the left never pass the root; the slowest case, df = 1, takes about ten.
    """
    v = df.cast("double")
    log_scale = _special("Gamma.logGamma", (v + 1) / 2) - _special("Gamma.logGamma", v / 2) - F.log(v * F.lit(math.pi)) / 2

    def step(state: Column, _: Column) -> Column:
        t, scale, n = state["t"], state["scale"], state["n"]
        tail = t_two_sided_p(n / (n + t * t), n)
        density = F.exp(scale - (n + 1) / 2 * F.log1p(t * t / n))
        return F.struct((t + (tail - alpha) / (2 * density)).alias("t"), scale.alias("scale"), n.alias("n"))

    start = F.struct(F.lit(1.0).alias("t"), log_scale.alias("scale"), v.alias("n"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(30)), start, step, lambda state: state["t"])
