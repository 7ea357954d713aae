"""What each factor earns when the others are held constant, by one regression per date."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.arith import finite
from panelforge.functions.ranks import average_rank
from panelforge.operators.cross_section import RANK_SCALE

DATE = "trade_date"


def solve_exactly(matrix: list[list[int]], right: list[float]) -> list[float] | None:
    """Solution of a small linear system without rounding; None if its columns depend on each other."""
    rows = [[Fraction(x) for x in row] + [Fraction(b)] for row, b in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next((r for r in range(i, len(rows)) if rows[r][i]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(len(rows)):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [float(row[-1]) for row in rows]


def daily_premia(rows: DataFrame, factors: Sequence[str]) -> DataFrame:
    """``(trade_date, n, <factors>)``: coefficients of each date's regression of ``label`` on the ranked factors.

    A date's rows are those with all factors and the label finite.  Dates with
    fewer than two more rows than factors, or with factors whose ranks depend
    on each other, are left out.  Twice a rank less its mean is a whole number,
    so the sums of products are exact and so is the test for dependence; an
    intercept drops out.  A date is summed before it is solved, so no task
    holds its rows.
    """
    known = rows.where(finite("label"))
    for c in factors:
        known = known.where(finite(c))
    day = Window.partitionBy(DATE)
    n = F.count(F.lit(1)).over(day)
    ranks = [(2 * average_rank(c, [DATE]) - n - 1).cast("long").alias(c) for c in factors]
    ranked = known.select(DATE, n.alias("n"), (F.col("label") - F.avg("label").over(day)).alias("label"), *ranks)
    pairs = [(i, j) for i in range(len(factors)) for j in range(i, len(factors))]
    products = F.array(*[F.sum((F.col(factors[i]) * F.col(factors[j])).cast("decimal(20,0)")).cast("string") for i, j in pairs])
    sums = ranked.groupBy(DATE).agg(F.first("n").alias("n"), products.alias("products"), F.array(*[F.sum(F.col(c) * F.col("label")) for c in factors]).alias("right"))

    def solve(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for date, size, products, right in frame.itertuples(index=False):
                matrix = [[0] * len(factors) for _ in factors]
                for (i, j), x in zip(pairs, products):
                    matrix[i][j] = matrix[j][i] = int(x)
                slopes = solve_exactly(matrix, right)
                if slopes is not None:
                    # A step of the whole number is RANK_SCALE / 2n of the scaled rank.
                    found.append((date, size, *[b * 2 * size / RANK_SCALE for b in slopes]))
            yield pd.DataFrame(found, columns=[DATE, "n", *factors])

    return sums.where(F.col("n") >= len(factors) + 2).mapInPandas(solve, f"{DATE} date, n long, " + ", ".join(f"{c} double" for c in factors))


def factor_premia(daily: DataFrame, factors: Sequence[str]) -> DataFrame:
    """``(factor, premium, t_stat, positive, n_days)`` over the dates of ``daily``; a row for every factor, even without dates."""
    n = F.count(F.lit(1))
    found = lambda c: F.struct(
        F.lit(c).alias("factor"),
        F.avg(c).alias("premium"),
        F.try_divide(F.avg(c), F.stddev_samp(c) / F.sqrt(n)).alias("t_stat"),
        F.avg((F.col(c) > 0).cast("double")).alias("positive"),
        n.alias("n_days"),
    )
    return daily.agg(F.array(*map(found, factors)).alias("rows")).select(F.inline("rows"))
