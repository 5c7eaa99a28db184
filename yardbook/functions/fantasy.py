"""Standard fantasy scoring expressions for the plays table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardbook.functions.plays import has_outcome, is_type


def is_reception() -> Column:
    return is_type("target") & has_outcome("complete")


def fantasy_hundredths() -> Column:
    """Return the row's standard fantasy points times 100, as an integer so sums are exact.

    Passing earns 0.04 per yard and 4 per touchdown, rushing and receiving 0.1 and 6. A passer's
    interception or a ball carrier's fumble costs 2, and a field goal earns 3.
    """
    yards = F.coalesce(F.col("yards").cast("bigint"), F.lit(0))
    touchdown = F.coalesce(F.col("touchdown").cast("bigint"), F.lit(0))

    def turnover_penalty(outcome: str) -> Column:
        return F.when(has_outcome(outcome), 200).otherwise(0)

    return (
        F.when(
            is_type("pass"),
            4 * yards + 400 * touchdown - turnover_penalty("interception"),
        )
        .when(
            is_type("rush", "target"),
            10 * yards + 600 * touchdown - turnover_penalty("fumble"),
        )
        .when(is_type("kick") & has_outcome("good"), 300)
        .otherwise(0)
    )
