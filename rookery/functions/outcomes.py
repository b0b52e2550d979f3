"""Game outcomes.  The stored outcome is always White's: 'win', 'loss' or 'draw'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def white_outcome(white_result: Column, black_result: Column) -> Column:
    """'win' if White's result is 'win' (any case), else 'loss' if Black's is, else 'draw'."""
    return (
        F.when(F.lower(white_result) == "win", F.lit("win"))
        .when(F.lower(black_result) == "win", F.lit("loss"))
        .otherwise(F.lit("draw"))
    )


def flip_outcome(outcome: Column) -> Column:
    """Black's view of White's outcome; anything else, NULL included, is a draw."""
    return (
        F.when(outcome == "win", F.lit("loss"))
        .when(outcome == "loss", F.lit("win"))
        .otherwise(F.lit("draw"))
    )
