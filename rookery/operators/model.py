"""Outcome model: multinomial logistic regression on ratings and time class.

Trained with Spark ML on games that ended before a cut-off and scored on the
rest, so the model never sees the games it predicts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CUTOFF = "2024-07-01 00:00:00"
# A fit that needs more is reported as an error.
MAX_ITERATIONS = 200

# Label index of each outcome (White's view).
LABELS = ["win", "draw", "loss"]


def _rows(games: DataFrame) -> DataFrame:
    label = F.when(F.col("outcome") == "win", 0.0).when(F.col("outcome") == "draw", 1.0).otherwise(2.0)
    return games.where((F.col("white_rating") > 0) & (F.col("black_rating") > 0)).select(
        "game_id",
        "end_time",
        F.col("rating_diff").cast("double").alias("rating_diff"),
        F.col("white_rating").cast("double").alias("white_rating"),
        F.col("black_rating").cast("double").alias("black_rating"),
        F.coalesce("time_class", F.lit("none")).alias("time_class"),
        label.alias("label"),
    )


def outcome_model(games: DataFrame, cutoff: str = DEFAULT_CUTOFF, reg: float = 0.001) -> DataFrame:
    """Predicted outcome and class probabilities for every game after ``cutoff``."""
    cut = F.lit(_dt.datetime.fromisoformat(cutoff).isoformat(sep=" ")).cast("timestamp_ntz")
    rows = _rows(games)
    train = rows.where(F.col("end_time") < cut)
    test = rows.where(F.col("end_time") >= cut)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="time_class", outputCol="tc_index", handleInvalid="keep"),
            OneHotEncoder(inputCols=["tc_index"], outputCols=["tc_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["rating_diff", "white_rating", "black_rating", "tc_vec"], outputCol="features"
            ),
            LogisticRegression(family="multinomial", regParam=reg, maxIter=MAX_ITERATIONS),
        ]
    )
    model = pipeline.fit(train)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the outcome model did not converge in {MAX_ITERATIONS} iterations")
    scored = model.transform(test).select("game_id", vector_to_array("probability").alias("p"))
    p = F.col("p")
    probs = [F.coalesce(F.try_element_at(p, F.lit(i + 1)), F.lit(0.0)) for i in range(len(LABELS))]
    best = F.array_position(F.array(*probs), F.array_max(F.array(*probs)))
    return scored.select(
        "game_id",
        F.element_at(F.array(*[F.lit(x) for x in LABELS]), best.cast("int")).alias("predicted"),
        probs[0].alias("p_win"),
        probs[1].alias("p_draw"),
        probs[2].alias("p_loss"),
    )
