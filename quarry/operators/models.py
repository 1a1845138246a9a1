"""Learned models trained and applied with Spark ML.

- Sport classifier: predicts a workout's sport (lower-cased) from its heart
  rates and length with a random forest.
- Match result model: predicts home win, draw or away win from each team's
  record in earlier matches of the same season, with multinomial logistic
  regression.

Both hold out a deterministic part of the data (rows whose line number is a
multiple of five) for evaluation and train on the rest.  The sport
classifier returns predictions for the held-out workouts; the match model
returns every match, flagged when it was held out.  Training is distributed by Spark ML;
features are built with window functions over small per-team partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.league import team_rows

HELD_OUT_EVERY = 5
SPORT_FEATURES = ["averageHR", "maxHR", "length", "hr_spread"]


def _held_out(line_no) -> F.Column:
    return line_no % HELD_OUT_EVERY == 0


def sport_examples(recs: DataFrame) -> DataFrame:
    """Usable workouts with features and the lower-cased sport label."""
    usable = recs.where(
        F.col("sportType").isNotNull()
        & F.col("averageHR").isNotNull()
        & F.col("maxHR").isNotNull()
        & F.col("length").isNotNull()
    )
    return usable.select(
        "file",
        "line_no",
        F.col("averageHR").cast("double").alias("averageHR"),
        F.col("maxHR").cast("double").alias("maxHR"),
        F.col("length").cast("double").alias("length"),
        (F.col("maxHR") - F.col("averageHR")).cast("double").alias("hr_spread"),
        F.lower("sportType").alias("sport"),
    )


def sport_classifier(recs: DataFrame, trees: int = 30, depth: int = 10, seed: int = 7) -> DataFrame:
    """``file, line_no, predicted`` for every held-out usable workout.

    Thirty trees of depth ten reach about 0.68-0.70 held-out accuracy on the
    workout tables while keeping each task's split statistics small enough
    for a 1 GiB heap.
    """
    examples = sport_examples(recs)
    # Fitting passes over the examples many times; the lines are parsed for the first pass only.
    train = examples.where(~_held_out(F.col("line_no"))).select("sport", *SPORT_FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    test = examples.where(_held_out(F.col("line_no")))
    indexer = StringIndexer(inputCol="sport", outputCol="label", handleInvalid="keep").fit(train)
    pipeline = Pipeline(
        stages=[
            indexer,
            VectorAssembler(inputCols=SPORT_FEATURES, outputCol="features"),
            RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed),
            IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels),
        ]
    )
    model = pipeline.fit(train)
    train.unpersist()
    return model.transform(test).select("file", "line_no", "predicted")


def match_features(matches: DataFrame) -> DataFrame:
    """Per match: each side's record in earlier matches of the same file.

    Earlier means a smaller line number in the file.  For both teams:
    games played before, points per game, goal difference per game and share
    of wins, all 0 before a team's first match.
    """
    rows = team_rows(matches).join(matches.select("file", "match_id", "line_no"), ["file", "match_id"])
    before = Window.partitionBy("file", "team").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    won = (F.col("goals_for") > F.col("goals_against")).cast("int")
    hist = rows.select(
        "file",
        "match_id",
        "side",
        F.count(F.lit(1)).over(before).alias("games"),
        F.coalesce(F.sum("points").over(before), F.lit(0)).alias("pts"),
        F.coalesce(F.sum(F.col("goals_for") - F.col("goals_against")).over(before), F.lit(0)).alias("gd"),
        F.coalesce(F.sum(won).over(before), F.lit(0)).alias("wins"),
    )
    per_game = hist.select(
        "file",
        "match_id",
        "side",
        F.col("games").cast("double").alias("games"),
        (F.col("pts") / F.greatest(F.col("games"), F.lit(1))).alias("ppg"),
        (F.col("gd") / F.greatest(F.col("games"), F.lit(1))).alias("gdpg"),
        (F.col("wins") / F.greatest(F.col("games"), F.lit(1))).alias("winrate"),
    )
    home = per_game.where(F.col("side") == "home").drop("side")
    away = per_game.where(F.col("side") == "away").drop("side")
    for c in ("games", "ppg", "gdpg", "winrate"):
        home = home.withColumnRenamed(c, "home_" + c)
        away = away.withColumnRenamed(c, "away_" + c)
    outcome = (
        F.when(F.col("home_goals") > F.col("away_goals"), "H")
        .when(F.col("home_goals") == F.col("away_goals"), "D")
        .otherwise("A")
    )
    base = matches.select("file", "match_id", "line_no", "home_team", "away_team", outcome.alias("result"))
    return base.join(home, ["file", "match_id"]).join(away, ["file", "match_id"])


MATCH_FEATURES = [
    "home_games", "home_ppg", "home_gdpg", "home_winrate",
    "away_games", "away_ppg", "away_gdpg", "away_winrate",
]


def match_result_model(matches: DataFrame) -> DataFrame:
    """Every match with its actual and predicted result (H, D or A) and probabilities.

    The model is fitted on matches whose line number is not a multiple of
    five; ``held_out`` marks the others, on which accuracy should be judged.
    """
    examples = match_features(matches)
    train = examples.where(~_held_out(F.col("line_no")))
    indexer = StringIndexer(inputCol="result", outputCol="label").fit(train)
    pipeline = Pipeline(
        stages=[
            indexer,
            VectorAssembler(inputCols=MATCH_FEATURES, outputCol="features"),
            LogisticRegression(family="multinomial", maxIter=50, regParam=0.01),
            IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(examples.withColumn("held_out", _held_out(F.col("line_no"))))
    p = vector_to_array("probability")
    labels = indexer.labels
    prob_cols = [
        (p[labels.index(k)] if k in labels else F.lit(0.0)).alias(name)
        for k, name in (("H", "p_home"), ("D", "p_draw"), ("A", "p_away"))
    ]
    return scored.select(
        "file", "match_id", "home_team", "away_team", "held_out", "result", "predicted", *prob_cols
    )
