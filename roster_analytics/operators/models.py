"""Models fitted with Spark MLlib on recorded answers and careers.

Logistic fits use MLlib's distributed L-BFGS with ``standardization=False``,
so the penalty applies to the coefficients as written.  MLlib minimises the
mean log-loss plus ``regParam / 2`` times the squared norm (intercept not
penalised), which maps the answer model's objective exactly:

mean loss + 0.005 * sum(w^2)  ->  ``regParam = 0.01``.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

ANSWER_FEATURES = ["level", "n_teams", "number_of_seasons", "is_easy", "is_normal"]
# Convergence settings: tight enough that fitted values are far inside 0.1% of the optimum.
TIGHT = {"maxIter": 1000, "tol": 1e-9, "elasticNetParam": 0.0, "standardization": False}


def answer_model_rows(training: DataFrame) -> DataFrame:
    """Feature columns of the answer model; a missing season count counts as 0."""
    return training.select(
        F.col("y").cast("double"),
        F.col("level").cast("double"),
        F.coalesce(F.col("n_teams"), F.lit(0)).cast("double").alias("n_teams"),
        F.coalesce(F.col("number_of_seasons"), F.lit(0)).cast("double").alias("number_of_seasons"),
        (F.col("difficulty") == "Easy").cast("double").alias("is_easy"),
        (F.col("difficulty") == "Normal").cast("double").alias("is_normal"))


def correct_answer_model(training: DataFrame) -> DataFrame:
    """Weights of P(correct) = logistic(w . x) over the answer features plus an intercept."""
    rows = VectorAssembler(inputCols=ANSWER_FEATURES, outputCol="features").transform(answer_model_rows(training))
    rows = rows.cache()
    model = LogisticRegression(featuresCol="features", labelCol="y", regParam=0.01, fitIntercept=True,
                               **TIGHT).fit(rows)
    rows.unpersist()
    if model.summary.totalIterations >= TIGHT["maxIter"]:
        raise RuntimeError("the answer model did not converge")
    weights = [("intercept", float(model.intercept))]
    weights += [(name, float(w)) for name, w in zip(ANSWER_FEATURES, model.coefficients.toArray())]
    return training.sparkSession.createDataFrame(weights, "feature string, weight double")


def player_difficulty_model(training: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Joint session ability ``a`` and player difficulty ``b`` with P(correct) = 1 / (1 + exp(b - a)).

    Minimises the summed log-loss plus half the sum of all squares.  Sessions and
    players take Newton steps in turn; every step is one grouped aggregation, so
    no parameter vector ever leaves the executors.  The penalty makes the
    objective strongly convex with constant 1, so no parameter is further from
    the minimum than the length of the gradient, and the rounds end when that is
    below ``tolerance``.
    """
    ensure_checkpoint_dir(training.sparkSession)
    answers = (training.groupBy("session_id", "player_name")
               .agg(F.count("*").alias("n"), F.sum(F.col("y").cast("double")).alias("right")).checkpoint())
    state = answers.withColumns({"a": F.lit(0.0), "b": F.lit(0.0)})
    p = 1 / (1 + F.exp(F.col("b") - F.col("a")))
    curve = F.sum(F.col("n") * p * (1 - p)) + 1
    ability = F.sum(F.col("n") * p - F.col("right")) + F.first("a")
    difficulty = F.sum(F.col("right") - F.col("n") * p) + F.first("b")
    while True:
        sessions = state.groupBy("session_id").agg((F.first("a") - ability / curve).alias("a"))
        state = state.drop("a").join(sessions, "session_id")
        players = state.groupBy("player_name").agg((F.first("b") - difficulty / curve).alias("b"))
        state = state.drop("b").join(players, "player_name").select(*answers.columns, "a", "b").checkpoint()
        slopes = (state.groupBy("session_id").agg(ability.alias("slope")).select("slope")
                  .union(state.groupBy("player_name").agg(difficulty.alias("slope")).select("slope")))
        if slopes.agg(F.coalesce(F.sum(F.col("slope") ** 2), F.lit(0.0))).first()[0] < tolerance ** 2:
            return state.groupBy("player_name").agg(
                F.first("b").alias("difficulty"), F.sum("n").alias("responses"), F.sum("right").cast("long").alias("correct"))


CAREER_FEATURES = ["seasons", "clubs", "n_competitions", "games", "minutes"]


def career_clusters(summary: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means clusters of careers over log-scaled, standardised career measures."""
    summary = summary.persist()  # scaling, clustering and the result each read it
    rows = summary.select("player_id", "seasons", "clubs", F.size("competitions").alias("n_competitions"),
                          "games", "minutes")
    logged = rows.select("player_id", *CAREER_FEATURES,
                         *[F.log1p(F.col(c).cast("double")).alias(f"_l_{c}") for c in CAREER_FEATURES])
    vec = VectorAssembler(inputCols=[f"_l_{c}" for c in CAREER_FEATURES], outputCol="_raw").transform(logged)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, maxIter=100, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select("player_id", F.col("cluster").cast("int"), *CAREER_FEATURES)
