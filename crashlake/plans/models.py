"""Models over the accident data, trained and applied with Spark ML.

Training data are assembled with DataFrame operations and fed to Spark ML
estimators, which aggregate gradients or cluster statistics across
executors; the driver holds only model coefficients or centres.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import StorageLevel

from crashlake.functions.parsing import parse_number
from crashlake.plans.accident_lake import RawZone, Star, typed_columns
from crashlake.session import job_root

# ---------------------------------------------------------------------------
# Spatial hotspots


def hotspot_clusters(
    spark: SparkSession, raw_dir: str, k: int = 8, seed: int = 7, max_iter: int = 30
) -> DataFrame:
    """k-means hotspots of accident start locations.

    One row per cluster: its centre, the accidents assigned to it, the
    states they fall in and the mean distance of its points from the centre
    in degrees.  Rows without a parsable latitude and longitude are left
    out.  The point set is persisted for the iterations (memory, spilling to
    disk), so the raw table is scanned once.
    """
    records = RawZone.read(spark, raw_dir).records
    points = records.select(
        "state",
        parse_number("start_lat").alias("lat"),
        parse_number("start_lng").alias("lng"),
    ).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    features = VectorAssembler(inputCols=["lat", "lng"], outputCol="features").transform(points)
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(features)
        centres = spark.createDataFrame(
            [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
            "cluster int, center_lat double, center_lng double",
        )
        assigned = model.transform(features).select("cluster", "state", "lat", "lng")
        summary = (
            assigned.join(F.broadcast(centres), "cluster")
            .groupBy("cluster", "center_lat", "center_lng")
            .agg(
                F.count(F.lit(1)).alias("accidents"),
                F.count_distinct("state").alias("states"),
                F.avg(F.sqrt((F.col("lat") - F.col("center_lat")) ** 2 + (F.col("lng") - F.col("center_lng")) ** 2)).alias("mean_distance_deg"),
            )
        )
        # Write the small summary to the checkpoint folder before the point
        # set is released, so reading it never recomputes the clustering.
        result = summary.checkpoint(eager=True)
    finally:
        features.unpersist()
    return result


# ---------------------------------------------------------------------------
# Severity classifier

# Severity is close to independent of most inputs; the weather label and the
# weather measures carry what signal there is, so the model uses those.
CATEGORICAL = ["weather_condition"]
NUMERIC = ["visibility", "precipitation", "temperature", "wind_speed", "humidity"]
REG_PARAMS = (0.03, 0.1, 0.3, 1.0)


def severity_examples(records: DataFrame) -> DataFrame:
    """One row per distinct (id, landed_at) with a parsed severity of 1-4
    and a parsed start time: label, year and model inputs."""
    t = typed_columns()
    rows = records.select(
        "id", "landed_at", *CATEGORICAL,
        t["datetime"].alias("datetime"), t["severity"].alias("sev"),
        *[t[m].alias(m) for m in NUMERIC],
    ).where(F.col("sev").between(1, 4) & F.col("datetime").isNotNull())
    rows = rows.dropDuplicates(["id", "landed_at"])
    return rows.withColumns({
        "label": F.col("sev").isin(3, 4).cast("double"),
        "year": F.year("datetime"),
        **{c: F.coalesce(F.col(c), F.lit("(none)")) for c in CATEGORICAL},
    })


def severity_pipeline(reg_param: float) -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    onehot = [f"{c}_vec" for c in CATEGORICAL]
    imputed = [f"{c}_imp" for c in NUMERIC]
    stages = [
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
        Imputer(inputCols=NUMERIC, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=onehot + imputed, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=reg_param),
    ]
    return Pipeline(stages=stages)


def brier_score(model: PipelineModel, examples: DataFrame) -> float:
    """Mean squared error of the predicted severe probability."""
    p = vector_to_array(F.col("probability"))[1]
    return model.transform(examples).agg(F.avg((p - F.col("label")) ** 2)).first()[0]


def select_reg_param(train: DataFrame, last_year: int) -> float:
    """Pick the regularisation that scores best on the last training year
    when fitted on the years before it (a time-ordered hold-out)."""
    early, held_out = train.where(F.col("year") < last_year), train.where(F.col("year") == last_year)
    scores = {r: brier_score(severity_pipeline(r).fit(early), held_out) for r in REG_PARAMS}
    return min(scores, key=scores.get)


def severity_classifier(
    spark: SparkSession,
    raw_dir: str,
    model_path: str | None = None,
    train_years: tuple[int, int] = (2016, 2018),
    score_year: int = 2019,
) -> DataFrame:
    """Train on the training years, save the fitted pipeline, score the
    scoring year: (id, landed_at, p_severe)."""
    model_path = model_path or job_root(spark, raw_dir, "severity_model")
    examples = severity_examples(RawZone.read(spark, raw_dir).records)
    train = examples.where(F.col("year").between(*train_years)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reg = select_reg_param(train, train_years[1])
        model = severity_pipeline(reg).fit(train)
    finally:
        train.unpersist()
    model.write().overwrite().save(model_path)
    return score_severity(spark, model_path, examples.where(F.col("year") == score_year))


def score_severity(spark: SparkSession, model_path: str, examples: DataFrame) -> DataFrame:
    """Apply a saved severity pipeline to prepared examples."""
    model = PipelineModel.load(model_path)
    scored = model.transform(examples)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select("id", "landed_at", p.alias("p_severe"))


# ---------------------------------------------------------------------------
# Monthly count forecast


def monthly_count_forecast(
    spark: SparkSession, raw_dir: str, fit_years: tuple[int, int] = (2016, 2018),
    forecast_year: int = 2019, prior_weight: float = 3.0,
) -> DataFrame:
    """Forecast each state's monthly fact counts for ``forecast_year``.

    forecast = (state's count in the last fitted year) x (growth of the
    all-state total over that year) x (state's seasonal share of month m).
    The seasonal share pools the state's full fitted years and is shrunk
    toward the all-state profile with weight ``prior_weight`` (in months of
    data), so small states do not chase noise.  Only aggregated series are
    joined, a few hundred rows per state; the yearly totals and the
    twelve-month profile come to the driver as constants.
    """
    view = Star.build(spark, raw_dir).view
    lo, hi = fit_years
    monthly = (
        view.where(F.col("year").between(lo, hi))
        .groupBy("state_code", "year", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    ).persist(StorageLevel.MEMORY_AND_DISK)
    yearly = {r["year"]: r["t"] for r in monthly.groupBy("year").agg(F.sum("n").alias("t")).collect()}
    growth = yearly[hi] / yearly[hi - 1] if yearly.get(hi) and yearly.get(hi - 1) else 1.0
    growth = growth ** (forecast_year - hi)
    # The first fitted year may be partial, so the profile uses later years.
    full = monthly.where(F.col("year") > lo) if hi > lo else monthly
    by_month = {r["month"]: r["m"] for r in full.groupBy("month").agg(F.sum("n").alias("m")).collect()}
    total = float(sum(by_month.values())) or 1.0
    profile = spark.createDataFrame(
        [(m, by_month.get(m, 0) / total) for m in range(1, 13)], "month int, g_share double"
    )
    state_month = full.groupBy("state_code", "month").agg(F.sum("n").alias("sm"))
    state_total = full.groupBy("state_code").agg(F.sum("n").alias("st"))
    level = monthly.where(F.col("year") == hi).groupBy("state_code").agg(F.sum("n").alias("level"))
    grid = monthly.select("state_code").distinct().withColumn(
        "month", F.explode(F.sequence(F.lit(1), F.lit(12)))
    )
    share = (F.coalesce("sm", F.lit(0)) + prior_weight * F.col("g_share")) / (
        F.coalesce("st", F.lit(0)) + prior_weight
    )
    out = (
        grid.join(state_month, ["state_code", "month"], "left")
        .join(state_total, "state_code", "left")
        .join(F.broadcast(profile), "month", "left")
        .join(level, "state_code", "left")
        .select(
            "state_code",
            F.col("month").cast("int"),
            F.greatest(F.lit(0.0), F.coalesce("level", F.lit(0)) * F.lit(growth) * share)
            .cast("double")
            .alias("forecast"),
        )
    )
    try:
        return out.checkpoint(eager=True)
    finally:
        monthly.unpersist()
