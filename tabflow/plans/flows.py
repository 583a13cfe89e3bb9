"""Callers' own functions and stages at work in flows over claims, passengers, requests and rides."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions import geo, numeric
from tabflow.operators import flow
from tabflow.plans import rides
from tabflow.session import output_dir
from tabflow.sources.tables import read_table


class LevelShares:
    """Replace a level by its share of the fitting rows; unseen levels and nulls get 0.

    An example of a caller's own encoder: anything with ``fit`` and ``transform`` will do.
    What it learns stays a table, so a column may have any number of levels.
    """

    def __init__(self, columns: dict[str, str]):
        self.columns = columns

    def fit(self, df: DataFrame) -> "LevelShares":
        n = df.count()
        cells = F.explode(F.create_map(*[c for name in self.columns for c in (F.lit(name), F.col(name).cast("string"))]))
        fitted = LevelShares(self.columns)
        fitted.shares = (df.select(cells.alias("column", "level")).groupBy("column", "level")
                         .agg((F.count("*") / F.lit(n)).alias("share")))
        return fitted

    def transform(self, df: DataFrame) -> DataFrame:
        for name, out in self.columns.items():
            own = self.shares.where(F.col("column") == name).select(F.col("level").alias("_level"), F.col("share").alias(out))
            df = (df.join(own, F.col(name).cast("string") == F.col("_level"), "left")
                  .drop("_level").withColumn(out, F.coalesce(out, F.lit(0.0))))
        return df


def claim_level_shares(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """How common each claim's cat1 and cat116 are among four fifths of the claims.

    The flow with the encoder in it is saved, loaded and applied to all claims.
    """
    claims = read_table(spark, data_dir, "claims")
    shares = {"cat1": "cat1_share", "cat116": "cat116_share"}
    path = f"{output_dir(spark, 'claim_level_shares', out)}/flow"
    chain = Pipeline(stages=[flow.Fit(LevelShares(shares)), flow.Step(lambda df: df.select("id", *shares.values()))])
    chain.fit(claims.where("id % 5 <> 0")).write().overwrite().save(path)
    return PipelineModel.load(path).transform(claims)


def family_fares(df: DataFrame) -> DataFrame:
    size = F.col("SibSp") + F.col("Parch") + 1
    return df.select("PassengerId", size.alias("family_size"), (F.col("Fare") / size).alias("fare_per_person"))


def passenger_family_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family size and fare per head, by a function from table to table used as a step."""
    passengers = read_table(spark, data_dir, "passengers")
    return Pipeline(stages=[flow.Step(family_fares)]).fit(passengers).transform(passengers)


VOTES = ["requester_upvotes_minus_downvotes_at_request", "number_of_upvotes_of_request_at_retrieval"]


def signed_log(x: Column) -> Column:
    return F.when(~F.isnan(x), F.signum(x) * F.log1p(F.abs(x)))


def request_vote_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-tailed vote counts on a signed logarithmic scale."""
    requests = read_table(spark, data_dir, "requests")
    return flow.on_columns(VOTES, signed_log).transform(requests).select("request_id", *VOTES)


CONTS = [f"cont{i}" for i in range(1, 15)]


def largest_value(row: dict[str, Any]) -> dict[str, Any]:
    known = [(name, value) for name, value in row.items() if value is not None]
    return {"n_missing": len(row) - len(known), "top_cont": max(known, key=lambda cell: cell[1])[0] if known else None}


def claim_largest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim, how many continuous values are missing and which is largest."""
    step = flow.on_rows(largest_value, CONTS, "n_missing int, top_cont string")
    return step.transform(read_table(spark, data_dir, "claims").select("id", *CONTS)).select("id", "n_missing", "top_cont")


def request_counter_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped, squashed and rounded request counters; missing values stay missing."""
    votes = numeric.nan_to_null("requester_upvotes_minus_downvotes_at_request")
    days = numeric.nan_to_null("requester_days_since_first_post_on_reddit")
    return (read_table(spark, data_dir, "requests")
            .select("request_id", numeric.clip(votes, -50.0, 200.0).alias("v_clipped"), days.alias("_days"))
            .withColumn("v_sigmoid", numeric.sigmoid(F.col("v_clipped") / 50))
            .select("request_id", "v_clipped", "v_sigmoid", numeric.logit("v_sigmoid").alias("v_logit"),
                    F.rint("_days").alias("d_rounded"), F.when(F.col("_days") > 0, F.col("_days")).alias("d_known")))


class DistanceLine:
    """Least squares on the distance; equal distances give a flat line through the mean."""

    def fit(self, df: DataFrame) -> "DistanceLine":
        self.slope, self.intercept = df.agg(F.regr_slope("label", "distance_km").alias("slope"), F.avg("label")).first()
        middle = df.agg(F.avg("distance_km")).first()[0]
        self.slope = self.slope or 0.0
        self.intercept = None if self.intercept is None else self.intercept - self.slope * (middle or 0.0)
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", F.lit(self.intercept).cast("double") + F.lit(self.slope) * F.col("distance_km"))


def fare_on_log_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares by a line fitted to their logarithm, mapped back to the fare scale."""
    clean = rides.clean_rides(read_table(spark, data_dir, "trips")).withColumn("distance_km", geo.trip_distance_km())
    line = flow.OnTarget(DistanceLine(), "fare_amount", F.log1p, F.expm1, "fare_pred")
    return line.fit(clean).transform(clean).select("trip_id", "fare_pred")
