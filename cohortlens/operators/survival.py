"""Survival curves by the product-limit estimate, from one row per patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survival_curve(patients: DataFrame, group: str) -> DataFrame:
    """``group, day, at_risk, deaths, survival`` for every day on which someone of a group died.

    ``patients`` holds ``group``, ``day`` and ``died``: whether the patient died that day or was
    last seen alive. Patients are counted per day first, so a window sees at most one row per day.
    """
    days = patients.groupBy(group, "day").agg(F.count("*").alias("_left"), F.count_if("died").alias("deaths"))
    onward = Window.partitionBy(group).orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.partitionBy(group).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("at_risk", F.sum("_left").over(onward)).where("deaths > 0") \
        .withColumn("survival", F.product(1 - F.col("deaths") / F.col("at_risk")).over(so_far)) \
        .select(group, "day", "at_risk", "deaths", "survival")
