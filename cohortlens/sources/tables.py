"""Typed readers for the Parquet tables of the cohort domain.

Each reader pins the schema so that a query plan never depends on what a file
happens to contain, and returns a lazy DataFrame: filters and projections the
caller adds are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampType()
B = T.BooleanType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "expression_values": _schema(
        ("sample_id", S), ("feature", S), ("value", D), ("run_id", S), ("loaded_at", TS)),
    "specimens": _schema(
        ("sample_id", S), ("cancer_type", S), ("patient_id", S), ("gender", S), ("race", S),
        ("age_at_diagnosis", S), ("age_at_initial_pathologic_diagnosis", S),
        ("vital_status", S), ("days_to_death", S), ("days_to_last_followup", S),
        ("pathologic_stage", S), ("tumor_grade", S), ("platelet_count", S),
        ("ecog_score", S), ("tobacco_smoking_age_started", S), ("form_completion_date", S)),
    "cohorts": _schema(("cancer_type", S), ("cancer_type_full", S)),
    "districts": _schema(
        ("id", L), ("med_inc", D), ("house_age", D), ("ave_rooms", D), ("ave_bedrms", D),
        ("population", D), ("ave_occup", D), ("latitude", D), ("longitude", D),
        ("med_house_value", D)),
    "biopsies": _schema(
        ("id", L), ("mean_radius", D), ("mean_texture", D), ("mean_perimeter", D),
        ("mean_area", D), ("mean_smoothness", D), ("mean_compactness", D),
        ("mean_concavity", D), ("mean_concave_points", D), ("mean_symmetry", D),
        ("mean_fractal_dimension", D), ("diagnosis", I)),
    "blooms": _schema(
        ("id", L), ("sepal_length", D), ("sepal_width", D), ("petal_length", D),
        ("petal_width", D), ("species", I)),
    "typing_sessions": _schema(
        ("session_id", L), ("user_id", L), ("prompt", S), ("created_at", TS)),
    "keystrokes": _schema(
        ("session_id", L), ("seq", L), ("ts", TS), ("kind", S), ("key", S), ("ctrl", B),
        ("meta", B), ("pos", I), ("text", S), ("received_at", TS)),
}

# Feature column lists of the labelled datasets, in their stored order.
DISTRICT_FEATURES = ["med_inc", "house_age", "ave_rooms", "ave_bedrms", "population",
                     "ave_occup", "latitude", "longitude"]
DISTRICT_TARGET = "med_house_value"
BIOPSY_FEATURES = ["mean_radius", "mean_texture", "mean_perimeter", "mean_area",
                   "mean_smoothness", "mean_compactness", "mean_concavity",
                   "mean_concave_points", "mean_symmetry", "mean_fractal_dimension"]
BLOOM_FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its fixed schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
