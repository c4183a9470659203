"""Cohort exploration jobs over the measurement matrix and clinical metadata.

The flow: pick a cohort's samples, pick features, summarize them per group,
and assemble a per-sample analysis table. Every job starts from the raw
measurement rows and reduces them to clean cells first.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.numeric import parse_decimal
from cohortlens.operators import expression, frames, hazards, markers, plotdata, stats, survival
from cohortlens.operators.classification import accuracy
from cohortlens.operators.numbering import dense_index
from cohortlens.session import checkpoint
from cohortlens.sources.cells import cell_values
from cohortlens.sources.ingest import clean_matrix, ingest_expression, ingest_specimens
from cohortlens.sources.store import write_table
from cohortlens.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_COHORT = "VLX"


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_values(read_table(spark, data_dir, "expression_values"))


def _raw(spark, data_dir):
    return read_table(spark, data_dir, "expression_values")


def _meta(spark, data_dir):
    return read_table(spark, data_dir, "specimens")


def default_features(spark: SparkSession, data_dir: str, n: int = 5) -> list[str]:
    """The n smallest feature names in code-point order."""
    return frames.smallest_features(_raw(spark, data_dir), n)


def cohort_sample_ids(spark, data_dir, cohort: str = DEFAULT_COHORT):
    return frames.filter_cohort(_meta(spark, data_dir), cohort)


def filter_features(spark, data_dir, wanted: list[str] | None = None):
    if wanted is None:
        wanted = default_features(spark, data_dir) + ["NOSUCH1"]
    return frames.filter_features(_cells(spark, data_dir), wanted)


def missing_features(spark, data_dir, wanted: list[str] | None = None):
    raw = _raw(spark, data_dir)
    if wanted is None:
        first = frames.smallest_features(raw, 5)
        wanted = first + ["NOSUCH1"] + ([first[0].lower()] if first else [])
    return frames.missing_features(raw.select("feature"), wanted)


def transpose_matrix(spark, data_dir, wanted: list[str] | None = None):
    wanted = default_features(spark, data_dir) if wanted is None else wanted
    return frames.transpose_features(_cells(spark, data_dir), wanted)


def subset_samples(spark, data_dir, cohort: str = DEFAULT_COHORT):
    keys = frames.filter_cohort(_meta(spark, data_dir), cohort)
    return frames.subset_samples(_cells(spark, data_dir), keys)


def lookup_samples(spark, data_dir):
    """Metadata for every measured sample id in code-point order, the first asked twice."""
    ids = _raw(spark, data_dir).select("sample_id").distinct()
    keys = dense_index(ids, ["sample_id"], "ord")
    first = keys.where(F.col("ord") == 0).select(
        "sample_id", (F.col("ord") + keys.agg(F.count("*")).scalar()).alias("ord"))
    key_list = keys.unionByName(first).withColumn("ord", F.col("ord").cast("int"))
    return frames.lookup_samples(_meta(spark, data_dir), key_list,
                                 ["cancer_type", "gender", "age_at_diagnosis"])


def expression_ingest(spark, data_dir):
    return ingest_expression(_raw(spark, data_dir))


def specimen_ingest(spark, data_dir):
    return ingest_specimens(_meta(spark, data_dir))


def _cohort_cells(spark, data_dir, cohort, wanted):
    meta = _meta(spark, data_dir).where(F.col("cancer_type") == F.lit(cohort))
    cells = _cells(spark, data_dir).where(F.col("feature").isin(list(dict.fromkeys(wanted))))
    return cells.join(meta, "sample_id")


def cohort_feature_summary(spark, data_dir, cohort: str = DEFAULT_COHORT,
                           wanted: list[str] | None = None, group: str = "gender"):
    """count, mean, sample variance and exact median per (feature, group) in a cohort."""
    wanted = default_features(spark, data_dir) if wanted is None else wanted
    j = _cohort_cells(spark, data_dir, cohort, wanted).where(F.col(group).isNotNull())
    v = F.col("value")
    return stats.exact_percentiles(j, ["feature", group], "value", [0.5], ["median"],
                                   extra=(F.avg(v).alias("mean"), F.var_samp(v).alias("variance")))


def analysis_table(spark, data_dir, cohort: str = DEFAULT_COHORT,
                   wanted: list[str] | None = None, write: bool = True):
    """Per-sample table of a cohort: present wanted features side by side plus metadata."""
    raw = _raw(spark, data_dir)
    wanted = frames.smallest_features(raw, 5) if wanted is None else wanted
    absent = [r["feature"] for r in frames.missing_features(raw.select("feature"), wanted)
              .orderBy("ord").collect()]
    if absent:
        log.warning("requested features not in the matrix: %s", absent)
    present = [w for w in dict.fromkeys(wanted) if w not in set(absent)]
    meta = _meta(spark, data_dir).where(F.col("cancer_type") == F.lit(cohort))
    measured = raw.select("sample_id").distinct()
    samples = meta.join(measured, "sample_id", "left_semi")
    wide = frames.transpose_features(cell_values(raw), present).drop("features")
    names = F.array(*[F.lit(n) for n in present]) if present else F.array().cast("array<string>")
    nulls = F.array_repeat(F.lit(None).cast("double"), len(present))
    out = samples.join(wide, "sample_id", "left").select(
        "sample_id", "patient_id", "gender",
        parse_decimal("age_at_diagnosis", allow_infinity=False).alias("age_at_diagnosis"),
        names.alias("features"), F.coalesce(F.col("values"), nulls).alias("values"))
    return write_table(out, "analysis_table") if write else out


def merge_on_key(spark, data_dir, wanted: list[str] | None = None):
    wanted = default_features(spark, data_dir) if wanted is None else wanted
    left = frames.transpose_features(_cells(spark, data_dir), wanted).drop("features")
    right = _meta(spark, data_dir).select("sample_id", "cancer_type", "gender", "age_at_diagnosis")
    return frames.merge_on_key(left, right, "sample_id")


def coerce_numeric(spark, data_dir, column: str = "age_at_diagnosis"):
    m = _meta(spark, data_dir)
    return m.select("sample_id", F.col(column).alias("raw"), parse_decimal(column).alias("value"))


def mean_age_by_cohort(spark, data_dir):
    return stats.group_mean_numeric(_meta(spark, data_dir), "cancer_type", "age_at_diagnosis")


def cohort_completeness(spark, data_dir):
    names = read_table(spark, data_dir, "cohorts")
    return stats.group_completeness(_meta(spark, data_dir), "cancer_type", names)


def gender_counts_by_cohort(spark, data_dir):
    return stats.group_value_counts(_meta(spark, data_dir), "cancer_type", "gender") \
        .select("cancer_type", "gender", "count", F.col("rank").cast("int"))


def head_rows(spark, data_dir, n: int = 5):
    m = _meta(spark, data_dir).select("sample_id", "cancer_type", "patient_id", "gender",
                                      "age_at_diagnosis")
    return frames.head(m, ["sample_id"], n).select(F.col("rank").cast("int"), *m.columns)


def matrix_shape(spark, data_dir):
    return stats.matrix_shape(_raw(spark, data_dir))


def column_info(spark, data_dir):
    return stats.column_info(_meta(spark, data_dir))


def describe_samples(spark, data_dir):
    return stats.describe_by(_cells(spark, data_dir), "sample_id")


def describe_metadata(spark, data_dir):
    return stats.describe_text_columns(_meta(spark, data_dir))


def describe_numeric_metadata(spark, data_dir):
    """Summary of the metadata fields that hold numbers once typed."""
    typed = ingest_specimens(_meta(spark, data_dir))
    return stats.describe_numeric_columns(typed, [c for c, t in typed.dtypes if t == "double"])


def unknown_sample_ids(spark, data_dir):
    """Sample ids that only the measurements or only the metadata hold."""
    measured = _raw(spark, data_dir).where("sample_id is not null").select("sample_id").distinct()
    described = _meta(spark, data_dir).where("sample_id is not null").groupBy("sample_id") \
        .agg(F.min("cancer_type").alias("cancer_type"))
    return measured.withColumn("_m", F.lit(True)) \
        .join(described.withColumn("_d", F.lit(True)), "sample_id", "full") \
        .where("_m is null or _d is null") \
        .select("sample_id", F.when(F.col("_m").isNull(), "expression_values").otherwise("specimens")
                .alias("missing_from"), "cancer_type")


def cohort_mortality(spark, data_dir):
    """Prevalence and mortality of every cohort, counted by patient, with their ranks."""
    dead, alive = F.col("vital_status") == "Dead", F.col("vital_status") == "Alive"
    patients = _meta(spark, data_dir).where("cancer_type is not null") \
        .groupBy("cancer_type", "patient_id") \
        .agg(F.coalesce(F.max(dead), F.lit(False)).alias("dead"),
             F.coalesce(F.max(alive), F.lit(False)).alias("alive"))
    counts = patients.groupBy("cancer_type").agg(
        F.count("*").alias("patients"), F.count_if("dead").alias("dead"),
        F.count_if(F.col("alive") & ~F.col("dead")).alias("alive"))
    names = read_table(spark, data_dir, "cohorts").groupBy("cancer_type") \
        .agg(F.min("cancer_type_full").alias("cancer_type_full"))
    # one row per cohort from here on
    rank = lambda c: F.row_number().over(Window.orderBy(F.desc_nulls_last(c), "cancer_type"))
    return counts.join(names, "cancer_type", "left") \
        .withColumn("prevalence", F.col("patients") / F.sum("patients").over(Window.partitionBy())) \
        .withColumn("mortality", F.try_divide("dead", F.col("dead") + F.col("alive"))) \
        .select("cancer_type", "cancer_type_full", "patients", "dead", "alive", "prevalence",
                "mortality", rank("prevalence").alias("prevalence_rank"),
                rank("mortality").alias("mortality_rank"))


def feature_variance(spark, data_dir):
    return stats.feature_summary(_cells(spark, data_dir), "variance")


def feature_mean(spark, data_dir):
    return stats.feature_summary(_cells(spark, data_dir), "mean")


def feature_median(spark, data_dir):
    return stats.feature_summary(_cells(spark, data_dir), "median")


def approx_feature_quantiles(spark, data_dir):
    return stats.approx_quantiles(_cells(spark, data_dir))


def box_stats_by_group(spark, data_dir, cohort: str = DEFAULT_COHORT,
                       feature: str | None = None, group: str = "gender", whis: float = 1.5):
    feature = default_features(spark, data_dir, 1)[0] if feature is None else feature
    j = _cohort_cells(spark, data_dir, cohort, [feature]).where(
        F.col("value").isNotNull() & F.col(group).isNotNull())
    return plotdata.box_stats(j, group, "value", whis)


def merge_runs(raw: DataFrame, table, batch_col: str | None = "load_day"):
    """Upsert measurement rows into a keyed cell table, one batch per UTC day.

    A row replaces the stored cell only when its load is later (ties to the
    greater run_id); merging a batch twice changes nothing.
    """
    from cohortlens.functions.numeric import nan_to_null
    rows = raw.select("sample_id", "feature", nan_to_null("value").alias("value"), "run_id",
                      "loaded_at")
    if batch_col:
        rows = rows.withColumn(batch_col, F.to_date(F.col("loaded_at")))
    table.merge(rows, order=["loaded_at", "run_id"], batch_col=batch_col)
    return table.current()


def expression_run_merge(spark, data_dir, path: str | None = None):
    from cohortlens.sources.upsert import KeyedTable
    key = ["sample_id", "feature"]
    table = KeyedTable.in_shared_dir(spark, "expression_merged", key) if path is None \
        else KeyedTable(spark, path, key)
    return merge_runs(_raw(spark, data_dir), table)


def _patient_days(spark, data_dir):
    """``cancer_type, patient_id, day, died``: when each patient died or was last seen alive."""
    days = lambda c: F.when(parse_decimal(c).between(0, 1e300), parse_decimal(c))
    patients = _meta(spark, data_dir).where("cancer_type is not null") \
        .groupBy("cancer_type", "patient_id").agg(
            F.min(days("days_to_death")).alias("_death"), F.max(days("days_to_last_followup")).alias("_seen"),
            F.coalesce(F.max(F.col("vital_status") == "Dead"), F.lit(False)).alias("_dead"))
    known = patients.where("_death is not null or (_seen is not null and not _dead)")
    return known.select("cancer_type", "patient_id", F.coalesce("_death", "_seen").alias("day"),
                        F.col("_death").isNotNull().alias("died"))


def cohort_survival(spark, data_dir):
    """Survival curve of every cohort: who was at risk and who died on each day, by patient."""
    return survival.survival_curve(_patient_days(spark, data_dir), "cancer_type")


def _with_days(values, days):
    """Mean ``x`` of each patient and trait, with the patient's cohort as stratum and its days."""
    means = values.where("x is not null").groupBy("trait", "cancer_type", "patient_id").agg(F.avg("x").alias("x"))
    same = means["cancer_type"] == days["cancer_type"], means["patient_id"].eqNullSafe(days["patient_id"])
    return means.join(days, [*same]).select("trait", days["cancer_type"].alias("stratum"), "day", "died", "x")


def survival_risk_factors(spark, data_dir):
    """Hazard ratio of each clinical trait, comparing patients within their own cohort."""
    def number(c):
        value = parse_decimal(c, allow_infinity=False)
        return F.when(F.abs(value) < float("inf"), value)
    numeral = F.regexp_extract("pathologic_stage", "^Stage (IV|III|II|I)[A-Za-z]?$", 1)
    traits = {
        "age": F.coalesce(number("age_at_diagnosis"), number("age_at_initial_pathologic_diagnosis")),
        "male": F.when(F.col("gender") == "MALE", 1.0).when(F.col("gender") == "FEMALE", 0.0),
        "stage": F.when(numeral == "IV", 4.0).when(numeral != "", F.length(numeral).cast("double")),
        "platelet_count": number("platelet_count"), "ecog_score": number("ecog_score"),
        "tobacco_smoking_age_started": number("tobacco_smoking_age_started")}
    values = _meta(spark, data_dir).where("cancer_type is not null").select(
        "cancer_type", "patient_id", F.inline(F.array(*(
            F.struct(F.lit(t).alias("trait"), x.alias("x")) for t, x in traits.items()))))
    fits = hazards.cox_fits(_with_days(values, _patient_days(spark, data_dir)))
    names = spark.createDataFrame([(t,) for t in traits], "trait string")
    return names.join(F.broadcast(fits), "trait", "left").fillna(0, ["patients", "deaths"])


def survival_marker_features(spark, data_dir):
    """Every feature tested for going with earlier or later death within cohorts, with adjusted probabilities."""
    samples, days = _meta(spark, data_dir), _patient_days(spark, data_dir)
    same = samples["cancer_type"] == days["cancer_type"], samples["patient_id"].eqNullSafe(days["patient_id"])
    known = checkpoint(samples.join(days, [*same]).select(
        "sample_id", days["cancer_type"].alias("stratum"), days["patient_id"], "day", "died"), "samples")
    # dealt out by feature and cohort, a patient's samples meet and so do the patients of a day
    values = _cells(spark, data_dir).where(F.abs("value") < float("inf")).join(known, "sample_id") \
        .withColumnRenamed("feature", "trait").repartition("trait", "stratum")
    patients = values.groupBy("trait", "stratum", "patient_id", "day", "died").agg(F.avg("value").alias("x"))
    return hazards.score_tests(patients.drop("patient_id")).withColumnRenamed("trait", "feature")


def cohort_marker_features(spark, data_dir):
    """Every feature tested in every cohort against all other cohorts, with adjusted probabilities."""
    groups = _meta(spark, data_dir).where("cancer_type is not null").select("sample_id", "cancer_type")
    tests = markers.group_markers(_cells(spark, data_dir).join(groups, "sample_id"), "cancer_type")
    return tests.select("cancer_type", "feature", "n_in", "n_out", "mean_diff", "t", "df", "p_value", "q_value")


def sample_expression_map(spark, data_dir):
    """Every sample on the two leading components of the whole matrix, with its cohort."""
    groups = _meta(spark, data_dir).select("sample_id", "cancer_type")
    return expression.sample_map(_cells(spark, data_dir), 2).join(groups, "sample_id", "left") \
        .select("sample_id", "cancer_type", "pc1", "pc2")


def cancer_type_prediction(spark, data_dir, folds: int = 5):
    """Every sample's cancer type as told by a model that never saw its patient.

    Patients are dealt into ``folds`` by their order. The share of right answers is logged.
    """
    cells = checkpoint(_cells(spark, data_dir), "cells")
    known = _meta(spark, data_dir).where("cancer_type is not null") \
        .join(cells.select("sample_id").distinct(), "sample_id", "left_semi")
    numbers = dense_index(known.select("patient_id").distinct(), ["patient_id"], "_at")
    samples = checkpoint(known.join(numbers, "patient_id").select(
        "sample_id", (F.col("_at") % folds).cast("int").alias("fold"), "cancer_type"), "samples")
    answers = checkpoint(expression.predict_groups(cells, samples, "cancer_type"), "predictions")
    share = accuracy(answers, "cancer_type", "predicted").first()
    log.info("%s of %s samples predicted correctly (%.1f%%)", share["correct"], share["n"],
             100 * (share["accuracy"] or 0))
    return answers
