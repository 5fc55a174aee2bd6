"""Reports over the registry of training runs, which is stored as three long-format tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    conv,
    create_map,
    desc,
    explode,
    isnull,
    left,
    lit,
    lower,
    min_by,
    nanvl,
    row_number,
    rpad,
    struct,
    when,
)

from tickvol.config import DEFAULTS, MODEL_TYPES, Config
from tickvol.errors import JobError
from tickvol.frames import materialize
from tickvol.functions.aggregates import Count
from tickvol.functions.numeric import holds, parse_number
from tickvol.operators.ranking import AUC_METRICS, RATE_METRICS, CONFUSION_METRIC_NAMES
from tickvol.operators.running import balanced_slices, with_running_aggregates

# Model type for each serving variant; "baseline" is the rollback variant.
SERVING_VARIANTS = {"ml": "boosted", "baseline": "logistic"}
VERSION_LENGTH = 8
RECENT_RUNS = 10
MILLISECONDS_PER_DAY = 86_400_000
LEADERBOARD_METRICS = ("val_pr_auc", "test_pr_auc", "test_roc_auc", "test_f1")
COMPARED_METRICS = tuple(
    f"{split}_{name}"
    for split in ("val", "test")
    for name in AUC_METRICS + RATE_METRICS
)
REPORTED_COUNTS = tuple(f"test_{name}" for name in CONFUSION_METRIC_NAMES.values())


@dataclass(frozen=True)
class Registry:
    """Training runs with their parameters, tags and metric history."""

    runs: DataFrame
    attributes: DataFrame
    metrics: DataFrame

    @property
    def active_runs(self) -> DataFrame:
        return self.runs.where("lifecycle_stage = 'active'")

    def of_experiment(self, name: str | None) -> Registry:
        """Filter to the named experiment, which must have an active run; None keeps all runs."""
        if name is None:
            return self
        filtered = replace(self, runs=self.runs.where(col("experiment_name") == name))
        if filtered.active_runs.isEmpty():
            reason = "is unknown" if filtered.runs.isEmpty() else "has no active runs"
            raise JobError(f"experiment {name!r} {reason}")
        return filtered

    def attribute_columns(
        self, params: Sequence[str], tags: Sequence[str] = ()
    ) -> DataFrame:
        """Pivot the given parameters and tags into string columns, one row per run that has any."""
        kind, key = col("kind"), col("attr_key")
        is_requested = ((kind == "param") & key.isin(*params)) | (
            (kind == "tag") & key.isin(*tags)
        )
        return _pivot_by_run(
            self.attributes.where(is_requested),
            "attr_key",
            "attr_value",
            [*params, *tags],
        )


def get_latest_metric_entries(metrics: DataFrame) -> DataFrame:
    """Return the latest entry per run and metric. NaN is kept so results can be merged again."""
    return (
        metrics.groupBy("run_id", "metric_key")
        .agg(F.max(struct("logged_at", "step", "metric_value")).alias("entry"))
        .select(
            "run_id",
            "metric_key",
            "entry.metric_value",
            "entry.logged_at",
            "entry.step",
        )
    )


def nan_as_null(entries: DataFrame) -> DataFrame:
    """Replace NaN metric values with null for reporting."""
    return entries.withColumn("metric_value", nanvl("metric_value", lit(None)))


def leaderboard(registry: Registry) -> DataFrame:
    """Rank active runs within each experiment and add their main parameters and metrics."""
    metrics = _get_latest_metric_values(registry, LEADERBOARD_METRICS)
    attributes = registry.attribute_columns(
        ["model_type", "tau", "optimal_threshold"], ["note"]
    )
    runs_with_age = registry.active_runs.withColumn("age", -col("start_time"))
    ranked_by_recency = _rank_runs(runs_with_age, "recency_rank", ["age"])
    enriched_runs = (
        ranked_by_recency.join(attributes, "run_id", "left")
        .join(
            _pivot_by_run(metrics, "metric_key", "metric_value", LEADERBOARD_METRICS),
            "run_id",
            "left",
        )
        .withColumns(
            {
                "tau": parse_number(col("tau")),
                "optimal_threshold": parse_number(col("optimal_threshold")),
                "unrated": isnull("test_pr_auc").cast("int"),
                "shortfall": coalesce(-col("test_pr_auc"), lit(0.0)),
            }
        )
    )
    ranked_by_quality = _rank_runs(
        materialize(enriched_runs),
        "quality_rank",
        ["unrated", "shortfall", "recency_rank"],
    )
    return ranked_by_quality.select(
        *(
            "run_id",
            "experiment_id",
            "run_name",
            "model_type",
            "note",
            "tau",
            "optimal_threshold",
        ),
        *(*LEADERBOARD_METRICS, "recency_rank", "quality_rank"),
    )


def evaluation_report(registry: Registry) -> DataFrame:
    """Compare the latest baseline run with the latest ML run, per experiment and metric."""
    run_name = lower("run_name")
    recency_rank = col("place")
    is_baseline = run_name.contains("baseline")

    def first_matching_run_id(*conditions: Column) -> Column:
        return coalesce(
            *(
                min_by("run_id", when(condition, recency_rank))
                for condition in conditions
            )
        )

    run_pairs = (
        _get_latest_runs(registry.active_runs, RECENT_RUNS)
        .groupBy("experiment_id")
        .agg(
            first_matching_run_id(is_baseline, recency_rank == 1).alias(
                "baseline_run_id"
            ),
            first_matching_run_id(
                run_name.contains("ml_model") & ~is_baseline,
                recency_rank == 2,
                recency_rank == 1,
            ).alias("ml_run_id"),
        )
    )
    metric_keys = COMPARED_METRICS + REPORTED_COUNTS
    model_types = registry.attribute_columns(["model_type"]).withColumnRenamed(
        "run_id", "ml_run_id"
    )
    report = run_pairs.join(model_types, "ml_run_id", "left").withColumn(
        "metric_key", explode(lit(list(metric_keys)))
    )
    metric_values = _get_latest_metric_values(registry, metric_keys)
    for variant in ("baseline", "ml"):
        variant_metrics = metric_values.select(
            col("run_id").alias(f"{variant}_run_id"),
            "metric_key",
            struct("metric_value").alias("entry"),
        )
        value = when(isnull("entry"), 0.0).otherwise(col("entry.metric_value"))
        report = (
            report.join(variant_metrics, [f"{variant}_run_id", "metric_key"], "left")
            .withColumn(f"{variant}_value", value)
            .drop("entry")
        )
    winner = when(col("ml_value") > col("baseline_value"), "ml").otherwise("baseline")
    return report.fillna({"model_type": "logistic"}).select(
        *("experiment_id", "metric_key", "baseline_run_id", "ml_run_id", "model_type"),
        *("baseline_value", "ml_value"),
        when(col("metric_key").isin(*COMPARED_METRICS), winner).alias("winner"),
    )


def serving_models(
    registry: Registry, local_models: DataFrame, config: Config = DEFAULTS
) -> DataFrame:
    """Resolve where each experiment's serving variants would be loaded from.

    Only the run selected by ``model_source`` is considered: the latest, the one with ``run_id``, or
    none. ``local_models`` lists the ``model_name`` values available as a fallback.
    """
    variants = create_map(
        *(lit(text) for pair in SERVING_VARIANTS.items() for text in pair)
    )
    local_types = local_models.selectExpr(
        "model_name AS model_type", "true AS is_local"
    ).distinct()
    is_registered = col("run_model") == col("model_type")
    is_local = col("is_local")
    loaded_from = (
        when(is_registered, "registry").when(is_local, "local").otherwise("none")
    )
    version = when(is_registered, left("run_id", lit(VERSION_LENGTH))).when(
        is_local, "local"
    )
    return (
        registry.runs.select("experiment_id")
        .distinct()
        .join(serving_candidates(registry, config), "experiment_id", "left")
        .select("*", explode(variants).alias("model_variant", "model_type"))
        .join(
            broadcast(
                local_types.where(col("model_type").isin(*SERVING_VARIANTS.values()))
            ),
            "model_type",
            "left",
        )
        .select(
            *("experiment_id", "model_variant", "model_type"),
            col("run_id").alias("latest_run_id"),
            loaded_from.alias("loaded_from"),
            version.otherwise("unknown").alias("model_version"),
        )
    )


def serving_candidates(registry: Registry, config: Config) -> DataFrame:
    """Return each experiment's candidate run, with its model type in ``run_model`` if it finished.

    The model is stored under ``artifact_id``, which is the run's own ID unless runs share a model.
    """
    is_eligible = {
        "latest": lit(True),
        "run_id": holds(col("run_id") == config.run_id),
        "local": lit(False),
    }[config.model_source]
    run_model = when(col("run_status") == "FINISHED", col("model_type"))
    return (
        _get_latest_runs(registry.active_runs.where(is_eligible), 1)
        .join(
            registry.attribute_columns(["model_type", "artifact_id"]), "run_id", "left"
        )
        .withColumns(
            {"run_model": run_model, "artifact_id": coalesce("artifact_id", "run_id")}
        )
        .select("experiment_id", "run_id", "start_time", "run_model", "artifact_id")
    )


def model_ages(registry: Registry, config: Config = DEFAULTS) -> DataFrame:
    """Return the latest finished run per experiment and ML model type, flagged ``due`` if stale.

    Ages are measured at the start of the registry's latest run, independent of wall-clock time.
    """
    (latest_start_time,) = registry.runs.agg(F.max("start_time")).first()
    model_types = registry.attribute_columns(["model_type"]).where(
        col("model_type").isin(*MODEL_TYPES)
    )
    age = (lit(latest_start_time).cast("bigint") - col("start_time")).alias("age")
    age_days = col("newest.age") / MILLISECONDS_PER_DAY
    return (
        registry.active_runs.where("run_status = 'FINISHED'")
        .join(model_types, "run_id")
        .groupBy("experiment_id", "model_type")
        .agg(F.min(struct(age, "run_id", "experiment_name")).alias("newest"))
        .select(
            *("experiment_id", "newest.experiment_name", "model_type", "newest.run_id"),
            age_days.alias("age_days"),
            (age_days >= config.max_model_age_days).alias("due"),
        )
    )


def _get_latest_metric_values(
    registry: Registry, metric_keys: Sequence[str]
) -> DataFrame:
    return nan_as_null(
        get_latest_metric_entries(
            registry.metrics.where(col("metric_key").isin(*metric_keys))
        )
    )


def _pivot_by_run(
    entries: DataFrame, key_col: str, value_col: str, names: Sequence[str]
) -> DataFrame:
    columns = (
        F.max(when(col(key_col) == name, col(value_col))).alias(name) for name in names
    )
    return entries.groupBy("run_id").agg(*columns)


def _get_latest_runs(runs: DataFrame, limit: int) -> DataFrame:
    """Return each experiment's latest runs. Spark applies the group limit before the shuffle."""
    window = Window.partitionBy("experiment_id").orderBy(desc("start_time"), "run_id")
    return runs.withColumn("place", row_number().over(window)).where(
        col("place") <= limit
    )


def _rank_runs(runs: DataFrame, rank_col: str, order_cols: Sequence[str]) -> DataFrame:
    """Rank each experiment's runs by numeric columns, then by run ID, using balanced slices."""
    # The ID's leading bytes, read as an integer, sort like the ID and let ties be sliced too.
    leading_bytes = conv(rpad(F.hex("run_id"), 12, "0"), 16, 10).cast("bigint")
    runs = runs.withColumn("id_number", leading_bytes)
    order_cols = [*order_cols, "id_number"]
    slices = balanced_slices(runs, order_cols)
    return with_running_aggregates(
        runs,
        ["experiment_id"],
        [*order_cols, "run_id"],
        {rank_col: Count("run_id")},
        slices=slices,
    )
