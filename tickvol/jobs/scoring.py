"""Batch scoring jobs for stored feature rows and logged requests."""

from __future__ import annotations

import logging
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    when,
)

from tickvol.config import DEFAULTS, Config
from tickvol.errors import JobError, ModelError
from tickvol.frames import materialize, spread
from tickvol.functions.numeric import population_std, sample_std
from tickvol.jobs.reports import write_json_table, write_report
from tickvol.models.detectors import ZScoreRule
from tickvol.models.store import ModelStore, StoredModel
from tickvol.operators.ranking import DEFAULT_THRESHOLD
from tickvol.operators.runs import SERVING_VARIANTS, serving_candidates
from tickvol.operators.scoring_requests import with_model_inputs, with_request_rows
from tickvol.operators.splits import select_batch_scoring_rows
from tickvol.sources.run_log import get_artifact_dir, load_registry
from tickvol.sources.tables import save

log = logging.getLogger(__name__)


def load_serving_model(
    spark: SparkSession,
    local_store: ModelStore,
    registry: str | None = None,
    config: Config = DEFAULTS,
) -> StoredModel:
    """Load the configured model from ``registry``, if given, falling back to the local store.

    Uses the latest run unless ``model_source`` specifies a run or the local model.
    """
    if registry and config.model_source != "local":
        try:
            runs = load_registry(spark, registry).of_experiment(config.experiment_name)
            run = (
                serving_candidates(runs, config)
                .orderBy(desc("start_time"), "run_id")
                .first()
            )
            if run is None or run.run_model != config.model_type:
                raise ModelError(f"the run to serve holds no {config.model_type} model")
            artifact_store = ModelStore(
                spark, get_artifact_dir(registry, run.artifact_id)
            )
            return artifact_store.load(config.model_name)
        except (JobError, AnalysisException) as error:
            log.warning("Falling back to the local model: %s", error)
    return local_store.load(config.model_name)


def score_latest_rows(
    features_df: DataFrame, model: StoredModel, output: str, config: Config = DEFAULTS
) -> DataFrame:
    """Score the latest rows at the default threshold and write them to ``<model>_predictions``.

    Also reports prediction counts and the elapsed time against a deadline of two feature windows.
    """
    start_time = time.monotonic()
    is_baseline = isinstance(model.detector, ZScoreRule)
    scored_df = model.score(
        select_batch_scoring_rows(features_df, config), DEFAULT_THRESHOLD
    )
    if is_baseline:
        scored_df = scored_df.withColumn(
            "probability", model.detector.capped_probability()
        )
    output_df = scored_df.select(
        "row_id", "ts", "product_id", "prediction", "probability"
    )
    predictions_df = save(output_df, output, f"{model.name}_predictions")
    elapsed = time.monotonic() - start_time
    deadline = 2 * config.window_size
    if elapsed >= deadline:
        log.warning(
            "Scoring took %.1f s, more than the deadline of %d s", elapsed, deadline
        )

    summary_df = predictions_df.agg(
        count_if(col("prediction") == 1).alias("n_spikes"),
        count_if(col("prediction") == 0).alias("n_normal"),
        avg("probability").alias("mean_probability"),
        (sample_std if is_baseline else population_std)("probability").alias(
            "std_probability"
        ),
    )
    timing = {
        "elapsed_s": elapsed,
        "deadline_s": deadline,
        "deadline_met": elapsed < deadline,
    }
    report = summary_df.first().asDict() | timing
    write_report(features_df.sparkSession, output, f"{model.name}_inference", report)
    return predictions_df


def score_requests(requests_df: DataFrame, store: ModelStore, output: str) -> DataFrame:
    """Score logged requests with the model selected by ``model_var`` and return the scored rows.

    Writes one JSON line per valid request to ``responses``, and the rest to ``invalid_requests``.
    """
    primary, rollback = (
        store.load(SERVING_VARIANTS[name]).detector for name in ("ml", "baseline")
    )
    is_rollback = col("model_var") == SERVING_VARIANTS["baseline"]
    deduplicated_df = requests_df.select(
        "request_id",
        when(is_rollback, "baseline").otherwise("ml").alias("model_variant"),
        coalesce("model_version", lit("unknown")).alias("version"),
        "ts",
        "request_body",
    ).distinct()
    parsed_df = materialize(
        with_request_rows(deduplicated_df).withColumn(
            "request_body", when(isnull("rows"), col("request_body"))
        )
    )
    invalid_df = parsed_df.where("rows IS NULL").select(
        "request_id", "ts", "request_body"
    )
    n_invalid = save(invalid_df, output, "invalid_requests").count()
    write_report(requests_df.sparkSession, output, "requests", {"n_invalid": n_invalid})

    request_cols = ("request_id", "model_variant", "version", "ts")
    exploded_df = (
        spread(parsed_df.where("rows IS NOT NULL"))
        .select(*request_cols, posexplode_outer("rows").alias("row_no", "row"))
        .select(*request_cols, "row_no", "row.*")
    )
    score = when(col("model_variant") == "ml", primary.probability())
    scored_df = with_model_inputs(exploded_df).select(
        *request_cols,
        *("row_no", "bid_ask_spread", "trade_intensity"),
        score.otherwise(rollback.probability()).alias("score"),
    )
    scored_df = materialize(scored_df)
    # Each collected list holds only the scores of a single request body.
    indexed_score = when(isnotnull("row_no"), struct("row_no", "score"))
    ordered_scores = array_sort(collect_list(indexed_score))
    write_json_table(
        scored_df.groupBy(*request_cols).agg(ordered_scores["score"].alias("scores")),
        output,
        "responses",
    )
    return scored_df.dropna(subset="row_no").select(
        "request_id",
        "row_no",
        "bid_ask_spread",
        "trade_intensity",
        "model_variant",
        "score",
    )
