"""Table and message schemas, declared as Spark DDL."""

# Model inputs. The order must match the feature indices used by coefficients and tree nodes.
FEATURES = (
    "midprice_returns",
    "bid_ask_spread",
    "trade_intensity",
    "order_book_imbalance",
    "rolling_std_returns",
    "rolling_mean_spread",
    "rolling_mean_imbalance",
)
TARGET = "future_volatility"
FEATURES_AND_TARGET = (*FEATURES, TARGET)
FEATURE_NUMERIC_COLUMNS = ("midprice", *FEATURES, TARGET)

QUOTE_COLUMNS = ("best_bid", "best_ask")
QUANTITY_COLUMNS = ("best_bid_quantity", "best_ask_quantity")
TICK_NUMERIC_COLUMNS = ("price", *QUOTE_COLUMNS, *QUANTITY_COLUMNS)


def build_columns_ddl(names: tuple[str, ...], data_type: str = "double") -> str:
    """Build a DDL string for columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in names)


def tick_schema(id_column: str) -> str:
    """Return the schema for parsed ticks, keyed by ``id_column``."""
    return (
        f"{id_column} bigint, ts timestamp, product_id string, {build_columns_ddl(TICK_NUMERIC_COLUMNS)}, "
        "sequence_num bigint"
    )


def feature_schema(
    id_column: str, numeric_columns: tuple[str, ...] = FEATURE_NUMERIC_COLUMNS
) -> str:
    """Return the schema for computed feature rows, keyed by the source tick's ``id_column``."""
    return (
        f"{id_column} bigint, ts timestamp, product_id string, sequence_num bigint, "
        f"{build_columns_ddl(numeric_columns)}"
    )


TABLE_SCHEMAS = {
    "feed_messages": "message_id bigint, received_at timestamp, payload string",
    "ticks": f"{tick_schema('tick_id')}, received_at timestamp",
    "feature_rows": f"row_id bigint, ts timestamp, product_id string, {build_columns_ddl(FEATURE_NUMERIC_COLUMNS)}",
    "prediction_log": (
        "prediction_id bigint, ts timestamp, feature_ts timestamp, product_id string, "
        "prediction int, score double, probability double, model_type string, "
        f"features struct<{build_columns_ddl(FEATURES)}>"
    ),
    "holdout_scores": (
        "sample_id bigint, model_name string, split_name string, label int, score double"
    ),
    "model_artifacts": (
        "model_name string, tau double, optimal_threshold double, z_mean double, z_std double, "
        "z_threshold double, intercept double, coefficients array<double>, "
        "nodes array<struct<tree_no int, node_no int, feature_no int, cut double, left_no int, "
        "right_no int, leaf double>>, platt_a double, platt_b double"
    ),
    "api_requests": (
        "request_id bigint, ts timestamp, instance_name string, latency_s double, "
        "status_code string, error_type string, error_text string, model_var string, "
        "model_version string, loaded_from string, request_body string"
    ),
    "metric_scrapes": (
        "instance_name string, ts timestamp, up int, requests_total bigint, errors_total bigint, "
        "latency_buckets array<bigint>"
    ),
    "consumer_offsets": (
        "consumer_group string, topic string, partition_no int, ts timestamp, end_offset bigint, "
        "committed_offset bigint"
    ),
    "model_runs": (
        "run_id string, experiment_id string, experiment_name string, run_name string, "
        "user_name string, run_status string, start_time bigint, end_time bigint, "
        "lifecycle_stage string"
    ),
    "run_attributes": "run_id string, kind string, attr_key string, attr_value string",
    "run_metrics": (
        "run_id string, metric_key string, metric_value double, logged_at bigint, step int"
    ),
}

# Feed message fields needed for tick parsing and for ingestion. Fields are variants where the
# JSON type matters. Ticker entries are maps to distinguish null values from missing keys.
TICKER_MESSAGE_SCHEMA = (
    "channel string, type string, timestamp variant, sequence_num variant, "
    "events array<struct<tickers array<map<string, string>>>>"
)
ROUTED_MESSAGE_SCHEMA = (
    "channel string, type string, product_id variant, product_ids array<variant>, "
    "ingestion_timestamp variant, events array<struct<tickers array<struct<product_id variant>>>>"
)
FEATURE_MESSAGE_SCHEMA = f"row_id bigint, timestamp string, product_id string, {build_columns_ddl(FEATURE_NUMERIC_COLUMNS)}"
PREDICTION_MESSAGE_SCHEMA = (
    "timestamp string, feature_timestamp string, product_id string, prediction int, "
    f"score double, probability double, model_type string, features struct<{FEATURE_MESSAGE_SCHEMA}>"
)
SCORING_REQUEST_SCHEMA = "rows array<struct<ret_mean string, ret_std string, n string>>"
