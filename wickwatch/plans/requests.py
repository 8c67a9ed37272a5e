"""Jobs that validate and profile stored forecast requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    get,
    greatest,
    lit,
    size,
    transform,
    when,
    xxhash64,
)

from wickwatch.functions.arrays import last
from wickwatch.functions.clock import seconds_between
from wickwatch.functions.columns import record
from wickwatch.functions.numeric import uniform, work_units
from wickwatch.operators.barrier import compute_once
from wickwatch.operators.responses import assemble_errors
from wickwatch.operators.result_cache import (
    CACHE_TTL_SECONDS,
    find_cache_misses,
    fingerprint_requests,
    with_serving_miss,
)
from wickwatch.operators.validation import (
    REQUEST_COLUMNS,
    VERDICT_COLUMNS,
    explode_accepted_items,
    explode_candles,
    explode_prediction_timestamps,
    is_accepted,
    validate_requests,
    filter_rejected,
)
from wickwatch.operators.violations import list_violations
from wickwatch.settings import (
    DEFAULT_FORECAST,
    PARAMETER_NAMES,
    SINGLE_ROUTE,
    INTEGER_PARAMETERS,
    ForecastSettings,
)
from wickwatch.sources.inputs import (
    read_raw_requests,
    read_distinct_requests,
    read_series_inputs,
)
from wickwatch.sources.sinks import (
    OutputFolder,
    partition_by_column,
    partition_by_date,
    cached,
    to_json_string,
    materialise,
)


def request_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split requests into accepted and quarantined, with the validation result that the service would return.

    Upserts into `accepted_requests` and `quarantined_requests`, both including request bodies, and returns the
    validation results for all rows in both tables.
    """
    output = OutputFolder(spark, output_dir)
    validated = validate_requests(read_distinct_requests(spark, input_dir)).select(
        *REQUEST_COLUMNS, *VERDICT_COLUMNS
    )
    with cached(validated):
        partitioning = partition_by_date("sent_at")
        upsert_keys = ["request_no"]
        accepted = output.table("accepted_requests", partitioning).upsert(
            validated.filter(is_accepted()), upsert_keys
        )
        quarantined = output.table("quarantined_requests", partitioning).upsert(
            filter_rejected(validated), upsert_keys
        )
    return accepted.unionByName(quarantined).select("request_no", *VERDICT_COLUMNS)


def request_violations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the violations in each rejected request, including the field and array position.

    Writes `request_violations`, which also holds each invalid value and the constraint it violates.
    """
    violations = list_violations(
        validate_requests(read_raw_requests(spark, input_dir))
    ).distinct()
    stored = (
        OutputFolder(spark, output_dir)
        .table("request_violations")
        .overwrite(violations)
    )
    return stored.drop("value", "constraint")


def error_responses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a structured error response for each rejected request, telling the client what to fix.

    This is the counterpart of `forecast_responses`. Each error has a type, a message and one detail per violation.
    Writes the `error_responses` table and `error_documents`, which has one JSON line per request.
    """
    output = OutputFolder(spark, output_dir)
    validated = validate_requests(read_raw_requests(spark, input_dir))
    with cached(
        validated.filter(~is_accepted()).dropDuplicates(["request_no"])
    ) as rejected:
        errors = output.table("error_responses").overwrite(
            assemble_errors(rejected, list_violations(rejected))
        )
    output.write_json("error_documents", errors)
    return errors


def request_candle_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the candles of accepted requests into a typed table that can be queried with SQL.

    Writes `request_candles` and `request_horizons`.
    """
    output = OutputFolder(spark, output_dir)
    with cached(
        explode_accepted_items(
            validate_requests(read_distinct_requests(spark, input_dir))
        )
    ) as items:
        output.table("request_horizons").overwrite(explode_prediction_timestamps(items))
        return output.table("request_candles").overwrite(explode_candles(items))


def candles_to_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    service: str = "replay",
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Build a client request body for each series, for testing a deployment with real market data.

    Each body has the series' last `lookback` candles, the next `pred_len` timestamps and all five overrides. `sent_at`
    is the last candle's timestamp and `request_no` is a hash of the body, so reruns are idempotent.

    Appends to `forecast_requests.parquet`, so the output folder can be the input folder of any request job.
    """
    body = record(
        series_id=col("series_id"),
        candles=transform("candles", lambda candle: candle.dropFields("ts")),
        timestamps=col("timestamps"),
        prediction_timestamps=col("horizon"),
        overrides=record(
            **{name: lit(getattr(settings, name)) for name in PARAMETER_NAMES}
        ),
    )
    series = read_series_inputs(spark, input_dir, settings.lookback, settings)
    requests = compute_once(series, body=to_json_string(body)).select(
        xxhash64("body").alias("request_no"),
        lit(service).alias("service"),
        col("origin_ts").alias("sent_at"),
        lit(SINGLE_ROUTE).alias("route"),
        "body",
    )
    return (
        OutputFolder(spark, output_dir)
        .table("forecast_requests.parquet")
        .append_new(requests, ["request_no"])
    )


def resolved_parameters(
    spark: SparkSession,
    input_dir: str,
    *,
    settings: ForecastSettings = DEFAULT_FORECAST,
    fill_null_overrides: bool = False,
) -> DataFrame:
    """Return the effective parameters and resulting work units for each item of a valid request.

    The horizon determines the number of forecast steps. A mismatched `pred_len` is flagged, not rejected.
    """
    validated = validate_requests(
        read_raw_requests(spark, input_dir),
        settings,
        fill_null_overrides,
        allow_mixed_parameters=True,
    )
    parameters = col("parameters")
    horizon_len = size("horizon")
    return (
        explode_accepted_items(validated)
        .select(
            "request_no",
            "item_pos",
            "overridden",
            *(
                parameters[name]
                .try_cast("int" if name in INTEGER_PARAMETERS else "double")
                .alias(name)
                for name in PARAMETER_NAMES
            ),
            horizon_len.alias("horizon_len"),
            (~parameters["pred_len"].eqNullSafe(horizon_len)).alias(
                "pred_len_mismatch"
            ),
            work_units(size("candles"), horizon_len, parameters["sample_count"])
            .try_cast("long")
            .alias("work_units"),
        )
        .distinct()
    )


def request_input_summary(
    spark: SparkSession,
    input_dir: str,
    *,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Summarize each accepted item by size, time range and price range, so that audits do not need raw prices.

    `unused_rows` counts the candles that exceeded the model's context limit and were ignored.
    """
    input_rows = size("candles")
    return (
        explode_accepted_items(
            validate_requests(read_raw_requests(spark, input_dir), settings)
        )
        .select(
            "request_no",
            "item_pos",
            "series_id",
            input_rows.alias("input_rows"),
            greatest(input_rows - settings.max_context, lit(0)).alias("unused_rows"),
            get("timestamps", 0).alias("first_ts"),
            last(col("timestamps")).alias("last_ts"),
            last(col("horizon")).alias("horizon_end"),
            array_min("candles.close").alias("min_close"),
            array_max("candles.close").alias("max_close"),
        )
        .distinct()
    )


def request_cache_hits(
    spark: SparkSession, input_dir: str, *, lifetime: int = CACHE_TTL_SECONDS
) -> DataFrame:
    """Simulate a result cache to find which requests would be hits and which request populated each entry.

    An entry expires `lifetime` seconds after the miss that created it. Hits do not refresh the TTL.
    """
    requests = materialise(
        fingerprint_requests(validate_requests(read_raw_requests(spark, input_dir)))
        .select("request_no", "sent_at", "input")
        .distinct()
    )
    return with_serving_miss(
        requests, find_cache_misses(requests, lifetime), lifetime
    ).select(
        "request_no",
        (col("served_by") != col("request_no")).alias("cache_hit"),
        "served_by",
        seconds_between("served_at", "sent_at").alias("age_seconds"),
    )


def canary_split(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    canary_share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Split requests between the stable and canary models for replay.

    Assignment is deterministic given `request_no` and `seed`. Writes `replay_requests`, partitioned by variant.
    """
    variant = when(uniform(lit(seed), "request_no") < canary_share, "canary").otherwise(
        "stable"
    )
    assigned = read_distinct_requests(spark, input_dir).withColumn("variant", variant)
    stored = (
        OutputFolder(spark, output_dir)
        .table("replay_requests", partition_by_column("variant"))
        .overwrite(assigned)
    )
    return stored.select("request_no", "service", "route", "variant")
