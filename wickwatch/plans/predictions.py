"""Jobs that generate predictions and responses for stored forecast requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, when

from wickwatch.functions.arrays import last
from wickwatch.functions.candles import VALUE_COLUMNS
from wickwatch.models.examples import RollingMedian
from wickwatch.operators.forecasting import forecast_candles, explode_horizon
from wickwatch.operators.joins import lookup_join, salted_join
from wickwatch.operators.responses import (
    with_response_documents,
    assemble_responses,
    check_one_forecast_per_item,
    response_documents,
)
from wickwatch.operators.user_model import (
    VERSION_COLUMNS,
    ModelLoader,
    explode_forecasts,
    model_input_digest,
    run_model,
    with_model_failures,
)
from wickwatch.operators.validation import (
    explode_accepted_items,
    validate_requests,
    filter_rejected,
    drop_accepted_bodies,
)
from wickwatch.settings import (
    BATCH_ROUTE,
    DEFAULT_FORECAST,
    SINGLE_ROUTE,
    ForecastSettings,
)
from wickwatch.sources.inputs import read_distinct_requests
from wickwatch.sources.sinks import OutputFolder, partition_by_date, cached, materialise

_FORECAST_COLUMNS = ("step", "series_id", "ts", *VALUE_COLUMNS, *VERSION_COLUMNS)


def predict_single(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Forecast one candle per prediction timestamp for each single-series request, using the request's parameters.

    Upserts into `single_forecasts`, which it returns, and `single_rejects`, which holds the rejection reasons. Both are
    partitioned by request date.
    """
    forecasts = _process_requests(
        read_distinct_requests(spark, input_dir, SINGLE_ROUTE),
        "single",
        output_dir,
        settings,
    )
    return forecasts.select("request_no", *_FORECAST_COLUMNS)


def predict_batch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: ForecastSettings = DEFAULT_FORECAST,
    allow_mixed_parameters: bool = False,
) -> DataFrame:
    """Forecast every item of each batch request.

    The whole batch is rejected if it is empty, has an invalid item, or mixes parameters without
    `allow_mixed_parameters`.

    Upserts into `batch_forecasts`, which it returns, and `batch_rejects`, which holds the rejection reasons. Both are
    partitioned by request date.
    """
    requests = read_distinct_requests(spark, input_dir, BATCH_ROUTE)
    forecasts = _process_requests(
        requests, "batch", output_dir, settings, allow_mixed_parameters
    )
    return forecasts.select("request_no", "item_pos", *_FORECAST_COLUMNS)


def predict_with_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    load_model: ModelLoader = RollingMedian,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Score single and batch requests with a custom `SeriesModel`, calling it once per distinct input.

    A model call costs far more than a join, so items are deduplicated by context, horizon and parameters.
    As in the service, a model failure on one item fails the whole request.

    Upserts into `model_answers` and `model_rejects`, both partitioned by request date. Overwrites `failed_items` with
    this run's errors.
    """
    output = OutputFolder(spark, output_dir)
    id_columns = ["request_no", "item_pos", "series_id", "sent_at"]
    with cached(
        drop_accepted_bodies(
            validate_requests(read_distinct_requests(spark, input_dir), settings)
        )
    ) as validated:
        _upsert_requests(output, "model_rejects", filter_rejected(validated))
        items = explode_accepted_items(validated, "sent_at").withColumn(
            "input", model_input_digest(settings)
        )
        item_digests = materialise(items.select(*id_columns, "input"))
        scored = materialise(
            run_model(items.dropDuplicates(["input"]), ["input"], load_model, settings)
        )
    failures = lookup_join(
        item_digests,
        scored.select("input", "error").dropna(),
        "input",
        "request_no",
        "inner",
    )
    failed_items = output.table("failed_items").overwrite(failures.drop("input"))
    forecasts = salted_join(
        item_digests.join(failed_items, "request_no", "left_anti"),
        scored,
        ["input"],
        "request_no",
        "inner",
    )
    stored = _upsert_requests(
        output, "model_answers", explode_forecasts(forecasts, id_columns)
    )
    return stored.select("request_no", "item_pos", *_FORECAST_COLUMNS)


def answer_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    load_model: ModelLoader = RollingMedian,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Build exactly one JSON response per request, containing the versioned `SeriesModel` forecasts or an error.

    Requests are validated first. If the model fails on any item, its request gets the outcome `model_failed` and status
    500, without affecting other requests. Requests that already have a stored response are skipped.

    Appends to `answers`, partitioned by request date, and returns that table.
    """
    table = OutputFolder(spark, output_dir).table(
        "answers", partition_by_date("sent_at")
    )
    requests = read_distinct_requests(spark, input_dir)
    existing_responses = table.partitions_of(requests.select("request_no", "sent_at"))
    pending_requests = requests.join(existing_responses, "request_no", "left_anti")
    with cached(
        validate_requests(pending_requests, settings).drop("body")
    ) as validated:
        items = explode_accepted_items(validated)
        scored = materialise(
            run_model(
                items, ["request_no", "item_pos", "series_id"], load_model, settings
            )
        )
        point_count = when(col("error").isNull(), size("forecast")).otherwise(
            size("horizon")
        )
        check_one_forecast_per_item(items, scored, point_count)
        documents = with_response_documents(
            with_model_failures(validated.drop("items"), scored), scored
        )
        columns = ["request_no", "outcome", "status_code", "failed_items", "document"]
        return table.append(documents.select(*columns, "sent_at", "error")).select(
            *columns
        )


def forecast_responses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the service's nested response for each accepted item, repeating its last candle as a naive forecast.

    Writes the `responses` table and `response_documents`, which has one JSON line per request.
    """
    output = OutputFolder(spark, output_dir)
    items = explode_accepted_items(
        validate_requests(read_distinct_requests(spark, input_dir)), "route"
    ).select(
        "request_no",
        "item_pos",
        "route",
        "series_id",
        "horizon",
        last(col("candles")).alias("candle"),
    )
    with cached(items):
        forecasts = explode_horizon(items).select(
            "*",
            "candle.*",
            lit("last").alias("model_version"),
            lit(None).cast("string").alias("tokenizer_version"),
        )
        responses = output.table("responses").overwrite(assemble_responses(forecasts))
        check_one_forecast_per_item(items, responses, col("point_count"))
    output.write_lines("response_documents", response_documents(responses))
    return responses.drop("route")


def _process_requests(
    requests: DataFrame,
    table_prefix: str,
    output_dir: str | None,
    settings: ForecastSettings,
    allow_mixed_parameters: bool = False,
) -> DataFrame:
    """Forecast accepted requests and quarantine rejected ones. Previously seen requests are reprocessed."""
    output = OutputFolder(requests.sparkSession, output_dir)
    validation_results = validate_requests(
        requests, settings, allow_mixed_parameters=allow_mixed_parameters
    )
    with cached(drop_accepted_bodies(validation_results)) as validated:
        _upsert_requests(output, f"{table_prefix}_rejects", filter_rejected(validated))
        items = explode_accepted_items(validated, "sent_at")
        forecasts = forecast_candles(
            items, ["request_no", "item_pos", "series_id", "sent_at"], settings
        )
        table = output.table(f"{table_prefix}_forecasts", partition_by_date("sent_at"))
        table_existed = table.exists()
        written = stored = table.upsert(forecasts, ["request_no"])
        if table_existed:
            written = table.partitions_of(validated, like=stored).join(
                items, "request_no", "left_semi"
            )
        check_one_forecast_per_item(items, written, lit(1))
    return stored


def _upsert_requests(output: OutputFolder, table_name: str, df: DataFrame) -> DataFrame:
    return output.table(table_name, partition_by_date("sent_at")).upsert(
        df, ["request_no"]
    )
