"""Jobs that ingest and analyze service logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    explode,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    when,
)

from wickwatch.functions.arrays import last
from wickwatch.functions.calls import UNKNOWN
from wickwatch.functions.clock import HOUR, period, seconds_between
from wickwatch.functions.columns import ascii_lower, is_true, let
from wickwatch.operators.joins import asof_join
from wickwatch.operators.ordered import Ordering, with_running_totals, with_lag_lead
from wickwatch.operators.sizing import repartition_if_small
from wickwatch.sources.logs import (
    COMPLETION_DELAY,
    COMPLETION_MESSAGE,
    KEY_TO_COLUMN,
    LEVELS,
    is_valid_record,
    may_contain,
    parse_lines,
)
from wickwatch.sources.sinks import OutputFolder, partition_by_date, cached, materialise
from wickwatch.sources.tables import read_documents, read_table

ERROR_PHRASES = ("timeout", "rate limit", "unauthorized access", "out of memory")

STARTING_MESSAGE = "initializing predictor manager"
READY_MESSAGE = "predictor manager ready"
STARTUP_TIMEOUT = 300

_PREDICTION_PATTERN = r"\A(single|batch) prediction (completed|failed|timeout)\z"
_UNAUTHORIZED_PREFIX = "Unauthorized access attempt from container"
_UNAUTHORIZED_PATTERN = rf"(?s)\A{_UNAUTHORIZED_PREFIX}: (.*) \(IP: (.*)\)\z"


def log_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw log lines into the typed log table and return that table.

    A valid record is a single complete JSON object with a timestamp, level and message. Invalid lines are
    quarantined with a reason. Each line is read and parsed once.

    Appends to `log_records` (partitioned by date) and `unparsed_lines`. Previously ingested lines are skipped.
    """
    output = OutputFolder(spark, output_dir)
    lines = read_documents(spark, input_dir, "service_logs")
    columns = dict.fromkeys(
        [
            "line_id",
            "instance_id",
            "ts",
            "level",
            "logger",
            "message",
            *KEY_TO_COLUMN.values(),
        ]
    )
    with cached(
        parse_lines(lines).withColumn("line", when(~is_valid_record(), col("line")))
    ) as parsed:
        unparsed = parsed.filter(~is_valid_record())
        records = parsed.filter(is_valid_record())
        output.table("unparsed_lines").append_new(
            unparsed.select(*lines.columns, "reason"), ["line_id"]
        )
        stored = output.table("log_records", partition_by_date("ts")).append_new(
            records.select(*columns, "service"), ["line_id"]
        )
    return stored.drop("service")


def log_search(
    spark: SparkSession,
    input_dir: str,
    *,
    level: str = "WARNING",
    phrases: Sequence[str] = ERROR_PHRASES,
) -> DataFrame:
    """Find records at `level` or above whose message or traceback contains any of `phrases`.

    Phrases are matched literally, ignoring ASCII case. Returns one row per record and matching phrase.
    """
    if level.upper() not in LEVELS:
        raise ValueError(f"level must be one of {', '.join(LEVELS)}, not {level!r}")
    levels = LEVELS[LEVELS.index(level.upper()) :]
    search_phrases = lit(list(dict.fromkeys(phrases))).cast("array<string>")
    matched_phrases = let(
        array(ascii_lower("message"), ascii_lower("exc_info")),
        lambda texts: F.filter(
            search_phrases,
            lambda phrase: exists(
                texts, lambda text: text.contains(ascii_lower(phrase))
            ),
        ),
    )
    return (
        _read_log_records(spark, input_dir, may_contain(*levels), "exc_info")
        .filter(col("level").isin(*levels))
        .select(
            "line_id",
            explode(matched_phrases).alias("phrase"),
            "instance_id",
            "ts",
            "level",
            "message",
        )
        .distinct()
    )


def request_traces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each prediction record to its request's completion record to measure service overhead.

    Predictions with no completion record are retained, as they represent requests that never finished.
    """
    join_keys = ["instance_id", "request_id"]
    message = col("message")
    is_completion = message == COMPLETION_MESSAGE
    prefilter = may_contain(" prediction ", COMPLETION_MESSAGE)
    records = materialise(
        _read_log_records(
            spark, input_dir, prefilter, "request_id", "status_code", "latency_ms"
        )
        .filter(
            col("request_id").isNotNull()
            & (is_completion | message.rlike(_PREDICTION_PATTERN))
        )
        .select("line_id", *join_keys, "ts", "message", "status_code", "latency_ms")
        .distinct()
    )
    completions = records.filter(is_completion).drop("message")
    traces = asof_join(
        records.filter(~is_completion),
        completions,
        join_keys,
        "ts",
        ["ts", "line_id"],
        COMPLETION_DELAY,
        forward=True,
    )
    return traces.select(
        "line_id",
        "request_id",
        substring_index(message, " ", 1).alias("kind"),
        substring_index(message, " ", -1).alias("outcome"),
        col("match").isNotNull().alias("closed"),
        "match.status_code",
        col("latency_ms").alias("prediction_ms"),
        col("match.latency_ms").alias("total_ms"),
        F.round(col("match.latency_ms") - col("latency_ms"), 2).alias("overhead_ms"),
    )


def error_patterns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group logged errors by exception type and error message, with numbers masked.

    Uses the last traceback line, which names the exception that ended the request even when exceptions are chained.
    """
    levels = LEVELS[LEVELS.index("ERROR") :]
    exception_parts = split(last(array_remove(split("exc_info", "\n"), "")), ": ", 2)
    error_type = coalesce(get(exception_parts, 0), "error_type", lit(UNKNOWN))
    fallback_message = coalesce("error_message", "message")
    detail = when(exception_parts.isNull(), fallback_message).otherwise(
        coalesce(get(exception_parts, 1), lit(""))
    )
    return (
        _read_log_records(
            spark,
            input_dir,
            may_contain(*levels),
            "exc_info",
            "error_type",
            "error_message",
        )
        .filter(col("level").isin(*levels))
        .withColumns(
            {"error_type": error_type, "pattern": regexp_replace(detail, "[0-9]+", "#")}
        )
        .select("line_id", "service", "instance_id", "ts", "error_type", "pattern")
        .distinct()
        .groupBy("service", "error_type", "pattern")
        .agg(
            count("*").alias("failures"),
            count_distinct("instance_id").alias("instances"),
            *_time_range(),
        )
    )


def unauthorized_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count unauthorized access attempts, and the services and instances targeted, by container and IP address.

    Denials are logged as free text, so the container and IP are extracted from the message. Attempts on a single
    instance suggest a missing whitelist entry; attempts on many suggest a scan.
    """
    container, ip = (
        regexp_extract("message", _UNAUTHORIZED_PATTERN, group) for group in (1, 2)
    )
    return (
        _read_log_records(spark, input_dir, may_contain(_UNAUTHORIZED_PREFIX))
        .filter(col("message").rlike(_UNAUTHORIZED_PATTERN))
        .select(
            "line_id",
            "service",
            "instance_id",
            "ts",
            container.alias("container"),
            ip.alias("ip"),
        )
        .distinct()
        .groupBy("container", "ip")
        .agg(
            count("*").alias("attempts"),
            count_distinct("service").alias("services"),
            count_distinct("instance_id").alias("instances"),
            *_time_range(),
        )
    )


def startup_times(
    spark: SparkSession, input_dir: str, *, timeout: int = STARTUP_TIMEOUT
) -> DataFrame:
    """Measure the model load time for each startup and flag whether it completed within `timeout` seconds.

    A startup is complete if the instance's next startup event is the ready message. If the next event is another
    start, or there is none, the process died while loading and `load_seconds` is null.
    """
    message = col("message")
    records = materialise(
        _read_log_records(
            spark, input_dir, may_contain(STARTING_MESSAGE, READY_MESSAGE)
        )
        .filter(message.isin(STARTING_MESSAGE, READY_MESSAGE))
        .select(
            "line_id",
            "instance_id",
            "ts",
            when(message == READY_MESSAGE, col("ts")).alias("ready_at"),
        )
        .distinct()
    )
    ordering = Ordering(
        keys=["instance_id"], order=["ts", "line_id"], block=period("ts", HOUR)
    )
    is_start = col("ready_at").isNull()
    numbered = with_running_totals(records, ordering, start_no=is_start.cast("int"))
    load_seconds = seconds_between("ts", "next_ready_at")
    return (
        with_lag_lead(numbered, ordering, next_ready_at=("ready_at", 1))
        .filter(is_start)
        .select(
            "line_id",
            "instance_id",
            col("start_no").cast("int"),
            col("ts").alias("started_at"),
            load_seconds.alias("load_seconds"),
            is_true(load_seconds <= timeout).alias("in_time"),
        )
    )


def _read_log_records(
    spark: SparkSession, input_dir: str, prefilter: Column, *keys: str
) -> DataFrame:
    """Parse valid records from lines matching `prefilter`. Callers deduplicate after dropping the raw text."""
    return parse_lines(
        repartition_if_small(
            read_table(spark, input_dir, "service_logs").filter(prefilter)
        ),
        keys,
    ).filter(is_valid_record())


def _time_range() -> list[Column]:
    return [F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")]
