"""Import the service's raw files (request bodies, logs and scrapes) into the input tables.

Fields not present in a file are derived from its partition folders and modification time:

    forecast_requests   service=<name>/kind=<single or batch>/<file>    one body per line
    service_logs        service=<name>/instance_id=<number>/<file>      one record per line
    scrapes             service=<name>/instance_id=<number>/<file>      one scrape per file
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when
from pyspark.sql.types import StructType

from wickwatch.functions.clock import from_instant
from wickwatch.settings import BATCH_ROUTE, SINGLE_ROUTE
from wickwatch.sources.sinks import OutputFolder
from wickwatch.sources.tables import SCHEMAS


def import_text_files(
    spark: SparkSession, source_dir: str, table: str, input_dir: str
) -> DataFrame:
    """Append the files under `source_dir` to an input table, and return the table. Files may be compressed.

    Rows are assigned new ids and record their `source_file`. Previously imported files are skipped, so import a log
    only after it has been rotated.
    """
    if table not in _READERS:
        raise ValueError(
            f"text files can be imported into {', '.join(_READERS)}, not {table!r}"
        )
    id_field, *data_fields = StructType.fromDDL(SCHEMAS[table])
    df = _READERS[table](spark, source_dir).select(
        lit(0).cast(id_field.dataType).alias(id_field.name),
        *(col(field.name).cast(field.dataType) for field in data_fields),
        "source_file",
    )
    target = OutputFolder(spark, input_dir).table(f"{table}.parquet")
    existing_df = target.read(df)
    max_id = existing_df.select(F.max(id_field.name)).first()[0] or 0
    new_df = df.join(
        existing_df.select("source_file").distinct(), "source_file", "left_anti"
    ).select(*df.columns)
    return target.append(
        new_df.withColumn(id_field.name, monotonically_increasing_id() + (max_id + 1))
    )


def _read_text(
    spark: SparkSession, folder: str, partition_schema: str, whole_files: bool = False
) -> DataFrame:
    reader = spark.read.schema(f"value string, {partition_schema}")
    return reader.text(folder, wholetext=whole_files).withColumns(
        {
            "source_file": col("_metadata.file_path"),
            "written_at": from_instant("_metadata.file_modification_time"),
        }
    )


def _read_requests(spark: SparkSession, folder: str) -> DataFrame:
    route = when(col("kind") == "batch", BATCH_ROUTE).otherwise(SINGLE_ROUTE)
    lines = _read_text(spark, folder, "service string, kind string")
    return lines.withColumn("route", route).withColumnsRenamed(
        {"value": "body", "written_at": "sent_at"}
    )


def _read_logs(spark: SparkSession, folder: str) -> DataFrame:
    lines = _read_text(spark, folder, "service string, instance_id bigint")
    return lines.withColumnsRenamed({"value": "line", "written_at": "received_at"})


def _read_scrapes(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file as one scrape with HTTP status 200 and an unknown duration."""
    bodies = _read_text(
        spark, folder, "service string, instance_id bigint", whole_files=True
    )
    scrapes = bodies.withColumns({"http_status": lit(200), "duration_ms": lit(None)})
    return scrapes.withColumnsRenamed({"value": "body", "written_at": "scraped_at"})


_READERS = {
    "forecast_requests": _read_requests,
    "service_logs": _read_logs,
    "scrapes": _read_scrapes,
}
