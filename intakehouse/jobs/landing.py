"""Ingestion of CSV extracts into the raw logs. Each file lands atomically and only once.

A file on disk is identified by its name, size and a digest of its records, so touching or copying
an inbox, or changing its timestamps, does not land it again. An archived file is identified by its
entity, name and load time. The manifest records every submitted file with its validation status.
"""

import logging
import re
from collections.abc import Mapping
from datetime import datetime
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.functions.comparing import any_of, ascending
from intakehouse.functions.csv_text import field_value, is_record, split_fields
from intakehouse.operators.joins import lookup, union_all
from intakehouse.operators.ranking import first_per_key
from intakehouse.operators.staging import Feed
from intakehouse.plans.feeds import FEEDS
from intakehouse.session import concurrently
from intakehouse.sources.csv_files import (
    FILE_METADATA_COLUMNS,
    collect_escaped_paths,
    list_files,
    read_records,
)
from intakehouse.sources.scratch import materialize
from intakehouse.sources.tables import Table, timestamp
from intakehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_FILE_COLUMNS = {
    "entity": "string",
    "source_file": "string",
    "load_ts": "timestamp_ntz",
}
FILE_KEY = tuple(_FILE_COLUMNS)
_CONTENT_KEY = ("source_file", "size", "digest")
_MAX_FILES_IN_ERROR = 20

# Extracts archived as Parquet, one row per CSV record; record 1 of a file is its header.
EXTRACT_ARCHIVE = Table(
    "source",
    "extract_records",
    {**_FILE_COLUMNS, "record_no": "bigint", "csv_text": "string"},
)
MANIFEST = Table(
    "audit",
    "extract_manifest",
    {
        **_FILE_COLUMNS,
        **{"records": "bigint", "bad_records": "bigint", "status": "string"},
        **FILE_METADATA_COLUMNS,
        "digest": "string",
    },
    key=(*FILE_KEY, "digest"),
)


class RejectedFilesError(ValueError):
    """Raised when a strict load rejects one or more files."""


def read_extracts(
    warehouse: Warehouse,
    path: str,
    load_ts: datetime | None = None,
    entities: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read records from a ``.parquet`` extract archive, or from the CSV files under the path.

    Args:
        warehouse: Used to skip CSV files that have already landed and appear unchanged.
        path: The archive or directory.
        load_ts: The load time. Defaults to the archived load time or the file's modification time.
        entities: Maps path patterns to entities, such as ``{"2026_app*.csv": "applicants"}``.
            Other files use the leading letters of their name, as in ``applicants_update.csv``.

    Returns:
        ``FILE_KEY``, ``FILE_METADATA_COLUMNS`` (null if archived), ``is_header`` and ``csv_text``.
    """
    spark = warehouse.spark
    overrides = {"load_ts": timestamp(load_ts)} if load_ts else {}
    if path.rstrip("/").endswith(".parquet"):
        return normalize_archive_records(EXTRACT_ARCHIVE.scan(spark, path)).withColumns(
            overrides
        )

    def add_path_suffix(files: DataFrame) -> DataFrame:
        return files.withColumn("place", F.substring_index("path", "/", -2))

    files = add_path_suffix(list_files(spark, path))
    landed_files = add_path_suffix(_get_landed_files(warehouse))
    new_files = lookup(files, landed_files, ["place", "size", "modified_at"], "anti")
    return read_csv_records(spark, new_files, entities).withColumns(overrides)


def normalize_archive_records(archive: DataFrame) -> DataFrame:
    """Convert archive rows to the landing schema."""
    null_metadata = (
        F.lit(None).cast(sql_type).alias(name)
        for name, sql_type in FILE_METADATA_COLUMNS.items()
    )
    return archive.select(
        *FILE_KEY,
        *null_metadata,
        (F.col("record_no") == 1).alias("is_header"),
        "csv_text",
    )


def read_csv_records(
    spark: SparkSession, files: DataFrame, entities: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the CSV file at each ``path`` into the landing schema."""
    text = F.col("csv_text")
    # With bare carriage returns, a whole file can be read as its header. Treat that header as a
    # malformed data record, so that the file is rejected instead of landing empty.
    has_embedded_records = text.rlike(r"[\r\n]") & ~is_record(text)
    return read_records(
        spark, *collect_escaped_paths(files), kind=_infer_entity(entities or {})
    ).select(
        F.coalesce("kind", F.lit("")).alias("entity"),
        F.substring_index(_decode_path(), "/", -1).alias("source_file"),
        F.col("modified_at").alias("load_ts"),
        *FILE_METADATA_COLUMNS,
        (F.col("is_header") & ~has_embedded_records).alias("is_header"),
        text,
    )


def _decode_path() -> Column:
    return F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))


def _infer_entity(entities: Mapping[str, str]) -> Column:
    def matches_glob(pattern: str) -> Column:
        regex = re.escape(pattern).replace(r"\*", "[^/]*").replace(r"\?", "[^/]")
        return _decode_path().rlike(rf"/{regex}\z")

    mapped_entities = (
        F.when(matches_glob(pattern), entity) for pattern, entity in entities.items()
    )
    name_prefix = F.regexp_extract(F.substring_index("path", "/", -1), "^[A-Za-z]*", 0)
    return F.coalesce(*mapped_entities, F.lower(name_prefix))


def _get_landed_files(warehouse: Warehouse) -> DataFrame:
    return read_manifest(warehouse).filter(F.col("status") == "landed")


def land_new_files(
    warehouse: Warehouse, records: DataFrame, strict: bool = False
) -> DataFrame:
    """Land the files that aren't in the raw logs yet, and return their manifest entries."""
    files = validate_new_files(warehouse, records, strict)
    land(warehouse, records, files)
    return files


def validate_files(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Validate the files that have not landed yet and return their materialised manifest entries.

    A file is ``refused`` if its entity is unknown or any data record is malformed or has the wrong
    number of fields. It is revalidated on every submission, but ``is_new`` only the first time.
    """
    entity = F.col("entity")
    is_data = ~F.col("is_header")
    is_on_disk = F.isnotnull("path")
    is_valid_record = any_of(
        (entity == feed.entity) & is_record(F.col("csv_text"), len(feed.fields))
        for feed in FEEDS
    )
    is_valid_file = entity.isin([feed.entity for feed in FEEDS]) & (
        F.col("bad_records") == 0
    )
    # Summing the hashes makes the digest independent of how the file is partitioned.
    digest = F.sum(
        F.when(is_on_disk, F.xxhash64("csv_text").cast("decimal(20,0)"))
    ).cast("string")
    landed_files = _get_landed_files(warehouse)
    # If either side has no digest, the load time distinguishes files with the same name.
    landed_keys = landed_files.groupBy(*FILE_KEY).agg(
        F.bool_and(is_on_disk).alias("has_digest")
    )
    validated_files = (
        lookup(records, landed_keys, FILE_KEY)
        .filter(F.isnull("has_digest") | (F.col("has_digest") & is_on_disk))
        .groupBy(*FILE_KEY, *FILE_METADATA_COLUMNS)
        .agg(
            F.count_if(is_data).alias("records"),
            F.count_if(is_data & ~is_valid_record).alias("bad_records"),
            digest.alias("digest"),
        )
        .withColumn("status", F.when(is_valid_file, "landed").otherwise("refused"))
    )
    pending_files = lookup(
        validated_files, landed_files.filter(is_on_disk), _CONTENT_KEY, "anti"
    )
    deduplicated = first_per_key(
        pending_files.withColumn("archived_at", F.when(~is_on_disk, F.col("load_ts"))),
        ["entity", *_CONTENT_KEY, "archived_at"],
        ascending("load_ts", "path"),
    ).drop("archived_at")
    join_keys = [*MANIFEST.key, "records", "bad_records", "status"]
    existing_entries = (
        read_manifest(warehouse)
        .select(*join_keys, F.lit(False).alias("is_new"))
        .distinct()
    )
    return materialize(
        lookup(deduplicated, existing_entries, join_keys).fillna(True, ["is_new"])
    )


def validate_new_files(
    warehouse: Warehouse, records: DataFrame, strict: bool = False
) -> DataFrame:
    """Return the entries from ``validate_files`` that would change the manifest.

    Raises:
        RejectedFilesError: If ``strict`` and any file is rejected, even one rejected before.
    """
    files = validate_files(warehouse, records)
    if strict:
        require_no_rejected_files(files)
    return files.filter("is_new").drop("is_new")


def require_no_rejected_files(files: DataFrame) -> None:
    """Raise ``RejectedFilesError``, listing file names, if any file failed validation."""
    rejected_files = (
        files.filter(F.col("status") == "refused")
        .select("source_file")
        .orderBy("source_file")
    )
    if names := [name for (name,) in rejected_files.take(_MAX_FILES_IN_ERROR)]:
        raise RejectedFilesError(
            f"{rejected_files.count()} file(s) refused: {', '.join(names)}"
        )


def land(warehouse: Warehouse, records: DataFrame, files: DataFrame) -> None:
    """Append the valid files from ``validate_new_files`` and record every file in the manifest."""
    is_rejected = F.col("status") == "refused"
    should_append = ~is_rejected & (F.col("records") > 0)
    entities, rejected_count = files.agg(
        F.collect_set(F.when(should_append, F.col("entity"))), F.count_if(is_rejected)
    ).first()
    if rejected_count:
        log.warning(
            "%d file(s) refused; see the table %s", rejected_count, MANIFEST.name
        )

    data_records = lookup(
        records.filter("NOT is_header"),
        files.filter(should_append),
        [*FILE_KEY, "path"],
        "semi",
    )
    unchanged_entries = lookup(read_manifest(warehouse), files, MANIFEST.key, "anti")
    concurrently(
        warehouse.spark,
        partial(
            warehouse.replace,
            MANIFEST,
            unchanged_entries.union(files.select(*MANIFEST.columns)),
        ),
        *(
            partial(_append_to_raw_log, warehouse, feed, data_records)
            for feed in FEEDS
            if feed.entity in entities
        ),
    )


def _append_to_raw_log(warehouse: Warehouse, feed: Feed, records: DataFrame) -> None:
    parsed = records.filter(F.col("entity") == feed.entity).select(
        split_fields(F.col("csv_text")).alias("fields"), *schemas.LINEAGE_COLUMNS
    )
    warehouse.append(
        feed.log, parsed.select(*_extract_field_values(feed), *schemas.LINEAGE_COLUMNS)
    )


@cache
def _extract_field_values(feed: Feed) -> list[Column]:
    return [
        field_value(F.get("fields", position)).alias(name)
        for position, name in enumerate(feed.sources)
    ]


def read_manifest(warehouse: Warehouse) -> DataFrame:
    """Read the manifest. If raw logs were attached without one, treat their files as landed."""
    if warehouse.has(MANIFEST):
        return warehouse.read(MANIFEST)
    inferred_entries = summarize_logged_files(warehouse).selectExpr(
        *FILE_KEY, "row_count AS records", "0L AS bad_records", "'landed' AS status"
    )
    return warehouse.read(MANIFEST).unionByName(
        inferred_entries, allowMissingColumns=True
    )


def summarize_logged_files(warehouse: Warehouse) -> DataFrame:
    """Return ``row_count`` and ``null_key_rows`` for each file in the raw logs."""
    rows = union_all(
        warehouse.read(feed.log).select(
            F.lit(feed.entity).alias("entity"),
            *schemas.LINEAGE_COLUMNS,
            F.isnull(feed.key).alias("no_key"),
        )
        for feed in FEEDS
    )
    return rows.groupBy(*FILE_KEY).agg(
        F.count("*").alias("row_count"), F.count_if("no_key").alias("null_key_rows")
    )
