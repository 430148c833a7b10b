"""Parallel reading and writing of CSV files with a header row."""

import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField

from intakehouse.functions.csv_text import field_value, is_record, split_fields
from intakehouse.functions.parsing import get_text_format
from intakehouse.operators.joins import lookup
from intakehouse.sources.scratch import materialize

# Reader options that select all CSV files under a folder, recursively.
CSV_LISTING_OPTIONS = {"pathGlobFilter": "*.{csv,CSV}", "recursiveFileLookup": True}

# File metadata that is available without reading the file.
FILE_METADATA_COLUMNS = {
    "path": "string",
    "size": "bigint",
    "modified_at": "timestamp_ntz",
}

# Quotes are counted in blocks of 2 ** 10 consecutive lines.
_BLOCK_BITS = 10
_BLOCK_KEYS = ["path", "split", "block"]

# With these options Spark quotes a value if and only if it is empty or contains a comma, a quote or
# a line break. The default comment character would cause values starting with "#" to be quoted.
_WRITE_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "comment": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new folder, with nulls empty and booleans ``t``/``f``."""
    df.select(*map(_format_csv_value, df.schema)).write.options(**_WRITE_OPTIONS).csv(
        path
    )


def _format_csv_value(field: StructField) -> Column:
    """Format a column as unquoted strings for CSV output."""
    text = F.col(field.name).cast("string")
    if isinstance(field.dataType, BooleanType):
        text = F.left(text, F.lit(1))
    return text.alias(field.name)


def parse_csv_records(
    records: DataFrame, columns: Mapping[str, str], *passthrough_cols: str
) -> DataFrame:
    """Parse ``csv_text`` into the given columns and SQL types. The inverse of ``write_csv``.

    ``damage`` holds the parse error for a malformed or unreadable record. When it is set, the
    parsed values are invalid.
    """
    text = F.col("csv_text")
    fields = F.when(is_record(text, len(columns)), split_fields(text))
    text_exprs = {}
    value_exprs = {}
    errors = [F.when(F.isnull("fields"), "malformed record")]
    for position, (name, sql_type) in enumerate(columns.items()):
        text_col, value_col = f"_text_{position}", f"_value_{position}"
        text_exprs[text_col], value_exprs[value_col] = field_value(
            F.get("fields", position)
        ), F.col(text_col)
        if sql_type != "string":
            value_exprs[value_col] = get_text_format(sql_type).read(F.col(text_col))
            is_invalid = get_text_format(sql_type).refuses(
                F.col(text_col), F.col(value_col)
            )
            errors.append(F.when(is_invalid, f"unreadable {name}"))
    # The generator blocks filter pushdown, so each record is split into fields only once.
    fields_df = records.select(
        *passthrough_cols, F.explode_outer(F.array(fields)).alias("fields")
    )
    # A single projection would unquote a field on every use, generating too much code for the JVM.
    parsed_df = fields_df.withColumns(text_exprs).withColumns(value_exprs)
    output_cols = (
        F.col(value_col).alias(name) for value_col, name in zip(value_exprs, columns)
    )
    return parsed_df.select(
        *passthrough_cols, *output_cols, F.coalesce(*errors).alias("damage")
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``FILE_METADATA_COLUMNS`` for the CSV files under a folder, without reading them."""
    return select_file_metadata(
        spark.read.load(folder, "binaryFile", **CSV_LISTING_OPTIONS)
    )


def select_file_metadata(source: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``path`` (a URI), size and UTC modification time directly from a file source."""
    micros = F.unix_micros("_metadata.file_modification_time")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return source.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size"),
        F.timestamp_add("MICROSECOND", micros, epoch).alias("modified_at"),
        *extra_cols,
    )


def collect_escaped_paths(files: DataFrame) -> list[str]:
    """Collect the file paths, escaping glob characters so that a reader treats them literally.

    A reader keeps its file list on the driver anyway, so collecting adds no new scaling limit.
    """
    uris = (row.path for row in files.select("path").collect())
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]


def read_records(
    spark: SparkSession, *paths: str, kind: Column | None = None
) -> DataFrame:
    """Read the records of all ``.csv`` files under the paths as text, without line terminators.

    Spark's CSV reader supports quoted line breaks only by reading each file in a single task. This
    reader splits files like plain text and counts quotes instead: a line continues the previous
    record if and only if an odd number of quotes precedes it in its file. Only the lines of
    multiline records are grouped together, and a record may span any number of lines.

    A file with an odd number of quotes has an unclosed quote, so its record boundaries cannot be
    determined. It produces a single row with null text.

    Args:
        spark: The Spark session.
        paths: Files or folders to read.
        kind: A low-cardinality expression that classifies files by ``path``. Filtering on it
            prunes the other files.

    Returns:
        The ``FILE_METADATA_COLUMNS``, ``kind``, ``is_header`` and ``csv_text``.
    """
    lines = _read_numbered_lines(spark, paths, F.lit("any") if kind is None else kind)
    blocks = _find_header_and_multiline_blocks(lines)
    file_cols = [*FILE_METADATA_COLUMNS, "kind"]
    toggle_counts = blocks.groupBy("path").agg(
        F.sum(F.array_size("toggling_lines")).alias("toggles")
    )
    unclosed_paths = materialize(
        toggle_counts.filter(F.col("toggles") % 2 == 1).select("path")
    )
    malformed_files = (
        lookup(lines.filter("toggles"), unclosed_paths, ["path"], "semi")
        .select(*file_cols)
        .distinct()
    )

    toggles_in_block = F.array_size(
        F.filter("toggling_lines", lambda line_no: line_no < F.col("line"))
    )
    lines = lookup(
        lookup(lines, unclosed_paths, ["path"], "anti"), blocks, _BLOCK_KEYS
    ).withColumns(
        {
            "toggles_before": F.zeroifnull("before_block")
            + F.zeroifnull(toggles_in_block),
            "is_header": F.col("line").eqNullSafe(F.col("header_line")),
        }
    )
    is_single_line = ~F.col("toggles") & (F.col("toggles_before") % 2 == 0)
    merged = materialize(
        _merge_multiline_records(lines.filter(~is_single_line), file_cols).union(
            malformed_files.select("*", F.lit(False), F.lit(None))
        )
    )
    records = lines.filter(is_single_line).select(*merged.columns).union(merged)

    text = F.col("text")
    text_without_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return records.withColumn("csv_text", text_without_cr).drop("text")


def _read_numbered_lines(
    spark: SparkSession, paths: tuple[str, ...], kind: Column
) -> DataFrame:
    """Read lines, numbered in order within each file split. ``toggles`` flags an odd quote count.

    The result is materialised because a second scan might split the files at different offsets.
    """
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    lines = select_file_metadata(
        spark.read.text(list(paths), lineSep="\n", **CSV_LISTING_OPTIONS),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
        (quote_count % 2 == 1).alias("toggles"),
    )
    lines = materialize(lines.withColumn("kind", kind), partition_by="kind")
    return lines.withColumn("block", F.shiftright("line", _BLOCK_BITS))


def _find_header_and_multiline_blocks(lines: DataFrame) -> DataFrame:
    """Return the blocks (usually few) that contain a header or part of a multiline record.

    ``toggling_lines`` lists the block's lines with an odd quote count, and ``before_block`` counts
    such lines earlier in the file.
    """
    blocks = lines.groupBy(*_BLOCK_KEYS).agg(
        F.count_if("toggles").alias("toggles"), F.min("line").alias("first_line")
    )
    splits = blocks.groupBy("path", "split").agg(
        F.sum("toggles").alias("toggles"), F.min("first_line").alias("first_line")
    )

    def count_prior_toggles(*partition_cols: str, order: str) -> Column:
        return F.sum("toggles").over(
            Window.partitionBy(*partition_cols).orderBy(order)
        ) - F.col("toggles")

    split_offsets = splits.select(
        "path",
        "split",
        count_prior_toggles("path", order="split").alias("before_split"),
        F.when(F.col("split") == 0, F.col("first_line")).alias("header_line"),
    )
    matching_blocks = (
        lookup(blocks, split_offsets, ["path", "split"])
        .withColumn(
            "before_block",
            F.col("before_split") + count_prior_toggles("path", "split", order="block"),
        )
        .filter("toggles > 0 OR before_block % 2 = 1 OR first_line = header_line")
    )
    toggles_by_block = lines.filter("toggles").groupBy(*_BLOCK_KEYS)
    return materialize(
        matching_blocks.select(*_BLOCK_KEYS, "before_block", "header_line").join(
            toggles_by_block.agg(F.collect_list("line").alias("toggling_lines")),
            _BLOCK_KEYS,
            "left",
        )
    )


def _merge_multiline_records(lines: DataFrame, file_cols: list[str]) -> DataFrame:
    """Concatenate the lines of each multiline record in file order."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line", "text")))
    return (
        lines.groupBy(*file_cols, F.shiftright("toggles_before", 1))
        .agg(
            F.bool_or("is_header").alias("is_header"),
            F.array_join(sorted_lines["text"], "\n").alias("text"),
        )
        .select(*file_cols, "is_header", "text")
    )
