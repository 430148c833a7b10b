"""Parse an all-string raw log into typed rows using declarative per-field rules."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakehouse.functions.cleaning import blank_to_null
from intakehouse.functions.comparing import SortOrder, any_of
from intakehouse.functions.parsing import TextFormat
from intakehouse.operators.ranking import first_per_key
from intakehouse.sources.tables import Table

# The possible staging outcomes for a raw row.
STAGED = "staged"
DROPPED = "dropped"
SET_ASIDE = "set_aside"


class UnreadableRowsError(ValueError):
    """Raised when a row fails validation in a strict load."""


@dataclass(frozen=True)
class Field:
    """Cleaning and parsing rules for one source field.

    Attributes:
        source: The column name in the raw log.
        format: The expected format of the cleaned text. If unset, the cleaned value is used as is.
        clean: The function applied to the raw text before parsing.
        required: Whether a null after cleaning makes the row invalid.
        rename: The staged column name, if different from the source name.
    """

    source: str
    format: TextFormat | None = None
    clean: Callable[[Column], Column] = blank_to_null
    required: bool = False
    rename: str | None = None

    @property
    def name(self) -> str:
        """The staged column's name."""
        return self.rename or self.source

    def faults(self, cleaned: Column, parsed: Column) -> dict[str, Column]:
        """Return the field's validation error conditions, keyed by reason."""
        errors = {}
        if self.required:
            errors[f"missing {self.source}"] = cleaned.isNull()
        if self.format:
            errors[f"unreadable {self.source}"] = self.format.refuses(cleaned, parsed)
        return errors


@dataclass(frozen=True, eq=False)
class Feed:
    """Rules for parsing one type of extract and deduplicating it to one row per grain.

    A raw row is *dropped* if its first field is null, *quarantined* (``set_aside``) if any field
    fails validation, and otherwise *staged*. An unparseable value never silently becomes null.

    Attributes:
        entity: The name that identifies this feed's extracts.
        log: The raw log table that the extracts land in.
        fields: The source fields in file order.
        grain: The columns on which staged rows are deduplicated.
        precedence: The sort order for deduplication; the first row is kept.
    """

    entity: str
    log: Table
    fields: tuple[Field, ...]
    grain: tuple[str, ...]
    precedence: SortOrder

    @property
    def key(self) -> str:
        """The source system's key column."""
        return self.fields[0].source

    @property
    def names(self) -> list[str]:
        """The staged column names, excluding lineage columns."""
        return [field.name for field in self.fields]

    @property
    def sources(self) -> list[str]:
        """The raw log's column names, excluding lineage columns."""
        return [field.source for field in self.fields]

    def parse(self, raw: DataFrame) -> DataFrame:
        """Parse every row and add its ``verdict``. Values are valid only for ``staged`` rows."""
        value_exprs = (f"_value_{name} AS {name}" for name in self.names)
        passthrough_columns = (name for name in raw.columns if name not in self.sources)
        return self._examined(raw).selectExpr(
            *value_exprs, *passthrough_columns, "verdict"
        )

    def stage(self, raw: DataFrame, strict: bool = False) -> DataFrame:
        """Return the valid typed rows with their lineage, including duplicates.

        Raises:
            UnreadableRowsError: If ``strict`` is set and any row would be quarantined.
        """
        if strict:
            self.require_readable(raw)
        return _filter_rows(self.parse(raw), STAGED)

    def set_aside(self, raw: DataFrame) -> DataFrame:
        """Return the quarantined rows unmodified, with a ``reason`` listing every error."""
        quarantined = _filter_rows(self._examined(raw), SET_ASIDE)
        reasons = (
            F.when(condition, reason) for reason, condition in self._faults.items()
        )
        return quarantined.select(
            *raw.columns, F.concat_ws(", ", *reasons).alias("reason")
        )

    def require_readable(self, raw: DataFrame) -> None:
        """Raise ``UnreadableRowsError`` if any row would be quarantined."""
        bad_row = self.set_aside(raw).select("reason", "source_file").first()
        if bad_row:
            raise UnreadableRowsError(
                f"{self.entity}: {bad_row.reason} in {bad_row.source_file}"
            )

    def winners(self, staged: DataFrame) -> DataFrame:
        """Deduplicate to one row per grain. Deduplicating subsets first gives the same result."""
        return first_per_key(staged, self.grain, self.precedence)

    def candidates(self, raw: DataFrame) -> DataFrame:
        """Stage and deduplicate a raw log for loading into the warehouse."""
        return self.winners(self.stage(raw))

    def _examined(self, raw: DataFrame) -> DataFrame:
        return reduce(DataFrame.withColumns, self._steps, raw)

    @cached_property
    def _steps(self) -> list[dict[str, Column]]:
        """The clean, cast and validate projections, kept separate so each runs once per row."""
        cleaned, parsed = {}, {}
        for field in self.fields:
            cleaned[f"_clean_{field.name}"] = field.clean(F.col(field.source))
            text = F.col(f"_clean_{field.name}")
            parsed[f"_value_{field.name}"] = (
                field.format.read(text) if field.format else text
            )
        is_invalid = any_of(self._faults.values())
        verdict = (
            F.when(F.isnull(self.key), DROPPED)
            .when(is_invalid, SET_ASIDE)
            .otherwise(STAGED)
        )
        return [cleaned, parsed, {"verdict": verdict}]

    @cached_property
    def _faults(self) -> dict[str, Column]:
        errors = {}
        for field in self.fields:
            errors |= field.faults(
                F.col(f"_clean_{field.name}"), F.col(f"_value_{field.name}")
            )
        return errors


def _filter_rows(df: DataFrame, verdict: str) -> DataFrame:
    # Use explode: Spark would push a plain filter below the projections and parse each field twice.
    singleton_if_match = F.when(F.col("verdict") == verdict, F.array(F.lit(1)))
    return df.withColumn("verdict", F.explode(singleton_if_match)).drop("verdict")
