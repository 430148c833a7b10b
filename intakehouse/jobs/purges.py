"""Retention purges that delete inactive applicants so that no refresh can restore them.

A warehouse directory retains its earlier releases, including every row it ever held. A purge
therefore writes a new warehouse, which the operator swaps in for the old one.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.functions.cleaning import blank_to_null
from intakehouse.functions.parsing import BIGINT
from intakehouse.jobs.landing import MANIFEST, read_manifest
from intakehouse.jobs.loads import RUN_LOG
from intakehouse.jobs.transforms import FACT_STATE_KEY, rebuild_mart
from intakehouse.operators.joins import lookup, union_all
from intakehouse.plans.feeds import PREFERENCES
from intakehouse.session import concurrently
from intakehouse.sources.scratch import materialize
from intakehouse.sources.tables import Table
from intakehouse.sources.warehouse import Warehouse

PERSONAL_TABLES = tuple(
    table
    for table in (*schemas.RAW_LOGS, *schemas.WAREHOUSE_TABLES)
    if "applicant_id" in table.columns
)
PURGE_LOG = Table(
    "audit",
    "purge_log",
    {
        "table_name": "string",
        "rows_removed": "bigint",
        "applicants_removed": "bigint",
        "rows_kept": "bigint",
    },
)


def find_expired_applicants(warehouse: Warehouse, cutoff_year: int) -> DataFrame:
    """Return ids whose latest application, in the fact table or raw log, predates ``cutoff_year``."""
    staged = PREFERENCES.stage(warehouse.read(PREFERENCES.log))
    application_years = union_all(
        df.select("applicant_id", "application_year").dropna()
        for df in (staged, warehouse.read(schemas.FACT_PREFERENCE))
    )
    latest_years = application_years.groupBy("applicant_id").agg(
        F.max("application_year").alias("year")
    )
    return latest_years.filter(F.col("year") < cutoff_year).select("applicant_id")


def purge(source: Warehouse, target_dir: str, cutoff_year: int) -> Warehouse:
    """Publish a copy of the warehouse that excludes expired applicants, with a ``PURGE_LOG``.

    Rows with a missing or unparsable id identify no applicant and are retained. Derived job tables,
    such as change feeds, are not copied. Rerun an interrupted purge to resume it.

    Raises:
        FileExistsError: If the target already contains a different warehouse.
    """
    target = Warehouse(source.spark, target_dir)
    purge_params = [source.root.uri, source.release, cutoff_year]
    if (target.release or target.resume_draft()) and target.marks.get(
        "purge"
    ) != purge_params:
        raise FileExistsError(f"{target_dir} already holds a warehouse")
    if target.release:
        return target
    expired_ids = materialize(
        find_expired_applicants(source, cutoff_year).toDF("person")
    )
    if "purge" not in target.marks:
        _copy_excluding_applicants(source, target, expired_ids)
        target.marks["purge"] = purge_params
        target.save_draft()

    def compute_purge_counts(table: Table) -> DataFrame:
        removed = lookup(
            _read_with_person_id(source, table), expired_ids, ["person"], "semi"
        ).select("person")
        rows = removed.union(target.read(table).select(F.lit(None)))
        aggregates = (
            F.count("person"),
            F.count_distinct("person"),
            F.count_if(F.isnull("person")),
        )
        return rows.agg(F.lit(table.name), *aggregates).toDF(*PURGE_LOG.columns)

    concurrently(
        source.spark,
        partial(rebuild_mart, target),
        partial(
            target.replace,
            PURGE_LOG,
            union_all(map(compute_purge_counts, PERSONAL_TABLES)),
        ),
    )
    target.publish()
    return target


def _copy_excluding_applicants(
    source: Warehouse, target: Warehouse, expired_ids: DataFrame
) -> None:
    rows_by_table = {
        **{
            t: lookup(_read_with_person_id(source, t), expired_ids, ["person"], "anti")
            for t in PERSONAL_TABLES
        },
        **{
            t: source.read(t)
            for t in (schemas.RAW_COURSES, schemas.DIM_COURSE, RUN_LOG)
        },
        # Copy the manifest so that files still in an inbox don't land again.
        MANIFEST: read_manifest(source),
    }
    concurrently(
        source.spark,
        *(partial(target.replace, *item) for item in rows_by_table.items()),
    )
    if FACT_STATE_KEY in source.marks:
        # Omit the merge progress so that the next incremental run scans the whole raw log.
        target.marks[FACT_STATE_KEY] = {
            "rebuilt": source.marks[FACT_STATE_KEY].get("rebuilt", False)
        }


def _read_with_person_id(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the table with its applicant id as ``person``, parsing string ids as staging does."""
    person_id = F.col("applicant_id")
    if table.columns["applicant_id"] == "string":
        id_text = blank_to_null(person_id)
        person_id = F.when(
            ~BIGINT.refuses(id_text, BIGINT.read(id_text)), BIGINT.read(id_text)
        )
    return warehouse.read(table).withColumn("person", person_id)
