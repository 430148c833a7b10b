"""Reports on applicant demand for courses and institutions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakehouse.functions.comparing import ascending, descending
from intakehouse.operators.cooccurrence import cooccurring_pairs
from intakehouse.operators.graphs import page_rank
from intakehouse.operators.joins import lookup
from intakehouse.operators.profiling import distinct_sketch
from intakehouse.operators.ranking import top_per_key
from intakehouse.plans.star import Star, is_accepted, is_offered
from intakehouse.sources.scratch import materialize

# A preference list is one applicant's course choices for one application year.
PREFERENCE_LIST_KEYS = ["applicant_id", "application_year"]


def course_demand(star: Star) -> DataFrame:
    """Compute demand for every course and year, with the year-over-year change in preferences."""
    facts = star.dated_preferences()
    group_keys = ["course_sk", "application_year"]
    measures = {
        "preferences": F.count("*"),
        "applicants": F.count_distinct("applicant_id"),
        "first_preferences": F.count_if(F.col("preference_order") == 1),
        "offers": F.count_if(is_offered()),
        "acceptances": F.count_if(is_accepted()),
    }
    counts = facts.groupBy(*group_keys).agg(
        *(m.alias(name) for name, m in measures.items())
    )
    years = facts.agg(F.collect_set("application_year")).scalar()
    course_years = star.courses.select(
        "course_sk", "course_code", years.alias("years")
    ).withColumn("application_year", F.explode("years"))
    course_window = Window.partitionBy("course_sk").orderBy(
        F.col("application_year").cast("bigint")
    )
    yoy_change = F.col("preferences") - F.sum("preferences").over(
        course_window.rangeBetween(-1, -1)
    )
    return (
        course_years.join(counts, group_keys, "left")
        .fillna(0, list(measures))
        .select(
            "course_code",
            "application_year",
            *measures,
            yoy_change.alias("yearly_change"),
        )
    )


def applicant_reach(star: Star) -> DataFrame:
    """Estimate yearly and cumulative distinct applicants for each institution.

    The cumulative count merges yearly HyperLogLog sketches, so the facts are aggregated only once.
    """
    cumulative_window = Window.partitionBy("institution_code").orderBy(
        "application_year"
    )
    return (
        star.with_course(star.dated_preferences(), "institution_code")
        .groupBy("institution_code", "application_year")
        .agg(
            F.count("*").alias("preferences"),
            distinct_sketch(F.col("applicant_id")).alias("ids"),
        )
        .withColumns(
            {
                "applicants": F.hll_sketch_estimate("ids"),
                "applicants_so_far": F.hll_sketch_estimate(
                    F.hll_union_agg("ids").over(cumulative_window)
                ),
            }
        )
        .drop("ids")
    )


def co_preferred_courses(star: Star, count: int = 5) -> DataFrame:
    """For each course, return the courses that co-occur with it on the most preference lists.

    ``overlap`` is the Jaccard similarity: lists with both courses divided by lists with either.
    """
    listed_courses = (
        star.dated_preferences().select(*PREFERENCE_LIST_KEYS, "course_code").distinct()
    )
    pair_counts = (
        cooccurring_pairs(listed_courses, PREFERENCE_LIST_KEYS, "course_code")
        .groupBy(
            F.col("item").alias("course_code"), F.col("partner").alias("other_code")
        )
        .agg(F.sum("lists").alias("shared_lists"))
    )
    sort_order = descending("shared_lists") + ascending("other_code")
    top_pairs = top_per_key(pair_counts, ["course_code"], sort_order, count)
    list_counts = listed_courses.groupBy("course_code").count()
    for code_col in ("course_code", "other_code"):
        top_pairs = lookup(
            top_pairs, list_counts.toDF(code_col, f"{code_col}_lists"), [code_col]
        )
    union_size = (
        F.col("course_code_lists") + F.col("other_code_lists") - F.col("shared_lists")
    )
    overlap = (F.col("shared_lists") / union_size).alias("overlap")
    return top_pairs.select(
        "course_code", "rank_no", "other_code", "shared_lists", overlap
    )


def course_standing(star: Star) -> DataFrame:
    """Rank courses by revealed preference.

    Each preference list adds an edge from every course to those ranked above it. ``wins`` is the
    weighted in-degree, and ``standing`` is the PageRank, which favours edges from top courses.
    """
    positions = (
        star.dated_preferences()
        .filter(F.col("preference_order").isNotNull())
        .groupBy(*PREFERENCE_LIST_KEYS, "course_code")
        .agg(
            F.struct(F.min("preference_order").alias("position"), "course_code").alias(
                "entry"
            )
        )
    )
    edges = materialize(
        cooccurring_pairs(positions, PREFERENCE_LIST_KEYS, "entry")
        .filter(F.col("partner.position") < F.col("item.position"))
        .groupBy(
            F.col("item.course_code").alias("node"),
            F.col("partner.course_code").alias("target"),
        )
        .agg(F.sum("lists").alias("weight"))
    )
    nodes = star.preferences.select(F.col("course_code").alias("node")).distinct()
    in_degrees = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("wins")
    )
    return (
        lookup(page_rank(nodes, edges), in_degrees, ["node"])
        .fillna(0, ["wins"])
        .toDF("course_code", "standing", "wins")
    )
