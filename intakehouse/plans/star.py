"""Star schema accessors, joins and predicates shared by marts, checks and reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.operators.joins import lookup
from intakehouse.sources.tables import Reader, Table


class Star:
    """Access to the three dimensions and the fact table, each loaded on demand via ``read``."""

    def __init__(self, read: Reader):
        self.read = read

    @property
    def applicants(self) -> DataFrame:
        """The applicant dimension, including historical versions."""
        return self.read(schemas.DIM_APPLICANT)

    @property
    def courses(self) -> DataFrame:
        """The course dimension, including inactive courses."""
        return self.read(schemas.DIM_COURSE)

    @property
    def qualifications(self) -> DataFrame:
        """The qualification dimension, including unverified qualifications."""
        return self.read(schemas.DIM_QUALIFICATION)

    @property
    def preferences(self) -> DataFrame:
        """The preference fact table."""
        return self.read(schemas.FACT_PREFERENCE)

    def replacing(self, table: Table, df: DataFrame) -> "Star":
        """Return a new ``Star`` that uses ``df`` in place of ``table``."""
        return Star(
            lambda requested: df if requested is table else self.read(requested)
        )

    def best_scores(self) -> DataFrame:
        """Return the highest ATAR score, verified or not, for each applicant who has one."""
        scored_df = self.qualifications.filter(F.col("atar_score").isNotNull())
        return scored_df.groupBy("applicant_id").agg(
            F.max("atar_score").alias("best_score")
        )

    def with_best_score(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join each applicant's ``best_score`` to ``df``."""
        return lookup(df, self.best_scores(), ["applicant_id"], how)

    def with_course(
        self, df: DataFrame, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Join the given course dimension columns to ``df`` on ``course_sk``."""
        return lookup(
            df, self.courses.select("course_sk", *columns), ["course_sk"], how
        )

    def dated_preferences(self) -> DataFrame:
        """Return the preferences with a non-null application year."""
        return self.preferences.filter(F.col("application_year").isNotNull())

    def latest_year(self) -> int | None:
        """Return the latest application year, or None if no preference has one."""
        return self.preferences.agg(F.max("application_year")).first()[0]


def is_offered() -> Column:
    """Whether a preference led to an offer."""
    return F.col("offer_status") == "Offered"


def is_refused() -> Column:
    """Whether the institution rejected a preference."""
    return F.col("offer_status") == "Not Offered"


def is_accepted() -> Column:
    """Whether the applicant accepted, regardless of ``offer_status``."""
    return F.col("response") == "Accepted"


def is_declined() -> Column:
    """Whether the applicant declined, regardless of ``offer_status``."""
    return F.col("response") == "Declined"
