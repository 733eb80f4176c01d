"""Default parameters for the named queries."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tickloom.sources.files import new_work_folder

# Default reporting time, fixed to keep results reproducible. Pass `as_of` for live runs.
AS_OF = datetime(2024, 1, 31, 13, 47, tzinfo=UTC)
# Arrival-time cutoffs that split the archive into replay loads: midnight a week before AS_OF, and on its date.
LOAD_CUTOFFS = (datetime(2024, 1, 24, tzinfo=UTC), datetime(2024, 1, 31, tzinfo=UTC))


def resolve_target_folder(
    spark: SparkSession, target: str | None, job_name: str
) -> str:
    """Return `target` if set, otherwise a new work folder for this run of `job_name`."""
    return target or new_work_folder(spark, job_name)
