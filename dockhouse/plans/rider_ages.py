"""Periodic tasks that collect trip durations and rider ages."""

from datetime import datetime

from pyspark.sql import DataFrame

from dockhouse.analytics.trips import durations_with_age, starts_between
from dockhouse.plans.warehouse import piped_trips
from dockhouse.schemas import DURATION_BY_AGE_SCHEMA, TRIP_SCHEMA, TRIP_COLUMNS
from dockhouse.streaming.tasks import IncrementalTask, Task
from dockhouse.tables.database import Database
from dockhouse.tables.table import Table


def write_subset(
    database: Database, trips_df: DataFrame, start: str | datetime, end: str | datetime
) -> Table:
    """Create or replace ``trip_subset`` with the trips that begin between ``start`` and ``end``, inclusive."""
    subset = database.create_table("trip_subset", TRIP_SCHEMA, replace=True)
    subset.append(trips_df.filter(starts_between(start, end)).select(*TRIP_COLUMNS))
    return subset


def subset_task(database: Database) -> Task:
    """Return a task that transforms all of ``trip_subset`` and appends to ``subset_durations_by_age`` on every run."""
    target = database.create_table("subset_durations_by_age", DURATION_BY_AGE_SCHEMA)
    return Task(
        database.create_table("trip_subset", TRIP_SCHEMA), target, durations_with_age
    )


def feed_task(database: Database) -> IncrementalTask:
    """Return a task that incrementally transforms the pipe's trips and appends to ``feed_durations_by_age``."""
    target = database.create_table("feed_durations_by_age", DURATION_BY_AGE_SCHEMA)
    return IncrementalTask(piped_trips(database), target, durations_with_age)
