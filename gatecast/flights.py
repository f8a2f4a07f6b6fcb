"""The flight record schema and the three prediction tasks."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatecast.formula import Formula

# The 33 columns of a source flight record, in file order, with their types.
SOURCE_TYPES = {
    "year": "int",
    "month": "int",
    "day": "int",
    "day_of_week": "int",
    "airline": "string",
    "flight_number": "int",
    "tail_number": "string",
    "origin_airport": "string",
    "destination_airport": "string",
    "scheduled_departure": "int",
    "departure_time": "int",
    "departure_delay": "int",
    "departure_delay_index": "int",
    "taxi_out": "int",
    "wheels_off": "int",
    "scheduled_time": "int",
    "elapsed_time": "int",
    "air_time": "int",
    "distance": "int",
    "wheels_on": "int",
    "taxi_in": "int",
    "scheduled_arrival": "int",
    "arrival_time": "int",
    "arrival_delay": "int",
    "arrival_delay_index": "int",
    "diverted": "int",
    "cancelled": "int",
    "cancellation_reason": "int",
    "air_system_delay": "int",
    "security_delay": "int",
    "airline_delay": "int",
    "late_aircraft_delay": "int",
    "weather_delay": "int",
}
SOURCE_COLUMNS = tuple(SOURCE_TYPES)
SOURCE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in SOURCE_TYPES.items()
)

CATEGORICAL_FEATURES = ("airline", "origin_airport", "destination_airport")
NUMERIC_FEATURES = (
    "flight_number",
    "scheduled_departure",
    "scheduled_arrival",
    "distance",
)
DELAY_CAUSES = (
    "air_system_delay",
    "security_delay",
    "airline_delay",
    "late_aircraft_delay",
    "weather_delay",
)

# Key columns that identify a model in the forecast log.
MODEL_KEY = ("task", "model")


@dataclass(frozen=True)
class Task:
    """A binary prediction task.

    Label 1 always means a disruption. ``positive_label`` only sets the positive class in the confusion
    matrix: a cancelled flight for cancellations, but an on-time flight for both delay tasks.
    """

    name: str
    formula: Formula
    positive_label: int

    @property
    def label(self) -> str:
        return self.formula.label


CANCELLATION = Task(
    "cancellation",
    Formula.parse(
        "cancelled ~ airline + flight_number + destination_airport + scheduled_departure + distance"
    ),
    positive_label=1,
)
DEPARTURE_DELAY = Task(
    "departure_delay",
    Formula.parse(
        "departure_delay_index ~ airline + flight_number + destination_airport + scheduled_departure"
    ),
    positive_label=0,
)
ARRIVAL_DELAY = Task(
    "arrival_delay",
    Formula.parse(
        "arrival_delay_index ~ airline + flight_number + origin_airport + scheduled_arrival"
    ),
    positive_label=0,
)
TASKS = {task.name: task for task in (CANCELLATION, DEPARTURE_DELAY, ARRIVAL_DELAY)}
LABELS = tuple(task.label for task in TASKS.values())


def get_required_columns(tasks: Iterable[Task]) -> list[str]:
    """Return the distinct feature and label columns required by ``tasks``."""
    return list(dict.fromkeys(name for task in tasks for name in task.formula.columns))


def get_task_positive_label(task_column: str = "task") -> Column:
    """Return the positive label for each row's task, or 0 for an unknown task."""
    tasks_with_positive_one = [
        task.name for task in TASKS.values() if task.positive_label == 1
    ]
    return F.col(task_column).isin(tasks_with_positive_one).cast("int")


def get_task_label(task_column: str = "task") -> Column:
    """Return the value of the label column for each row's task."""
    return F.coalesce(
        *(
            F.when(F.col(task_column) == name, F.col(task.label))
            for name, task in TASKS.items()
        )
    )
