"""Column expressions shared by batch and streaming jobs.

Everything here returns a ``Column`` built from Spark's built-in functions, so the
expressions stay inside whole-stage code generation and need no Python workers.
"""

from roadflow.functions.parsing import finite_number, reading_time, trimmed, whole_number
from roadflow.functions.metrics import (
    label_id,
    peak_category,
    rounded_2,
    speed_in_kmh,
    time_key,
    total_emissions_estimate,
    vehicles_per_unit_density,
)

__all__ = [
    "finite_number",
    "label_id",
    "peak_category",
    "reading_time",
    "rounded_2",
    "speed_in_kmh",
    "time_key",
    "total_emissions_estimate",
    "trimmed",
    "vehicles_per_unit_density",
    "whole_number",
]
