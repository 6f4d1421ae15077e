"""Column expressions shared by the operators (all JVM-side built-ins)."""

from waitline.functions.columns import (
    hour_bucket,
    mean_half_up,
    temp_category,
    wait_category,
    weather_condition,
)
