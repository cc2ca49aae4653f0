"""Column expressions shared by the jobs: wire formats, text forms and geometry."""

from eventide.functions.geo import (
    CITY_BOX, GRID, distance_km, grid_cell, heading_degrees, in_city_box,
)
from eventide.functions.text import float_text, instant_text, java_text
from eventide.functions.timefmt import (
    CLICK_TIME_PATTERN, SPEND_TIME_PATTERN, click_time_text, parse_click_time,
    parse_spend_time, spend_time_text,
)

__all__ = [
    "CITY_BOX", "GRID", "distance_km", "grid_cell", "heading_degrees", "in_city_box",
    "float_text", "instant_text", "java_text",
    "CLICK_TIME_PATTERN", "SPEND_TIME_PATTERN", "click_time_text", "parse_click_time",
    "parse_spend_time", "spend_time_text",
]
