"""Column expressions used across roomflow.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from roomflow.functions.time import (
    DAY_MS, HOUR_MS, MINUTE_MS, SLOTS, day_of, floor_div, floor_to, hour_floor,
    hour_floor_in_zone, minute_of_hour,
)
from roomflow.functions.timeline import (
    add_presence, array_sum, clip_to_hour, count_above, first_index_of_max,
    occupancy_counts, overlaps_hour, timeline_csv_line, timeline_id, vector_sums, zero_vector,
)
