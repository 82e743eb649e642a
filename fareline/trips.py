"""Trip vocabulary: thresholds, the row quality rules and the table checks.

Everything specific to taxi trips that the generic operators take as arguments
lives here.
"""

from pyspark.sql import functions as F

from fareline.functions.rules import Check, Rule

# The smallest group that the gold tables report.
MIN_TRIPS_PER_GROUP = 20

# Distance bands in miles: edges and labels, plus the label for a missing distance.
DISTANCE_EDGES = [1, 3, 10]
DISTANCE_LABELS = ["0-1 mi", "1-3 mi", "3-10 mi", "10+ mi"]
UNKNOWN_DISTANCE = "unknown"

# Rate codes of airport trips.
AIRPORT_RATE_CODES = [2, 3]

# Payment type of a credit card; cash tips are not recorded, so tipping looks at cards only.
CARD_PAYMENT = 1

# Pickup boroughs that do not name a place.
UNKNOWN_BOROUGH = "Unknown"

c = F.col


def row_rules(max_minutes: float = 360, max_mph: float = 80, max_passengers: int = 6) -> list[Rule]:
    """The row rules, in the order in which their names appear in reject_reason."""
    return [
        Rule("null_timestamp", lambda: c("pickup_ts").isNull() | c("dropoff_ts").isNull()),
        Rule("dropoff_before_pickup", lambda: c("dropoff_ts") < c("pickup_ts")),
        Rule("trip_too_long", lambda: c("duration_min") > max_minutes),
        Rule("negative_amount", lambda: (c("fare_amount") < 0) | (c("total_amount") < 0)),
        Rule("zero_distance_with_fare", lambda: (c("trip_distance") == 0) & (c("fare_amount") > 0)),
        Rule("impossible_speed", lambda: c("avg_mph") > max_mph),
        Rule("bad_passenger_count", lambda: c("passenger_count").isNull() | (c("passenger_count") < 1) | (c("passenger_count") > max_passengers)),
        Rule("missing_pickup_zone", lambda: c("pulocationid").isNull()),
    ]


ROW_RULES = row_rules()
RULE_NAMES = [r.name for r in ROW_RULES]

# Table checks over the clean table, in report order. A null value fails a range check.
TABLE_CHECKS = [
    Check("fare_amount_non_negative", lambda: c("fare_amount") >= 0),
    Check("total_amount_non_negative", lambda: c("total_amount") >= 0),
    Check("trip_distance_non_negative", lambda: c("trip_distance") >= 0),
    Check("pulocationid_complete", lambda: c("pulocationid").isNotNull()),
    Check("dolocationid_complete", lambda: c("dolocationid").isNotNull()),
    Check("passenger_count_1_to_6", lambda: c("passenger_count").between(1, 6)),
]
