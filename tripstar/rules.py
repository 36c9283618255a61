"""Cleaning rules, code tables and declared quality checks, kept as data.

A new service needs only a new ``ServiceRules`` value; the staging, rejection
and quality code reads everything from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Vendor labels per code. Code 7 is labelled only for yellow trips.
VENDOR_LABELS_YELLOW = {
    1: "Creative Mobile Technologies",
    2: "Curb Mobility",
    6: "Myle Technologies Inc",
    7: "Helix",
}
VENDOR_LABELS_GREEN = {
    1: "Creative Mobile Technologies",
    2: "Curb Mobility",
    6: "Myle Technologies Inc",
}

# Rate code labels, shared by both services.
RATE_CODE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
    99: "Null/unknown",
}

# Payment type labels, shared by both services.
PAYMENT_TYPE_LABELS = {
    0: "Flex Fare trip",
    1: "Credit card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}

# Green trip type labels; anything else has no label.
TRIP_TYPE_LABELS = {1: "Street-hail", 2: "Dispatch"}

# Store-and-forward flag values; anything else (case and blanks matter) is NULL.
STORE_FORWARD_VALUES = {"Y": True, "N": False}

# Label of every code missing from a code table.
OTHER = "Other"

# Hour-of-day slots: (first hour, last hour, label); other hours are MADRUGADA.
TIME_SLOTS = [(6, 11, "Mañana"), (12, 16, "Tarde"), (17, 21, "Noche")]
MADRUGADA = "Madrugada"

# Day and night bands used by the speed question.
DAY_BAND = "DIURNO (6h-22h)"
NIGHT_BAND = "NOCTURNO (22h-6h)"
DAY_BAND_HOURS = (6, 21)

# Bounds of the accepted trip window (wall-clock, no zone).
WINDOW_START = "2015-01-01 00:00:00"
WINDOW_END = "2025-09-01 00:00:00"

# Bounds used by the timestamp quality checks.
CHECK_MIN_TIMESTAMP = "2015-01-01 00:00:00"
CHECK_MAX_TIMESTAMP = "2025-08-31 23:59:59.999999"


@dataclass(frozen=True)
class ServiceRules:
    """Cleaning rules of one trip service, applied to raw column values."""

    service: str
    pickup: str
    dropoff: str
    required: tuple[str, ...]
    non_negative: tuple[str, ...]
    upper_bounds: tuple[tuple[str, float], ...]
    window_start_inclusive: bool
    vendor_labels: dict[int, str] = field(default_factory=dict)
    has_trip_type: bool = False
    window_start: str = WINDOW_START
    window_end: str = WINDOW_END


_REQUIRED_COMMON = ("VendorID", "RatecodeID", "PULocationID", "DOLocationID", "fare_amount")
_NON_NEGATIVE_COMMON = (
    "VendorID",
    "passenger_count",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "trip_distance",
    "total_amount",
    "improvement_surcharge",
)

YELLOW = ServiceRules(
    service="yellow",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    required=("tpep_pickup_datetime", "tpep_dropoff_datetime") + _REQUIRED_COMMON,
    non_negative=_NON_NEGATIVE_COMMON,
    # Yellow caps, inclusive.
    upper_bounds=(
        ("fare_amount", 150),
        ("trip_distance", 100),
        ("passenger_count", 7),
        ("mta_tax", 50),
        ("tolls_amount", 10),
        ("improvement_surcharge", 10),
    ),
    window_start_inclusive=True,
    vendor_labels=VENDOR_LABELS_YELLOW,
)

GREEN = ServiceRules(
    service="green",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    required=("lpep_pickup_datetime", "lpep_dropoff_datetime") + _REQUIRED_COMMON + ("trip_type",),
    non_negative=_NON_NEGATIVE_COMMON + ("congestion_surcharge",),
    # Green caps, inclusive.
    upper_bounds=(
        ("fare_amount", 500),
        ("trip_distance", 100),
        ("passenger_count", 10),
        ("mta_tax", 60),
        ("tolls_amount", 60),
        ("improvement_surcharge", 60),
    ),
    window_start_inclusive=False,
    vendor_labels=VENDOR_LABELS_GREEN,
    has_trip_type=True,
)

SERVICES = {"yellow": YELLOW, "green": GREEN}


@dataclass(frozen=True)
class Check:
    """One declared check on a Silver model.

    kind is not_null, non_negative, max_value, column_order, max_timestamp or
    min_timestamp; ``value`` holds the cap, the other column or the bound.
    """

    kind: str
    column: str
    severity: str = "error"
    value: object = None


def declared_checks(service: str) -> list[Check]:
    """The declared checks of a service's Silver model, in declaration order."""
    not_null = [
        "vendor_id",
        "rate_code_id",
        "pu_location_id",
        "do_location_id",
        "fare_amount",
        "pickup_datetime_utc",
        "dropoff_datetime_utc",
    ]
    non_negative = [
        "vendor_id",
        "passenger_count",
        "trip_distance",
        "rate_code_id",
        "pu_location_id",
        "do_location_id",
        "fare_amount",
        "extra_charge",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
        "congestion_surcharge",
        "airport_fee",
    ]
    if service == "green":
        not_null.append("trip_type")
        non_negative.append("trip_type")
    # Warning caps, inclusive.
    caps = [
        ("passenger_count", 10),
        ("trip_distance", 100),
        ("fare_amount", 500),
        ("mta_tax", 60),
        ("tolls_amount", 60),
        ("improvement_surcharge", 60),
        ("airport_fee", 150),
    ]
    checks = [Check("not_null", c) for c in not_null]
    checks += [Check("non_negative", c) for c in non_negative]
    checks += [Check("max_value", c, "warn", cap) for c, cap in caps]
    checks.append(Check("column_order", "pickup_datetime_utc", "error", "dropoff_datetime_utc"))
    for c in ("pickup_datetime_utc", "dropoff_datetime_utc"):
        checks.append(Check("max_timestamp", c, "error", CHECK_MAX_TIMESTAMP))
    for c in ("pickup_datetime_utc", "dropoff_datetime_utc"):
        checks.append(Check("min_timestamp", c, "error", CHECK_MIN_TIMESTAMP))
    return checks
