"""Label lookups for taxi meter codes, and passenger count validation."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

UNKNOWN = "Unknown"

# Code-to-label mappings from the trip record data dictionary.
FLAG_LABELS = {"Y": "Yes", "y": "Yes", "N": "No", "n": "No"}
RATE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
PAYMENT_LABELS = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute"}
TRIP_TYPE_LABELS = {1: "Street-hail", 2: "Dispatch"}

STANDARD_RATE = RATE_LABELS[1]
CARD, CASH = PAYMENT_LABELS[1], PAYMENT_LABELS[2]
CARD_AND_CASH_CODES = [1, 2]

PASSENGER_STATUSES = ("valid", "missing", "invalid", "zero_reported", "out_of_range")
MAX_PASSENGERS = 6


def decode(code: Column, labels: dict) -> Column:
    """Map a code to its label. Null, NaN, fractional and unrecognized codes map to Unknown."""
    return coalesce(
        *(when(code == value, label) for value, label in labels.items()), lit(UNKNOWN)
    )


def round_to_integer(number: Column) -> Column:
    """Round half away from zero. Return null for NaN and values outside the bigint range."""
    # Truncating twice the fractional part gives the adjustment. Spark's `round` converts via a decimal string.
    truncated = number.cast("bigint")
    return when(
        (number >= -(2.0**63)) & (number < 2.0**63),
        truncated + (2 * (number - truncated)).cast("bigint"),
    )


def passenger_count(typed: Column) -> Column:
    count = round_to_integer(typed)
    return when(count > 0, count)


def passenger_status(typed: Column) -> Column:
    count = round_to_integer(typed)
    return (
        when(count.between(1, MAX_PASSENGERS), "valid")
        .when(count == 0, "zero_reported")
        .when(count.isNotNull(), "out_of_range")
        .when(typed.isNotNull(), "invalid")
        .otherwise("missing")
    )
