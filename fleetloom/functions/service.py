"""Service types, which identify the timetable a trip runs on."""

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit

# Maps the stop feed's service codes to the labels stored in the tables.
SERVICE_LABELS = {"W": "Weekday", "S": "Saturday", "U": "Sunday"}


def is_service_code(code: Column) -> Column:
    """Return true if the code is exactly ``W``, ``S`` or ``U``; null for null input."""
    return code.isin(*SERVICE_LABELS)


def service_label(code: Column) -> Column:
    """Map a validated service code to its label."""
    labels = create_map(
        *(lit(text) for pair in SERVICE_LABELS.items() for text in pair)
    )
    return labels[code]


def is_service_type(label: Column) -> Column:
    """Return true if the label is null or one of the three valid service types."""
    return label.isNull() | label.isin(*SERVICE_LABELS.values())
