"""Validation rules for raw events, as data.

A raw event is valid when its required fields are present, its time parses
and its type is one of the known event types, compared exactly (case and
spaces count). Nothing else is checked: empty strings, negative numbers and
far-future times pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five event types the shop emits.
EVENT_TYPES = ["page_view", "click", "add_to_cart", "purchase", "search"]

# Fields a raw event must carry (event_ts is the parsed `ts`).
REQUIRED_FIELDS = ["event_id", "user_id", "session_id", "page", "event_ts"]

# The single reason the dead-letter output records.
REJECT_REASON = "schema_or_null_violation"

# Defaults filled into valid events.
DEFAULT_AMOUNT = 0.0
DEFAULT_LATENCY_MS = 0
DEFAULT_DEVICE = "unknown"
DEFAULT_COUNTRY = "ZZ"


def is_valid(
    required: list[str] | None = None, event_types: list[str] | None = None
) -> Column:
    """Null-safe validity: true or false, never null.

    `isin` on a null type is null, so a plain `NOT valid` would lose events
    without a type; the coalesce makes valid and rejected rows a partition
    of the input.
    """
    required = REQUIRED_FIELDS if required is None else required
    event_types = EVENT_TYPES if event_types is None else event_types
    cond = F.col("event_type").isin(event_types)
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return F.coalesce(cond, F.lit(False))


def failure_conditions() -> dict[str, Column]:
    """Each validation condition, true when a parsed event fails it."""
    return {
        "missing_event_id": F.col("event_id").isNull(),
        "missing_user_id": F.col("user_id").isNull(),
        "missing_session_id": F.col("session_id").isNull(),
        "missing_page": F.col("page").isNull(),
        "bad_event_type": ~F.coalesce(F.col("event_type").isin(EVENT_TYPES), F.lit(False)),
        "bad_timestamp": F.col("event_ts").isNull(),
    }


def is_json_object(raw_json: Column) -> Column:
    """True when the payload text is a JSON object.

    `schema_of_json`-free check: a permissive parse into a one-field map
    yields null for null, empty, truncated or non-object payloads.
    """
    return F.from_json(raw_json, "map<string,string>").isNotNull()
