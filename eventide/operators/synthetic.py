"""Synthetic raw events for load tests and demos, generated by Spark.

Every draw is a hash of (seed, event number, field), so the same numbers
give the same events on any cluster and at any partition count, and the
generator scales out with `spark.range` or a rate stream. Sessions are
stateless: about 30% of events open a new session and the rest reuse one of
the 200 newest, found by stepping back a hashed distance from the newest.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import json_codec
from eventide.functions.schemas import RAW_EVENT

# Event types and their shares of generated traffic.
EVENT_WEIGHTS = [
    ("page_view", 0.55),
    ("click", 0.25),
    ("add_to_cart", 0.12),
    ("purchase", 0.05),
    ("search", 0.03),
]

# The shop's pages, in order; cart adds land on the three product pages.
PAGES = [
    "/",
    "/products",
    "/products/headphones",
    "/products/laptop",
    "/products/keyboard",
    "/cart",
    "/checkout",
    "/search",
    "/account",
    "/help",
]
PRODUCT_PAGES = ["/products/headphones", "/products/laptop", "/products/keyboard"]
# Referrers: any page, two search engines, or none.
REFERRERS = PAGES + ["https://google.com", "https://bing.com", ""]
# Per-session attributes.
DEVICES = ["desktop", "mobile", "tablet"]
COUNTRIES = ["GB", "US", "DE", "FR", "IE", "NL", "CA", "AU"]
UTM_SOURCES = ["google", "bing", "newsletter", "direct", "twitter", "affiliate"]
# Session ids: "sess_" and ten characters of this alphabet.
SESSION_ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789"

NEW_SESSION_SHARE = 0.3
SESSION_POOL = 200
# Faults, one exclusive draw per event: missing type, null user, bad time.
FAULTS = [("no_event_type", 0.02), ("null_user_id", 0.015), ("bad_ts", 0.01)]
LATENCY_MEAN, LATENCY_SD, LATENCY_MIN = 120.0, 40.0, 10
AMOUNT_MIN, AMOUNT_MAX = 19.00, 499.00

_MANTISSA = (1 << 53) - 1


def draw(seed: int, number: Column, field: str) -> Column:
    """A uniform double in [0, 1) from (seed, number, field)."""
    bits = F.xxhash64(F.lit(seed), number, F.lit(field))
    return (bits.bitwiseAND(F.lit(_MANTISSA))).cast("double") / float(1 << 53)


def _pick(values: list[str], u: Column) -> Column:
    index = F.least(F.floor(u * len(values)), F.lit(len(values) - 1)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def _weighted(weights: list[tuple[str, float]], u: Column) -> Column:
    out = None
    edge = 0.0
    for value, weight in weights:
        edge += weight
        out = F.when(u < edge, F.lit(value)) if out is None else out.when(u < edge, F.lit(value))
    return out.otherwise(F.lit(weights[-1][0]))


def assign_sessions(
    numbers: DataFrame, seed: int, reuse: float = 1 - NEW_SESSION_SHARE, pool: int = SESSION_POOL
) -> DataFrame:
    """Add a session number and its fixed attributes to each event number.

    The newest session at event i is floor((1 - reuse) * i); a reusing event
    steps back a hashed distance below min(pool, newest + 1).
    """
    n = F.col("n")
    newest = F.floor(F.lit(1 - reuse) * n).cast("long")
    span = F.least(F.lit(pool).cast("long"), newest + 1)
    back = F.floor(draw(seed, n, "session_back") * span).cast("long")
    session = F.when(draw(seed, n, "session_reuse") < reuse, newest - back).otherwise(newest)
    s = F.col("_session")
    width = len(SESSION_ALPHABET)
    chars = [
        F.substring(F.lit(SESSION_ALPHABET), (F.floor(draw(seed, s, f"sid{k}") * width) + 1).cast("int"), 1)
        for k in range(10)
    ]
    user_number = (F.floor(draw(seed, s, "user") * 9000) + 1000).cast("long")
    return numbers.withColumn("_session", session).withColumns(
        {
            "session_id": F.concat(F.lit("sess_"), *chars),
            "user_id": F.concat(F.lit("user_"), user_number.cast("string")),
            "device": _pick(DEVICES, draw(seed, s, "device")),
            "country": _pick(COUNTRIES, draw(seed, s, "country")),
            "utm_source": _pick(UTM_SOURCES, draw(seed, s, "utm")),
        }
    )


def generate_events(
    numbers: DataFrame, seed: int = 42, events_per_sec: float = 20.0, start: datetime | None = None
) -> DataFrame:
    """Event numbers (column `n`) → raw events with the shop's distributions.

    Event n happens at `start + n / events_per_sec`; its type is weighted,
    its page depends on the type, latency is a clamped normal and only
    purchases carry an amount (two places).
    """
    start = start or datetime(2026, 3, 2, tzinfo=timezone.utc)
    n = F.col("n")
    with_sessions = assign_sessions(numbers, seed)
    event_type = _weighted(EVENT_WEIGHTS, draw(seed, n, "type"))
    page = (
        F.when(event_type == "purchase", F.lit("/checkout"))
        .when(event_type == "add_to_cart", _pick(PRODUCT_PAGES, draw(seed, n, "product")))
        .otherwise(_pick(PAGES, draw(seed, n, "page")))
    )
    # Box-Muller: a standard normal from two uniforms.
    u1 = F.greatest(draw(seed, n, "lat1"), F.lit(1e-12))
    normal = F.sqrt(-2 * F.log(u1)) * F.cos(2 * F.pi() * draw(seed, n, "lat2"))
    latency = F.greatest(F.floor(F.lit(LATENCY_MEAN) + F.lit(LATENCY_SD) * normal).cast("int"), F.lit(LATENCY_MIN))
    cents = F.floor(draw(seed, n, "amount") * ((AMOUNT_MAX - AMOUNT_MIN) * 100 + 1))
    amount = F.when(event_type == "purchase", (F.lit(AMOUNT_MIN * 100) + cents) / 100.0).otherwise(F.lit(0.0))
    micros = F.lit(int(start.timestamp() * 1_000_000)) + (n * F.lit(1_000_000 / events_per_sec)).cast("long")
    ts = F.concat(F.date_format(F.timestamp_micros(micros), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
    uuid = F.md5(F.concat_ws(":", F.lit(seed), n.cast("string"), F.lit("event_id")))
    event_id = F.concat_ws(
        "-", F.substring(uuid, 1, 8), F.substring(uuid, 9, 4), F.substring(uuid, 13, 4),
        F.substring(uuid, 17, 4), F.substring(uuid, 21, 12),
    )
    return with_sessions.select(
        "n",
        event_id.alias("event_id"),
        event_type.alias("event_type"),
        ts.alias("ts"),
        "user_id",
        "session_id",
        page.alias("page"),
        _pick(REFERRERS, draw(seed, n, "referrer")).alias("referrer"),
        "device",
        "country",
        "utm_source",
        latency.alias("latency_ms"),
        amount.alias("amount"),
    )


def inject_faults(raw: DataFrame, seed: int = 42) -> DataFrame:
    """One exclusive draw per event: drop its type, null its user, or break its time."""
    u = draw(seed, F.col("n"), "fault")
    edges, edge = [], 0.0
    for name, share in FAULTS:
        edge += share
        edges.append((name, edge))
    lo = [0.0] + [e for _, e in edges[:-1]]
    bands = {name: (u >= a) & (u < b) for (name, b), a in zip(edges, lo)}
    return raw.withColumns(
        {
            "event_type": F.when(bands["no_event_type"], F.lit(None)).otherwise(F.col("event_type")),
            "user_id": F.when(bands["null_user_id"], F.lit(None)).otherwise(F.col("user_id")),
            "ts": F.when(bands["bad_ts"], F.lit("not-a-timestamp")).otherwise(F.col("ts")),
        }
    )


def encode_raw(raw: DataFrame) -> DataFrame:
    """Raw events → topic messages keyed by session id (`unknown` if missing)."""
    key = F.coalesce(F.nullif(F.col("session_id"), F.lit("")), F.lit("unknown"))
    fields = [f.name for f in RAW_EVENT.fields]
    return raw.select(key.alias("key"), json_codec.encode_object(fields).alias("value"))


def generate_raw_messages(spark: SparkSession, count: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """`count` raw topic messages, generated across the cluster."""
    numbers = spark.range(0, count, numPartitions=partitions).withColumnRenamed("id", "n")
    return encode_raw(inject_faults(generate_events(numbers, seed), seed))


def generate_raw_stream(spark: SparkSession, rows_per_second: int = 20, seed: int = 42) -> DataFrame:
    """An endless stream of raw topic messages from Spark's rate source."""
    numbers = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return encode_raw(inject_faults(generate_events(numbers.select(F.col("value").alias("n")), seed), seed))
