"""Spark jobs for a web shop's click events.

Raw JSON events from a topic are validated and normalised (bad records go to
a dead-letter output), served one row per event id, aggregated into
watermarked 1-minute page, funnel and device-by-country metrics, and
reported on: see `eventide.plans` for the named jobs and
`eventide.streaming` for the long-running streaming jobs.
"""

__version__ = "0.1.0"
