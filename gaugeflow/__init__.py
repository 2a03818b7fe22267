"""gaugeflow: sensor telemetry ingest, device catalog upkeep and threshold alerting on Spark.

The package turns landed JSON device messages into readings, gateway logs, rejects and a
self-maintaining device catalog, reports the latest value per sensor type, manages alert rules
and subscribers as tables, and evaluates those rules live or over history.

Layout:
    functions/  Column expressions (decoding, numbers, device times, text).
    sources/    Table schemas, readers, and the versioned table store that jobs write.
    operators/  DataFrame -> DataFrame transforms, shared by batch and streaming.
    plans/      Query and job entry points taking (spark, tables_root).
    streaming/  Structured Streaming jobs: continuous ingest, live alerting, running state.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
