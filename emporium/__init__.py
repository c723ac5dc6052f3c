"""Spark jobs for a marketplace's order data.

The package loads the marketplace's reference tables and order files, ingests
the order message stream, refines everything through bronze, silver and gold
layers into a star schema, answers dashboard questions from that schema and
runs forecasting, segmentation and anomaly detection as Spark jobs.

Layout:

* ``sources``   - table specs, readers and writers (Parquet, CSV, message streams)
* ``functions`` - column expressions (null tokens, casts, timestamp layouts, calendar)
* ``operators`` - reusable DataFrame -> DataFrame building blocks
* ``plans``     - the batch jobs: warehouse, dashboards, features, ML, extracts
* ``streaming`` - Structured Streaming ingest into bronze and the operational store
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
