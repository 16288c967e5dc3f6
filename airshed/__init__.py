"""Air quality pipelines on Apache Spark: data lake, warehouse, station streams and forecasts."""

__version__ = "0.2.0"
