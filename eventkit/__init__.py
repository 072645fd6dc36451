"""Event analytics on Spark: windows, joins, keyed running state, late-data audits and
topic pipelines for shop, game-server and request-log events, as plain DataFrame functions."""

__version__ = "0.1.0"
