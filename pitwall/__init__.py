"""pitwall: race-results analytics on Apache Spark.

Loads a motor-racing results star schema, timing data and stored raw
documents; cleans, joins and profiles them; derives point-in-time form
features; trains and evaluates Spark ML models; and ranks whole fields for
future-race scenarios. Every job is a DataFrame plan that Spark distributes.
"""

__version__ = "0.4.0"
