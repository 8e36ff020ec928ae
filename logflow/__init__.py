"""logflow: route JSON log messages from broker topics into validated, date-partitioned tables.

The engine is data-driven: a route (topic, optional message type, case folding, typed fields) is a
row set of a small specification table, and one compiler turns every route into Spark `Column`
expressions. The same expressions serve batch backfills over archived messages and Structured
Streaming micro-batches.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
