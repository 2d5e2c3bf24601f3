"""coldtrace: cold-chain freight analytics on Spark.

Turns raw logger readings, shipments, legs and lifecycle events into a
checked star schema: readings are deduplicated, converted to Celsius and
screened for miscalibrated loggers; each shipment leg is scored for time
outside its safe temperature range, spoilage risk and estimated emissions.
Data-quality checks and route, carrier and product reports are ordinary
DataFrame jobs over the same tables.
"""

__version__ = "0.1.0"
