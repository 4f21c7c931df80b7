"""tripmart: a Spark-native warehouse and analytics library for taxi-trip deliveries.

Monthly trip files arrive per fleet; tripmart loads them idempotently into a raw
table, stages both fleets onto one schema, applies quality rules with an audit
trail, builds a deduplicated star schema with daily and hourly marts, and runs
the demand, revenue, tipping and anomaly analyses, data checks and MLlib models
on top, all as DataFrame operators.
"""

__version__ = "0.1.0"
