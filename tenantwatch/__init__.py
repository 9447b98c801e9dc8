"""tenantwatch: a Spark-native pipeline for city housing-complaint data.

It lands daily feeds, cleans and classifies service requests, confirms them
against housing-department problems, enriches them with tax-lot and
affordable-housing data, computes per-borough indicators and publishes
Bronze, Silver and Gold Parquet layers that Spark SQL can query.
"""

__version__ = "0.1.0"
