"""contrail: aircraft position analytics on Apache Spark.

Position reports (state vectors) land as JSON feed bodies, are parsed into a
bronze table, cleaned and segmented into flights, matched to their nearest
airports, scanned for anomalies and rolled up into airport, carrier and
airspace-congestion tables with trend marts and data-quality checks.

Every operator is a plain ``DataFrame -> DataFrame`` function made of built-in
Spark expressions, so Catalyst plans and optimises the whole pipeline.
"""

__version__ = "0.1.0"
