"""opskpi: support-case operations KPIs on Spark.

The package checks that daily case and roster deliveries are ready, cleans the case
extract, enriches it with agent and effective-dated SLA thresholds, computes the site,
agent and segment KPIs with status bands and alerts, validates the outputs and decides
whether a run may be published. Every step is a DataFrame transformation.
"""

__version__ = "0.1.0"
