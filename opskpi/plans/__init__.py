"""Composite dataflows built from the operators: cleaning, enrichment, KPIs, alerts, runs."""
