"""Composable DataFrame operators of the case KPI job."""
