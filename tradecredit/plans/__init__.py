"""Pipelines that compose the operators, from the raw extract to the monitoring panel."""
