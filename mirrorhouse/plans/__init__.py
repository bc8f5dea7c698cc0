"""Batch jobs that compose sources and operators, publish their results and are safe to rerun."""
