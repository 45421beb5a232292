"""Runnable jobs. Each reads the extract or stored tables, writes its result and returns reports.

Every job is idempotent and can be rerun after an interruption without losing or duplicating rows.
"""
