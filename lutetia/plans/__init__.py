"""Runnable jobs over a folder of input tables, and reports that combine operators."""
