"""Runnable jobs over a folder of input tables: reports, exports, loads, incremental runs."""
