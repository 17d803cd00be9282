"""Reusable DataFrame operators built from Spark built-ins.

Each operator takes DataFrames and column names and returns a DataFrame; none
collects data to the driver.  They are written so that one hot key (a vehicle
holding a large share of all rows) is split across tasks rather than landing in
a single one.
"""
