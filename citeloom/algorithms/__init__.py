"""Whole-graph algorithms, implemented as joins and aggregations.

Iterative algorithms checkpoint their state to the shared directory, so losing an executor only
requires recomputing a few steps. Between steps, only counts and sums are collected to the driver.
"""
