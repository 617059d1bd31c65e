"""Predefined jobs and reports over a folder of archived extracts.

Each function takes ``(spark, folder)`` and returns a DataFrame. Jobs that publish tables write them
to a new warehouse in the cluster's shared scratch directory and query the written tables.
"""
