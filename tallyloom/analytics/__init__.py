"""On-demand reports. Each takes a SparkSession and the directory containing the tables.

Unless stated otherwise, reports only include order fact rows that match all three dimensions.
"""
