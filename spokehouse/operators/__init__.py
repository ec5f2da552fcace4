"""Generic DataFrame operators that Spark lacks, or whose naive implementation fails on skewed keys.

These operators are independent of the trip and station models.
"""
