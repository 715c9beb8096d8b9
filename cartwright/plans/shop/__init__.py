"""Abandoned-cart analytics for a web shop. The feeds contain only abandoned carts.

Each job takes a SparkSession and the raw feed directory. Jobs that write output also take a
`Lakehouse`. Shared transforms expect DataFrames with the feeds' normalized (`plain`) column names.
"""
