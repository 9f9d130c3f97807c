"""Runnable jobs: each takes ``(spark, tables_dir, **params)`` and returns a DataFrame.

``tables_dir`` is the folder holding the raw tables (``order_feed.parquet``,
``catalog_cards.parquet``, ...). Jobs that store tables write them under a fresh
folder inside the cluster's shared checkpoint folder unless a ``lake_root`` is
given, and return what they stored, read back.
"""
