"""Jobs: compositions of operators that read a folder of Parquet tables.

Every job takes ``(spark, root)``, where ``root`` holds one Parquet dataset
per table (``shop_events.parquet``, ``product_catalog.parquet``,
``brand_directory.parquet``, ``category_tree.parquet``), and returns a lazy
DataFrame. Jobs that persist a table write it below the shared folder named
by ``spark.checkpoint.dir`` and return the table as read back from storage.
"""
