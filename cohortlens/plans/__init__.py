"""Ready-made jobs over a folder of stored tables.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame; the folder
holds one ``<table>.parquet`` per table.
"""
