"""Jobs: each reads the stored tables from a folder and returns a DataFrame.

Every job is a function ``job(spark, folder)``; the folder holds one parquet
file per table (``<folder>/<table>.parquet``). Jobs with parameters expose
them as keyword arguments with the engine defaults.
"""
