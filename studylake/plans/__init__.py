"""Ready-to-run jobs over a folder of tables in the exchange format.

Every function takes ``(spark, folder)`` and returns a DataFrame. The input folder is never
modified. Jobs that write tables seed them from the folder, write under ``spark.checkpoint.dir`` and
return the output, so a delivery or a load can be tested without affecting a production lake.
"""
