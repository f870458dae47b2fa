"""Jobs that write or deliver reports, each with the signature ``job(spark, source, output, ...)``.

Each job reads back and returns the data it wrote. If ``output`` is omitted, it writes to a new
folder under ``spark.checkpoint.dir``. Every job is safe to rerun after an interruption.
"""
