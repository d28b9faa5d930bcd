"""Job entry points. Each has the signature ``job(spark, input_dir, ...)`` and returns a DataFrame.

Jobs that write output also accept ``output_dir``. If it is omitted, they write to a new directory under
``spark.checkpoint.dir``.
"""
