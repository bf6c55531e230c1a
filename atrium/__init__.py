"""Shopping-centre analytics on Apache Spark.

Each domain package (``plans``, ``quality``, ``stores``, ``malls``, ``series``, ``network``,
``mix``, ``models``, ``streaming``) provides DataFrame transformations and a ``jobs`` module that
runs them on a data directory as ``job(spark, data_dir)``.
"""
