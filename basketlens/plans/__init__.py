"""End-to-end jobs.

Every job takes ``(spark, data_dir)`` - the folder that holds ``order_lines``,
``products`` and ``feed_files`` as Parquet - reads what it needs and returns a
DataFrame.  Jobs that persist tables write below the shared checkpoint folder
(``spark.checkpoint.dir``) unless given an explicit output path.
"""
