"""Jobs for the heart-risk study. Each takes a Spark session and a data directory.

Jobs that write results also take ``output_dir``, which defaults to a location under
``spark.checkpoint.dir``. Jobs expressible in plain SQL have a reference query in ``sql/<job>.sql``.
"""
