"""Entry points for running each job and report against a directory of tables.

Each plan is a function of `(spark, data_dir)` that returns a DataFrame. `data_dir` holds exported
tables; plans that only read the event log and window tables also accept the root of a live store.
Plans that write tables take an `output` directory, which defaults to scratch space that lasts for
the duration of the Spark session.
"""
