"""Sales-trend and transaction-fraud analytics on Apache Spark.

Package layers, from lowest to highest:

``functions``  column expressions: money, rates, times, geography, formatting, CSV fields
``sources``    schemas, readers, writers and incrementally maintained tables
``operators``  DataFrame-to-DataFrame transformations
``models``     scoring, segmentation and forecasting models
``plans``      batch jobs that read input paths and write output paths
``streaming``  jobs that update their outputs incrementally as files arrive
``queries``    named queries over a directory of tables
"""
