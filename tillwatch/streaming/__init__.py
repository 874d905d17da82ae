"""Streaming jobs that update their outputs as Parquet files arrive in a folder.

Late rows are never dropped, and a restarted job resumes where it left off without losing or
double-counting rows. On termination, every job returns a DataFrame that reads its output.

Daily aggregates use Spark's state store. State that grows with the number of transactions or
depends on their order is kept in the tables of :mod:`tillwatch.sources.stored`, where the batch
operators can split skewed keys and only changed rows are written.
"""
