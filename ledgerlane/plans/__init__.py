"""Whole jobs over the stored tables or real directories.

Each job takes a Spark session and the folder of stored tables (or real
directories and a ledger) and returns a DataFrame; side effects (ledger
appends, moves, Parquet writes) happen inside the job, in a safe order.
"""
