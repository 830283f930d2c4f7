"""orderlake: online-store order analytics on Spark.

Orders arrive as JSON messages on a topic. orderlake decodes and validates
them, keeps a first-arrival order fact table and a running daily sales
rollup, and answers sales, product, customer, cohort and basket questions
over the stored facts, plus a dashboard snapshot of headline figures.

Every operator takes and returns DataFrames; reading and writing live in
``orderlake.sources``; ``orderlake.jobs`` binds operators to a folder of
tables for scheduled runs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
