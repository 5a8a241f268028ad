"""tabsift: classification of tabular data at scale on Spark.

The package reads labelled raw CSV lines and typed tables, cleans and
deduplicates them, encodes categories in first-seen order, makes keyed
reproducible splits, trains logistic-regression and random-forest models,
scores with saved models (including hard-majority-vote forests), and reports
quality figures as ordinary DataFrames.

Layout:
  sources/    readers for tables and raw CSV lines
  functions/  column expressions shared by all jobs
  operators/  DataFrame-in, DataFrame-out building blocks
  plans/      end-to-end jobs that take a folder of tables
  streaming/  Structured Streaming versions of the scoring and ingest jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
