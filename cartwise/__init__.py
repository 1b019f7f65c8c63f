"""cartwise: a Spark-native grocery recommendation and retail analytics library.

From an interaction log and a product export it cleans and profiles the data,
builds time-of-day, seasonal, shelf-life and TF-IDF features, filters products
against diet and allergen rules, ranks diverse recommendations for guests,
browsers and returning buyers (in batch or with Structured Streaming) and
evaluates those rankings with standard offline metrics.

Every operator is a function from DataFrames to DataFrames built on Spark's
own expressions, so Catalyst can prune, push down and plan the whole job.
"""

__version__ = "0.3.0"
