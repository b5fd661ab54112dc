"""reelstack: recommendation-data jobs on Spark.

From raw tables of ratings, movies, links, uploaded rating files, item vectors
and a landed text feed, reelstack builds labelled training samples with item
statistics and trailing user histories, encodes categorical and numeric
features, splits data by time, learns item and user embeddings from sequences
and graph walks, searches for similar items, fits and evaluates like/dislike
models, and counts words on a text stream.

Every operator is a DataFrame -> DataFrame function so the jobs compose and
Catalyst sees the whole plan.
"""

__version__ = "0.1.0"
