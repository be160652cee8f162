"""shelfrank: recommendation data work on shop reviews, as Spark DataFrame jobs.

Ingest raw review and item-metadata lines, prune interactions to a k-core, assign dense ids,
split train/test by time, build item features, user histories and training examples, draw
negatives, retrieve by vector similarity, fit matrix factorisation and two-tower encoders, and
score recommendations offline (NDCG, recall, hit rate). Every operator takes and returns
DataFrames and gives the same answer under any partitioning.
"""

__version__ = "0.1.0"
