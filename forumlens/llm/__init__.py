"""Operations on training-text corpora: filtering, deduplication, tokenising, packing and sharding.

Every module holds one operation as functions over DataFrames, with a thin query that applies it to
the tables of a data folder.  Texts are processed whole, inside Spark tasks, in slices of bounded size.
"""
