"""Prepare tabular data and train binary classifiers, entirely in Spark.

Each package depends only on those listed before it.

``core``       session configuration, the shared scratch directory, small-file I/O
``functions``  column expressions: text, hashing and passenger features
``operators``  DataFrame operators: profiling, cleaning, splitting, encoding, merging and ROC
``sources``    CSV files and stored tables
``ml``         feature vectors, random forest training and tuning, and unfitted MLlib pipelines
``plans``      end-to-end jobs, from reading input files to writing predictions
``streaming``  the same processing for streaming data
``queries``    predefined reports and jobs over a directory of passenger tables
``llm``        optional: prepare language model training data from a raw text corpus
"""

__version__ = "0.2.0"
