"""Preparing text for language-model training, on Spark.

Each module holds one operator over DataFrames of documents or web pages:

* ``extraction``    -- main text of web pages (conditional random field over blocks)
* ``curriculum``    -- mixing sources to target weights over the course of training
* ``archives``      -- web archives: writing them, and reading damaged ones back
* ``line_dedup``    -- removing lines that many documents share
* ``ngram_model``   -- scoring texts with a Kneser-Ney n-gram model of the corpus
* ``packing``       -- packing documents into fixed-length training sequences
* ``quality_rules`` -- learned decision lists over text statistics, as Spark expressions
* ``quality_model`` -- a quality classifier trained from overlapping heuristics
* ``near_copies``   -- groups of near copies by SimHash
* ``likeness``      -- document fingerprints whose agreement estimates similarity
* ``filter_audit``  -- what filters remove in every order, and their fair shares
* ``license_scan``  -- licence notices found by an exact set-similarity join
* ``whitening``     -- embeddings along their principal components, each with variance 1

``jobs`` has one ``(spark, tables_dir)`` function per named job.
"""
