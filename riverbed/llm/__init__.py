"""Operators for preparing language-model training corpora.

Every operator takes a DataFrame with at least ``doc_id`` (long) and ``text``
and does its work inside Spark tasks; nothing that grows with the corpus
passes through the driver. The numeric kernels work on whole Arrow batches
with numpy.
"""
