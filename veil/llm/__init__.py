"""Preparing text corpora for language-model training: filters, joins and packing on Spark."""
