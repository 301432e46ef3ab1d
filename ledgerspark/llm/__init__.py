"""Preparing text corpora for language-model training: filters, scans, joins and mixing."""
