"""Preparing text for language-model training: filters, joins, mixing, output files."""
