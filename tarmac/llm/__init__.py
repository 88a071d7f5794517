"""Preparing text corpora for language-model training: quality, duplicates,
benchmark leaks, personal data, licences, source mixing, chat formatting and
token files, each as one Spark job."""
