"""Preparing text corpora for language-model training: filtering, deduplication, search,
tokenization and packing, each as a Spark job over whole tables."""
