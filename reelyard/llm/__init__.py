"""Preparing text for language-model training: filtering, de-duplication, mixing, scoring,
token files, packing, licence scans and vector search, each as Spark jobs over whole tables.
"""
