"""Preparing training text on Spark: language, toxicity and quality scores,
deduplication, benchmark decontamination, source mixing, token files and chat
formatting. Each module holds one operator; ``corpus_pipeline.py`` chains five
of them over a documents table."""
