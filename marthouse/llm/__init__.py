"""Corpus preparation for language-model training: deduplication, quality and language models,
decontamination, licence notices, chat formatting and source mixing.

Every operator takes and returns DataFrames.  Spark partitions and shuffles the work; numpy runs
inside tasks where a text has to be read byte by byte.  The ``*_job`` functions read the tables of a
folder and apply one operator with production parameters.
"""
