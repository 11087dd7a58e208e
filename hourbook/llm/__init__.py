"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, null text is
treated as empty, rows with a null id are dropped, and other columns are ignored regardless of their
names. Texts are always processed in full, so each task needs enough memory for the longest one.

Spark handles partitioning, shuffles and joins; within a task, NumPy processes Arrow batches of
bounded size. No other part of hourbook depends on this package.
"""
