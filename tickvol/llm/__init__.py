"""Operators that prepare text corpora for language model training.

Nothing else in the library depends on this package. Its operators share these conventions:

* Null text is treated as empty, and text is never truncated.
* A word is a run of characters other than space, tab and the ASCII line and page breaks.
* IDs are integers. Rows with the same ID and text are duplicates of one document.
* Unused columns pass through. An added column overwrites any existing column of the same name.
* Intermediate tables are stored under ``spark.checkpoint.dir``, so they survive executor loss.
"""
