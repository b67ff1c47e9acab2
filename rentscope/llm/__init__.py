"""Operators that prepare large text collections for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame:

* ``quality``        robust outlier rejection on per-document statistics
* ``secrets``        credentials by pattern and by randomness tests
* ``near_dup``       near-duplicate groups by MinHash and exact confirmation
* ``language``       language identification by cross-parsing
* ``repeats``        removal of long passages that occur more than once
* ``token_store``    compact storage of token ids
* ``licenses``       license notices by diagonal voting
* ``packing``        length buckets and token-budget batches
* ``contamination``  overlap with benchmark texts
* ``token_count``    exact token counts by a compiled transducer

``queries`` applies them to the tables of a data folder.  Documents are rows
``(doc_id, text, ...)``; a null text counts as empty and further columns are
ignored unless an operator says otherwise.
"""
