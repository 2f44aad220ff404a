"""Text corpus preparation for language model training.

Operators by purpose:

* Text extraction: ``html_extraction``.
* Quality scoring: ``quality_rules``, ``quality_classifier`` and ``language_model``.
* Near-duplicate removal: ``simhash`` and ``embedding_dedup``.
* Clustering: ``spelling`` for words and ``centroids`` for vectors.
* Tokenization: ``token_counts``, ``word_bpe`` and ``token_files``.
* Sequence packing: ``packing`` and ``cutting_stock``.

``queries`` applies each operator to a directory of tables. ``arrays`` contains the data structures
used inside tasks, and ``tasks`` and ``grouping`` contain the Spark steps shared by the operators.
Nothing else in the library depends on this package.
"""
