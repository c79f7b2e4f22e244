"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
stored tables.  Nothing else in the library imports this package.

* ``html_text``    - main text of web pages by composite text density
* ``vector_links`` - near-duplicate embeddings by Euclidean hashing
* ``shards``       - placement of rows in a weighted region/rack/shard tree
* ``text_links``   - near-duplicate texts by a chosen-path Jaccard join
* ``quality``      - quality scores from boosted trees over text statistics
* ``katz``         - back-off language model and text probabilities
* ``nearest``      - exact nearest binary codes by multi-index hashing
* ``negatives``    - hard negatives by inner product over a cover tree
* ``mixing``       - source mixing by hierarchical token budgets
* ``pieces``       - SentencePiece encoding and decoding
* ``manifest``     - Merkle tree over a dataset and proofs of single rows
* ``repeats``      - long passages repeated between documents
* ``privacy``      - personal data and the terms that give it away
"""
