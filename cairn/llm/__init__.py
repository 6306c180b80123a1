"""Preparation of language-model training text.

Each module holds one operator on DataFrames and the job that applies it to the
``documents``, ``embeddings`` or ``conversations`` table:

* ``language``   - language identification, family first, then pairwise classifiers
* ``digests``    - exact duplicates through a persistent index of digests
* ``lines``      - lines that other documents hold already
* ``passages``   - long passages that occur more than once, found by suffix arrays
* ``similar``    - documents whose word shingles overlap almost completely
* ``repetition`` - quality rules on repetition inside a document
* ``periods``    - stretches that repeat the same few words, found and cut to one turn
* ``ngrams``     - an n-gram language model kept in a Bloom filter
* ``mixing``     - mixing of sources to target weights
* ``pieces``     - encoding to and decoding from a SentencePiece vocabulary
* ``whitening``  - embeddings along their principal components, with unit variance
* ``products``   - exact search for the largest inner products
* ``chat``       - reply trees formatted as conversations

``words``, ``vectors``, ``parts`` and ``storage`` hold what they share.
"""
