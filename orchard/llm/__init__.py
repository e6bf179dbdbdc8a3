"""Preparation of text corpora for language-model training.

Each module holds one operator (a DataFrame in, a DataFrame out) and, at its end, the job
that applies it to a folder of tables. Work is dealt out by Spark; Python runs only inside
tasks, on one Arrow batch at a time.

- ``html_text``        main text of web pages
- ``decontamination``  benchmark passages inside documents
- ``site_lines``       lines that a site repeats on many pages
- ``quality``          quality score by a factorisation machine
- ``fingerprints``     SimHash groups of near-equal documents
- ``toxicity``         toxicity score by a weighted lexicon
- ``pieces``           SentencePiece encoding and decoding
- ``vector_search``    exact top-k inner products
- ``token_files``      compressed files of token ids
- ``personal_data``    e-mail addresses, numbers and their like
- ``spelling``         spelling variants among words
- ``phrases``          phrases whose words belong together
- ``shards``           shards of equal bytes, tokens and rows
"""
