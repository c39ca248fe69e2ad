"""Operators that turn a raw text corpus into training data.

Each module holds one operator and works on plain DataFrames, so it can be
used alone; ``corpus_pipeline.py`` at the top of the repository chains five of
them.  Nothing else in the library imports this subpackage.

* ``mixing``: mix sources to target weights by weighted fair queueing.
* ``spotsigs``: document fingerprints from common-word anchors.
* ``chat``: rebuild conversations from event logs and render them for training.
* ``vectors``: near-duplicate embeddings by quantised tile products.
* ``quality``: quality scores from supervised subword embeddings.
* ``passages``: removal of passages that repeat across documents.
* ``warc``: indexed web archives, written and read by byte range.
* ``packing``: documents packed into fixed-length token sequences.
* ``personal_data``: personal data found by weak supervision, and masked.
* ``near_copies``: near-duplicate documents by weighted MinHash.
* ``periods``: stretches of text that repeat with a period, found and collapsed.
* ``urls``: URL filters by rules and a character language model.
* ``merkle``: a hash tree over all documents, with a proof for each.
"""
