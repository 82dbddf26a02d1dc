"""Text corpus preparation for language-model training.

==================  ===========================================================================
``quality``         positive-unlabelled quality classifier
``warc``            WARC archives stored as a table of chunks
``url_filter``      URL filtering with host and path rules and a path template tree
``mixing``          source mixing to target weights
``simhash``         near-duplicate text detection with SimHash and vantage-point trees
``token_store``     token id storage in wavelet-matrix shards
``packing``         best-fit packing into training sequences
``embedding_dedup`` near-duplicate embedding detection with tiles in principal-axis order
``neighbours``      nearest-neighbour search with a small-world graph per shard
``licences``        licence text and notice detection by canonical digest
``jobs``            jobs that apply each of the above to the corpus tables
==================  ===========================================================================

The rest of the library does not depend on this package.
"""
