"""Text corpus preprocessing for language model training.

``url_filter``       point-in-time blocklist and allowlist filtering by page fetch time
``language``         compression-based language identification
``minhash``          near-duplicate document detection
``repeats``          repeated passage detection
``embedding_dedup``  near-duplicate embedding detection
``neighbours``       nearest-neighbour search
``perplexity``       scoring with a hierarchical Pitman-Yor language model
``mixing``           sampling sources to match target weights
``chat``             formatting conversations as training text with a loss mask
``bpe``              byte-level BPE encoding and decoding
``queries``          queries that run each step on a directory of tables

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
