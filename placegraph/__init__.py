"""placegraph: point-of-interest analytics on Spark.

Reads N-Triples and delimited POI sources, assembles POI rows, finds outliers,
measures category similarity, clusters POIs by category and by location, labels and
exports clusters, anonymises datasets and scores clusterings. Every operator is a lazy
DataFrame-to-DataFrame function; jobs in :mod:`placegraph.plans` chain them and write
results.
"""

from placegraph.vocab import Vocabulary, DEFAULT_VOCAB

__all__ = ["Vocabulary", "DEFAULT_VOCAB"]
