"""DataFrame-to-DataFrame building blocks.

* :mod:`~linkgraph.operators.pages` - validation, flattening, newest version per page.
* :mod:`~linkgraph.operators.links` - link sets, edges, counts, tokens.
* :mod:`~linkgraph.operators.degrees` - incoming degrees and graph views.
* :mod:`~linkgraph.operators.reports` - dashboard histograms, top-k, searches.
* :mod:`~linkgraph.operators.history` - revision histories and link lifetimes.
* :mod:`~linkgraph.operators.harvest` - shard manifests from HTML listings.
* :mod:`~linkgraph.operators.sketches` - bounded-memory estimates.
* :mod:`~linkgraph.operators.graph` - iterative graph algorithms.
"""
