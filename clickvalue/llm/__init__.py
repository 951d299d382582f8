"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column:

- filtering: ``quality_rules``, ``quality_ranking``, ``toxicity``, ``license_scan``,
  ``decontamination``
- deduplication: ``jaccard_join``, ``line_dedup``, ``substring_dedup``
- dataset assembly: ``token_counts``, ``token_alignment``, ``mixing``, ``sharding``

``queries`` runs each of them on a data directory. ``conversation_repair`` takes a table of turns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
