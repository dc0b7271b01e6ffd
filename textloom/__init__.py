"""textloom: TF-IDF indexing, word co-occurrence, directed cycles and set
similarity joins as Spark DataFrame jobs.

Subpackages:

* :mod:`textloom.sources` reads and writes line-oriented text and parses raw
  line tables (documents, edge lists, posting files);
* :mod:`textloom.functions` holds the column expressions (tokenizers, strict
  number parsing, exact threshold arithmetic);
* :mod:`textloom.operators` holds the DataFrame operators;
* :mod:`textloom.plans` composes them into whole jobs and incremental updates;
* :mod:`textloom.streaming` keeps results current over arriving data.
"""

__version__ = "0.1.0"
