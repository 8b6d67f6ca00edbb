"""tagscope: Spark jobs that load, profile and mine a question-and-tag archive.

Subpackages:

* ``tagscope.sources``   - reading raw tables, writing result tables
* ``tagscope.functions`` - column expressions: calendar parts, numbers, tokens
* ``tagscope.operators`` - DataFrame operators: typing, profiles, rankings,
  word counts, keyword trends, tag analyses, embeddings, neighbours, sketches
* ``tagscope.plans``     - ready-made jobs over an archive folder, ad-hoc SQL
  and the end-to-end study
* ``tagscope.streaming`` - incremental loading and running counts
"""

__version__ = "0.1.0"
