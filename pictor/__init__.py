"""pictor: Spark jobs that prepare, audit, score and evaluate labelled image datasets.

The library is a set of plain functions from DataFrames to DataFrames:

- ``pictor.functions``: Column expressions (path normalisation, softmax and losses on
  logit arrays, keyed random draws).
- ``pictor.sources``: readers, cleaners and writers for manifests, image files, model
  scores, training history and checkpoints.
- ``pictor.operators``: the dataset jobs themselves (duplicate audits, stratified
  splits, metrics, ensembling, history analysis, image transforms, head training).
- ``pictor.plans``: one function per named query, taking ``(spark, tables_dir)``.
- ``pictor.streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
