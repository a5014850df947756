"""rowflow: batch and streaming text/table jobs as Spark DataFrame plans.

Operators are plain ``DataFrame -> DataFrame`` functions (compose them with
``df.transform``); column helpers live in :mod:`rowflow.functions`; readers
and writers in :mod:`rowflow.sources`; ready-made jobs over the ride, text and
garden tables in :mod:`rowflow.plans`; continuous versions in
:mod:`rowflow.streaming`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
