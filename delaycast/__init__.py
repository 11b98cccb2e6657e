"""Closed-loop shipment-delay analytics on Spark.

The package cleans raw delivery history, trains and evaluates the delay
models, ranks mitigation actions for every shipment under its budget, keeps a
ledger of shipments, decisions and outcomes, reports KPIs and decides when to
retrain.  Every operator is a ``DataFrame -> DataFrame`` function; the jobs in
:mod:`delaycast.plans` wire them to tables stored in a folder.
"""

__all__ = ["config", "schemas"]
