"""Spark jobs that audit Brazilian electronic invoices (NF-e 4.00).

The package loads invoice XML from a landing folder into keyed stores,
recomputes ICMS, PIS and COFINS on every item, flags declared amounts that
disagree with the recomputation and builds the audit marts: suppliers,
months, operation codes (CFOP) and a prioritised alert queue.  Every step is
a DataFrame transformation, so the same code runs on a laptop and on a
cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
