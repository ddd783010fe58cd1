"""Writers for external stores.

Each sink has two halves: a DataFrame transform that computes the mutations
(in :mod:`riverbed.operators`), and a thin per-partition writer here that
sends them through a client made by a caller-supplied factory. The factory is
called on the executor, once per partition, so connections are never
shipped from the driver; no rows pass through the driver.
"""
