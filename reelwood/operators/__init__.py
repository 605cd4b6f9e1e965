"""DataFrame transformations composed by the jobs in ``plans`` and ``streaming``."""
