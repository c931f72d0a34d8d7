"""DataFrame -> DataFrame operators composed by the jobs in ``inkflow.plans``."""
