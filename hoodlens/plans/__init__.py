"""Jobs: operators wired to sources and sinks.

``hoodlens.plans.nightly`` computes and publishes the four nightly outputs;
``hoodlens.plans.jobs`` runs each report over a folder of landed tables.
"""
