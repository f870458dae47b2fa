"""Report definitions. Each is a function ``report(spark, source, ...)`` that returns a DataFrame.

``staff`` and ``pay`` hold the business definitions shared across reports. Jobs that write or
deliver a report are in ``crewledger.jobs``.
"""
