"""End-to-end jobs and named queries.

Each public function takes ``(spark, root)`` — a session and the folder holding the input
tables — plus keyword settings, and returns a lazy DataFrame. Jobs that load a store table
also have a ``run_*`` form that writes the result through the sinks in ``vitrine.sources``.
"""
