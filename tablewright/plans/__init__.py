"""Ready-made jobs over the ledger warehouse tables and the shared order tables.

Each job takes a session and the folder holding the input tables and returns
a DataFrame; jobs that build relations create them in a schema of their own.
"""
