"""DataFrame -> DataFrame operators over feed records and the notice table."""
