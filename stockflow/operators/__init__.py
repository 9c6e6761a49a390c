"""DataFrame -> DataFrame operators, grouped by subject.

silver and gold build the layers; delivery, inventory, production and causes
answer questions over the daily table; quality profiles the raw feeds;
distributions bins values; matrix shapes small grids.
"""
