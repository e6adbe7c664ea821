"""Bulk change application: each operator turns a batch of raw change requests
into (new table, rejects), equal to applying the requests one by one in seq order."""
