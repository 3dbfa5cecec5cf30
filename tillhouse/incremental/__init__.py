"""Incremental updates to stored tables from a feed batch, without rereading staging.

Each job writes only the changed rows and publishes them in one release. Updates are idempotent:
reapplying all or part of a batch changes nothing.
"""
