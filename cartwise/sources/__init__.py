"""Readers and writers: raw order tables, stored lists and scores, the serving table."""
