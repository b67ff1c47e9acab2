"""Readers and writers: raw tables, landed files, partitioned tables, the catalog and quoted CSV."""
