"""Readers and writers: tables, request bodies, workbooks, history, reports, models, snapshots."""
