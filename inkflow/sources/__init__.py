"""Readers and writers at the edges: landed pages, hits, CSV snapshots, manifests, JDBC, blobs."""
