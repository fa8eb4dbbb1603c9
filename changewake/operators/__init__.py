"""DataFrame transforms: capture, ingest, reports, order history and monitoring."""
