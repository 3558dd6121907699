"""Loan messages: decoding, end-of-feed markers, and the streaming ingest into the serving table."""
