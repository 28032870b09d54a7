"""Structured Streaming jobs: stock kept current as stock rows arrive, orders dispatched
once as they arrive, the five-minute order cycle, and late invoicing documents."""
