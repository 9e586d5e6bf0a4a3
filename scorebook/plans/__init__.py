"""Business rules implemented as DataFrame transformations, shared by jobs, streams, reports and models."""
