"""DataFrame transformations that report on polling, payloads, the stored table and trains."""
