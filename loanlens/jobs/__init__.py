"""Batch jobs. Each reads its inputs and publishes its outputs to a store atomically."""
