"""Structured Streaming jobs that incrementally maintain stored tables.

A sales line may arrive months after the rest of its basket, so no watermark can finalize a basket.
State is therefore kept in a ``TableStore`` rather than executor memory: each micro-batch looks up
the affected rows, updates them, and commits all its tables atomically. Final results don't depend
on batch size or order, except for the adaptive centroids, which are time-dependent by design.
"""
