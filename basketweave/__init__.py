"""Retail basket analytics on Spark: which category bundles to promote, and to whom."""

from basketweave.settings import BundleSettings, CatalogSettings, SegmentSettings

__all__ = ["BundleSettings", "CatalogSettings", "SegmentSettings"]
