"""Tests for settings validation."""

import pytest

from basketweave import BundleSettings, CatalogSettings, SegmentSettings


@pytest.mark.parametrize(
    ("kind", "options"),
    [
        (CatalogSettings, {"depth": 0}),
        (CatalogSettings, {"depth": -1}),
        (CatalogSettings, {"levels": ("aisle",)}),
        (CatalogSettings, {"wholesale_share": 1.1}),
        (SegmentSettings, {"segments": 0}),
        (SegmentSettings, {"passes": -1}),
        (SegmentSettings, {"normalize": "median"}),
        (BundleSettings, {"min_support": 2}),
        (BundleSettings, {"top_k": 0}),
        (BundleSettings, {"population": "all"}),
        (BundleSettings, {"scope": "segment"}),
    ],
)
def test_rejects_invalid_options(kind, options):
    with pytest.raises(ValueError):
        kind(**options)


def test_depth_overrides_levels():
    settings = CatalogSettings(levels=("product_family",), depth=2)
    assert settings.selected_levels == ("product_subcategory", "product_category")
