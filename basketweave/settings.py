"""Settings for the catalog, segmentation and bundle steps, validated on construction."""

from dataclasses import dataclass

# The label columns of the product class table, finest level first.
TAXONOMY_LEVELS = (
    "product_subcategory",
    "product_category",
    "product_department",
    "product_family",
)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class CatalogSettings:
    """Settings for mapping taxonomy labels to category ids and deriving prices from sales.

    Attributes:
        levels: Taxonomy columns whose labels become categories. Unknown names are ignored.
        depth: Use the first ``depth`` taxonomy levels instead of ``levels``.
        zero_index: Start category ids at 0 instead of 1.
        threshold: Filter out the labels of subcategories with at least this many sales lines.
        skip_filtered: Remove all categories from a product that has a filtered label.
        wholesale_share: Fraction of unit cost that is purchase price; the rest is holding cost.
        line_breaks: Allow multiline quoted values in the product file. This makes each file
            unsplittable, so it is read by a single task.
    """

    levels: tuple[str, ...] = TAXONOMY_LEVELS[:3]
    depth: int | None = None
    zero_index: bool = False
    threshold: int | None = None
    skip_filtered: bool = False
    wholesale_share: float = 0.8
    line_breaks: bool = False

    def __post_init__(self) -> None:
        _require(
            bool(self.selected_levels),
            f"no taxonomy level is selected; choose from {', '.join(TAXONOMY_LEVELS)}",
        )
        _require(
            0 <= self.wholesale_share <= 1, "wholesale_share must be between 0 and 1"
        )

    @property
    def selected_levels(self) -> tuple[str, ...]:
        """The selected taxonomy levels, finest first."""
        if self.depth is not None:
            return TAXONOMY_LEVELS[: max(self.depth, 0)]
        return tuple(level for level in TAXONOMY_LEVELS if level in self.levels)


@dataclass(frozen=True)
class SegmentSettings:
    """Settings for clustering customers into segments.

    Attributes:
        segments: Number of initial centroids. Segments that become empty are dropped.
        passes: Number of assign-and-update iterations over the customer profiles.
        seed: Random seed for selecting the baskets that initialize the centroids.
        normalize: Divide a segment's summed profiles by their largest component (``"max"``)
            or by the number of members (``"mean"``).
    """

    segments: int = 4
    passes: int = 50
    seed: int = 42
    normalize: str = "max"

    def __post_init__(self) -> None:
        _require(self.segments >= 1, "segments must be at least 1")
        _require(self.passes >= 0, "passes must not be negative")
        _require(self.normalize in ("max", "mean"), "normalize must be 'max' or 'mean'")


@dataclass(frozen=True)
class BundleSettings:
    """Settings for selecting and valuing each segment's bundles.

    Attributes:
        min_support: Minimum fraction of a segment's baskets that must contain a bundle.
        top_k: Maximum number of bundles per segment.
        population: Measure confidence on the baskets with two or more frequent categories
            (``"filtered"``) or on all baskets of the segment (``"segment"``).
        scope: Value a bundle over every basket that contains it (``"all"``) or only those in
            its own segment (``"own"``). Values are additive across segments only for ``"own"``.
    """

    min_support: float = 0.02
    top_k: int = 8
    population: str = "filtered"
    scope: str = "all"

    def __post_init__(self) -> None:
        _require(0 <= self.min_support <= 1, "min_support must be between 0 and 1")
        _require(self.top_k >= 1, "top_k must be at least 1")
        _require(
            self.population in ("filtered", "segment"),
            "population must be 'filtered' or 'segment'",
        )
        _require(self.scope in ("all", "own"), "scope must be 'all' or 'own'")
