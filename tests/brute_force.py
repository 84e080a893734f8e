"""Brute-force reference implementations using exact rational arithmetic."""

from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

Vector = dict[int, Fraction | int]
Itemset = tuple[int, ...]


def dot(a: Vector, b: Vector) -> Fraction | int:
    """Return the dot product of two sparse vectors."""
    return sum(weight * b.get(key, 0) for key, weight in a.items())


def tanimoto(a: Vector, b: Vector) -> Fraction:
    """Return the Tanimoto similarity of two sparse vectors."""
    return Fraction(dot(a, b), dot(a, a) + dot(b, b) - dot(a, b) or 1)


def nearest(vector: Vector, centroids: dict[int, Vector]) -> int:
    """Return the id of the most similar centroid, breaking ties by lowest id."""
    return min(
        centroids, key=lambda segment: (-tanimoto(vector, centroids[segment]), segment)
    )


def run_clustering_iteration(
    vectors: list[Vector], centroids: dict[int, Vector], normalize: str
) -> dict[int, Vector]:
    """Return the centroids after one assignment and update step."""
    updated = {}
    for segment in centroids:
        members = [
            vector for vector in vectors if nearest(vector, centroids) == segment
        ]
        if total := sum(map(Counter, members), Counter()):
            divisor = max(total.values()) if normalize == "max" else len(members)
            updated[segment] = {
                key: Fraction(value, divisor) for key, value in total.items()
            }
    return updated


def subsets(items: set[int] | Itemset) -> list[Itemset]:
    """Return all non-empty subsets, with the full set last."""
    return [
        subset
        for size in range(len(items))
        for subset in combinations(sorted(items), size + 1)
    ]


def count_itemsets(baskets: list[set[int]]) -> Counter[Itemset]:
    """Count the baskets containing each itemset."""
    return Counter(subset for basket in baskets for subset in subsets(basket))


def find_frequent_itemsets(baskets: list[set[int]], support: str) -> dict[Itemset, int]:
    """Return the itemsets that meet the minimum support, given as a decimal string."""
    min_count = Fraction(support) * len(baskets)
    return {
        items: count
        for items, count in count_itemsets(baskets).items()
        if count >= min_count
    }


def rank_bundles(
    baskets: list[set[int]], support: str, population: str
) -> list[tuple[Itemset, int, Fraction]]:
    """Return frequent itemsets of two or more items with freq and all-confidence, best first."""
    frequent = find_frequent_itemsets(baskets, support)
    if population == "filtered":
        baskets = [
            basket
            for basket in baskets
            if sum((item,) in frequent for item in basket) >= 2
        ]
    counts = count_itemsets(baskets)
    scored = [
        (
            items,
            freq,
            min(Fraction(freq, counts[subset]) for subset in subsets(items)[:-1]),
        )
        for items, freq in frequent.items()
        if len(items) > 1
    ]
    return sorted(scored, key=lambda row: (-row[2], -row[1], len(row[0]), row[0]))


def closed_sets(frequent: dict[Itemset, int]) -> list[tuple[Itemset, int, bool]]:
    """Return each closed frequent itemset with its frequency and whether it is maximal."""
    frequent_items = [items[0] for items in frequent if len(items) == 1]
    results = []
    for items, freq in frequent.items():
        superset_freqs = [
            frequent.get(tuple(sorted((*items, item))), 0) for item in frequent_items
        ]
        if freq > max(superset_freqs):
            results.append((items, freq, not any(superset_freqs)))
    return results


def _group_baskets_by_product(sales: list[tuple]) -> dict[int, set[tuple[int, int]]]:
    baskets = defaultdict(set)
    for product, day, customer, *_ in sales:
        if customer is not None:
            baskets[product].add((day, customer))
    return baskets


def find_audience_partners(sales: list[tuple]) -> list[tuple]:
    """Return each product's top five partners by Tanimoto similarity of purchase days per buyer."""
    vectors = {
        product: Counter(customer for _, customer in baskets)
        for product, baskets in _group_baskets_by_product(sales).items()
    }
    results = []
    for product, a in vectors.items():
        scored = [
            (-tanimoto(a, b), other, dot(a, b))
            for other, b in vectors.items()
            if other != product
        ]
        ranked = enumerate(sorted(scored)[:5], 1)
        results += [
            (product, rank, other, ab, float(-score))
            for rank, (score, other, ab) in ranked
            if ab
        ]
    return results


def find_basket_partners(sales: list[tuple]) -> list[tuple]:
    """Return each product's top five partners by all-confidence (at least three shared baskets)."""
    baskets = _group_baskets_by_product(sales)
    results = []
    for product, a in baskets.items():
        scored = [
            (-Fraction(len(a & b), max(len(a), len(b))), -len(a & b), other)
            for other, b in baskets.items()
            if other != product and len(a & b) >= 3
        ]
        ranked = enumerate(sorted(scored)[:5], 1)
        results += [
            (product, rank, other, -freq, float(-score))
            for rank, (score, freq, other) in ranked
        ]
    return results


def match_returns_lifo(lines: list[tuple]) -> tuple[list[tuple], dict[tuple, Decimal]]:
    """Compute LIFO return matches and net purchases from (customer, product, date, units) lines."""
    remaining = Counter()
    returns = Counter()
    matches = []
    for *key, units in lines:
        if units and None not in key:
            (remaining if units > 0 else returns)[tuple(key)] += abs(
                Decimal(str(units))
            )
    for key, unmatched_units in sorted(returns.items()):
        allocations = []
        for purchase in sorted(
            (k for k in remaining if key[:2] <= k <= key), reverse=True
        ):
            if matched_units := min(unmatched_units, remaining[purchase]):
                allocations.append((purchase[2], matched_units))
                remaining[purchase] -= matched_units
                unmatched_units -= matched_units
        allocations += [(None, unmatched_units)] * bool(unmatched_units)
        matches += [
            (*key, number, *allocation)
            for number, allocation in enumerate(allocations, 1)
        ]
    return matches, dict(remaining)


def allocate_coupons_greedily(
    candidates: list[tuple], max_per_customer: int
) -> list[tuple]:
    """Allocate coupons in one pass over (customer, product, score, limit), highest score first."""
    customer_counts = Counter()
    product_counts = Counter()
    grants = []
    for customer, product, score, limit in sorted(
        candidates, key=lambda row: (-row[2], row)
    ):
        if (
            customer_counts[customer] < max_per_customer
            and product_counts[product] < limit
        ):
            customer_counts[customer] += 1
            product_counts[product] += 1
            grants.append((customer, customer_counts[customer], product, score, limit))
    return grants
