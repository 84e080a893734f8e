"""Compare analyses with plain Python reference implementations on the edge-case warehouse."""

from collections import Counter, defaultdict, namedtuple
from collections.abc import Callable, Iterable
from dataclasses import replace
from decimal import Decimal
from fractions import Fraction
from functools import cached_property
from hashlib import md5
from itertools import combinations, pairwise, permutations, product
from statistics import mean, median

import numpy as np
import pytest

from basketweave import CatalogSettings
from basketweave.jobs.catalog import RawFiles, inspect_catalog
from basketweave.jobs.promotion import run_pipeline
from basketweave.plans import (
    baskets,
    bundles,
    catalog,
    habits,
    ingest,
    mining,
    segments,
    similarity,
)
from basketweave.plans.inputs import SECOND_HALF_START
from basketweave.sources import csv_files
from basketweave.sources.schemas import TABLES
from tests import brute_force, warehouses
from tests.support import assert_rows, run_cases_concurrently

Basket = namedtuple("Basket", "time_id customer_id tier date lines items margin")
CASES = []


def grouped(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def text(items) -> str:
    return "-".join(map(str, sorted(items)))


def quantity(line) -> int:
    return int(line.unit_sales or 0)


def till_margin(lines) -> Decimal:
    priced = [line for line in lines if None not in (line.store_sales, line.store_cost)]
    return sum(
        (
            Decimal(str(line.store_sales)) - Decimal(str(line.store_cost))
            for line in priced
        ),
        Decimal(),
    )


def holders(trips: list[Basket], items) -> list[Basket]:
    return [trip for trip in trips if trip.items.issuperset(items)]


def find_frequent_itemsets(
    trips: list[Basket], longest: int = 99, prefix: tuple = ()
) -> dict[tuple, int]:
    """Return the counts of itemsets that extend ``prefix`` and have at least 2% support."""
    counts = Counter(item for trip in holders(trips, prefix) for item in trip.items)
    itemsets = {}
    for item, count in counts.items():
        if 50 * count >= len(trips) and prefix[-1:] < (item,) and len(prefix) < longest:
            itemsets |= {(*prefix, item): count} | find_frequent_itemsets(
                trips, longest, (*prefix, item)
            )
    return itemsets


def filter_rule_baskets(trips: list[Basket], itemsets: dict) -> list[Basket]:
    return [
        trip for trip in trips if sum((item,) in itemsets for item in trip.items) >= 2
    ]


def compute_all_confidence(trips: list[Basket], items: tuple) -> Fraction | None:
    max_item_freq = max(len(holders(trips, [item])) for item in items)
    return (
        Fraction(len(holders(trips, items)), max_item_freq) if max_item_freq else None
    )


def rank_top_bundles(
    trips: list[Basket], related_pairs: set = frozenset()
) -> list[tuple]:
    itemsets = find_frequent_itemsets(trips, longest=4)
    population = filter_rule_baskets(trips, itemsets)
    scored = [
        (s, freq, compute_all_confidence(population, s))
        for s, freq in itemsets.items()
        if len(s) > 1
    ]
    scored = [
        row for row in scored if related_pairs.isdisjoint(combinations(row[0], 2))
    ]
    scored.sort(key=lambda row: (-row[2], -row[1], len(row[0]), row[0]))
    return [(rank, *row) for rank, row in enumerate(scored[:8], 1)]


def profile(trips: list[Basket]) -> dict[int, Fraction]:
    counts = Counter(item for trip in trips for item in trip.items)
    return {item: Fraction(count, len(trips)) for item, count in counts.items()}


def assign_to_centroids(
    vectors: np.ndarray, centroids: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest centroid ID and its Tanimoto similarity for each vector."""
    matrix = np.array(list(centroids.values()))
    dots = vectors @ matrix.T
    scores = dots / ((vectors**2).sum(axis=1)[:, None] + (matrix**2).sum(axis=1) - dots)
    return np.array(list(centroids))[scores.round(12).argmax(axis=1)], scores.max(
        axis=1
    )


class ReferenceWarehouse:
    """In-memory model of the edge-case warehouse, with optional table overrides."""

    def __init__(self, **tables: list[tuple]) -> None:
        self.rows = {
            name: list(map(namedtuple(name, TABLES[name])._make, rows))
            for name, rows in (warehouses.make_edge_case_tables() | tables).items()
        }
        self.prices = {row.product_id: row for row in self.rows["price_list"]}
        self.dates = dict(self.rows["calendar_days"])
        customer_lines = [
            line for line in self.rows["sales_fact"] if line.customer_id is not None
        ]
        self.trips = grouped(
            customer_lines, lambda line: (line.time_id, line.customer_id)
        )
        tiers = {row.customer_id: row.card_tier for row in self.rows["shoppers"]}
        self.baskets = []
        for (time_id, customer_id), lines in self.trips.items():
            if listed := [line for line in lines if line.product_id in self.prices]:
                margin = sum((self.margin(line) or 0 for line in listed), Decimal())
                fields = (
                    tiers.get(customer_id),
                    self.dates.get(time_id),
                    listed,
                    self.items(listed),
                    margin,
                )
                self.baskets.append(Basket(time_id, customer_id, *fields))
        self.tiers = grouped(self.baskets, lambda trip: trip.tier)
        del self.tiers[None]
        self.customers = grouped(self.baskets, lambda trip: trip.customer_id)

    def items(self, lines) -> set[int]:
        category_lists = (
            self.prices[line.product_id].categories or "" for line in lines
        )
        return {int(item) for ids in category_lists for item in ids.split("-") if item}

    def margin(self, line) -> Decimal | None:
        price = self.prices.get(line.product_id)
        if price and None not in (price.srp, price.wholesale_price, line.unit_sales):
            return (price.srp - price.wholesale_price) * quantity(line)
        return None

    @cached_property
    def sets(self) -> dict:
        return {
            tier: find_frequent_itemsets(trips) for tier, trips in self.tiers.items()
        }

    @cached_property
    def rules(self) -> list[tuple]:
        rules = []
        for tier, itemsets in self.sets.items():
            population = filter_rule_baskets(self.tiers[tier], itemsets)
            for items, freq in itemsets.items():
                for item in items if len(items) > 1 else ():
                    antecedent = set(items) - {item}
                    rules.append(
                        (
                            tier,
                            antecedent,
                            item,
                            freq,
                            freq / len(holders(population, antecedent)),
                        )
                    )
        return rules

    @cached_property
    def bundles(self) -> list[tuple]:
        return [
            (tier, *row[:3])
            for tier, trips in self.tiers.items()
            for row in rank_top_bundles(trips)
        ]

    @cached_property
    def centroids(self) -> dict:
        def hash_basket(trip):
            return md5(f"42:{trip.time_id}:{trip.customer_id}".encode()).digest()

        vectors = [
            profile([trip])
            for trip in sorted(self.baskets, key=hash_basket)
            if trip.items
        ]
        centroids = brute_force.run_clustering_iteration(
            vectors, dict(enumerate(vectors[:4])), "max"
        )
        profiles = list(map(profile, self.customers.values()))
        for _ in range(50):
            previous = centroids
            centroids = brute_force.run_clustering_iteration(profiles, centroids, "max")
            if centroids == previous:
                break
        return centroids

    def segment(self, trips: list[Basket]) -> int:
        return brute_force.nearest(profile(trips), self.centroids) if trips else -1

    @cached_property
    def segments(self) -> dict[int, list[list[Basket]]]:
        return grouped(self.customers.values(), self.segment)

    def dense(self, groups: Iterable[list[Basket]]) -> np.ndarray:
        category_ids = sorted(self.items(self.prices.values()))
        return np.array(
            [
                [weights.get(item, 0) for item in category_ids]
                for weights in map(profile, groups)
            ],
            float,
        )

    def fit(self, k: int = 4, seed: int = 42) -> dict[int, np.ndarray]:
        """Fit centroids like ``centroids``, but use doubles to keep repeated fits fast."""

        def hash_basket(trip):
            return md5(f"{seed}:{trip.time_id}:{trip.customer_id}".encode()).digest()

        basket_vectors = self.dense(
            [trip] for trip in sorted(self.baskets, key=hash_basket) if trip.items
        )
        centroids = dict(enumerate(basket_vectors[:k]))
        for vectors in [basket_vectors] + [self.dense(self.customers.values())] * 50:
            assignments, _ = assign_to_centroids(vectors, centroids)
            sums = {
                segment: vectors[assignments == segment].sum(axis=0)
                for segment in centroids
            }
            centroids = {
                segment: total / total.max()
                for segment, total in sums.items()
                if total.any()
            }
        return centroids

    def report(self, centroids: dict[int, np.ndarray]) -> dict[tuple, tuple]:
        """Return the rank, frequency and gross margin of each segment's top bundles."""
        assignments, _ = assign_to_centroids(
            self.dense(self.customers.values()), centroids
        )
        segment_by_customer = dict(zip(self.customers, assignments.tolist()))
        metrics = {}
        for segment, trips in grouped(
            self.baskets, lambda trip: segment_by_customer[trip.customer_id]
        ).items():
            top_bundles = rank_top_bundles(trips)
            for rank, items, freq, _ in top_bundles:
                gross_margin = sum(
                    float(trip.margin)
                    * freq
                    / sum(n for _, s, n, _ in top_bundles if trip.items >= {*s})
                    for trip in holders(self.baskets, items)
                )
                metrics[segment, text(items)] = rank, freq, gross_margin
        return metrics

    def shares(self, tier: str, items: tuple, freq: int) -> list[tuple[Basket, float]]:
        tier_bundles = [bundle[2:] for bundle in self.bundles if bundle[0] == tier]
        return [
            (
                trip,
                freq
                / sum(
                    count
                    for itemset, count in tier_bundles
                    if trip.items.issuperset(itemset)
                ),
            )
            for trip in holders(self.baskets, items)
        ]


REFERENCE_WAREHOUSE = ReferenceWarehouse()


def register_definition(analysis: Callable, columns: str) -> Callable:
    """Return a decorator that registers a reference implementation for an analysis's columns."""
    return lambda definition: CASES.append(
        pytest.param(analysis, columns, definition, id=analysis.__name__)
    )


@register_definition(
    baskets.build_baskets, "time_id customer_id line_count total_quantity basket_lines"
)
def spelled_out_baskets():
    for key, lines in REFERENCE_WAREHOUSE.trips.items():
        pairs = sorted((line.product_id, quantity(line)) for line in lines)
        yield *key, len(lines), sum(map(quantity, lines)), ",".join(
            f"{p}:{n}" for p, n in pairs
        )


@register_definition(
    baskets.basket_category_units, "time_id customer_id category_id units"
)
def units_by_category():
    for trip in REFERENCE_WAREHOUSE.baskets:
        for item in trip.items:
            yield *trip[:2], item, sum(
                quantity(line)
                for line in trip.lines
                if item in REFERENCE_WAREHOUSE.items([line])
            )


@register_definition(
    mining.association_rules, "card_tier antecedent consequent freq confidence"
)
def all_rules():
    for tier, antecedent, *rest in REFERENCE_WAREHOUSE.rules:
        yield tier, text(antecedent), *rest


@register_definition(
    mining.category_pair_rules, "card_tier antecedent consequent freq confidence lift"
)
def pair_rules():
    for tier, trips in REFERENCE_WAREHOUSE.tiers.items():
        population = filter_rule_baskets(trips, REFERENCE_WAREHOUSE.sets[tier])
        counts = Counter(
            pair for trip in population for pair in permutations(trip.items, 2)
        )
        for (a, b), freq in counts.items():
            confidence = freq / len(holders(population, [a]))
            lift = confidence * len(population) / len(holders(population, [b]))
            yield tier, a, b, freq, confidence, lift


@register_definition(
    mining.itemset_all_confidence,
    "card_tier items freq all_confidence plain_all_confidence",
)
def weakest_rules():
    for tier, trips in REFERENCE_WAREHOUSE.tiers.items():
        populations = filter_rule_baskets(trips, REFERENCE_WAREHOUSE.sets[tier]), trips
        for items, freq in REFERENCE_WAREHOUSE.sets[tier].items():
            scores = (
                float(compute_all_confidence(population, items)) if items[1:] else 0.0
                for population in populations
            )
            yield tier, text(items), freq, *scores


@register_definition(mining.closed_itemsets, "card_tier items freq maximal")
def closed_sets():
    for tier, itemsets in REFERENCE_WAREHOUSE.sets.items():
        for items, freq, maximal in brute_force.closed_sets(itemsets):
            yield tier, text(items), freq, maximal


@register_definition(
    mining.basket_completion_suggestions,
    "time_id customer_id rank category_id confidence",
)
def suggestions():
    rules = sorted(
        (rule for rule in REFERENCE_WAREHOUSE.rules if rule[4] >= 0.6),
        key=lambda r: (-r[4], r[2]),
    )
    for trip in REFERENCE_WAREHOUSE.baskets:
        confidence_by_item = {}
        for tier, antecedent, item, _, confidence in rules:
            if (
                tier == trip.tier
                and antecedent <= trip.items
                and item not in trip.items
            ):
                confidence_by_item.setdefault(item, confidence)
        yield from (
            (*trip[:2], rank, *pair)
            for rank, pair in zip((1, 2, 3), confidence_by_item.items())
        )


@register_definition(
    bundles.bundle_net_values,
    "card_tier rank gross_margin holding_cost net_margin till_margin",
)
def net_values():
    def compute_amounts(trip):
        cost = sum(
            (REFERENCE_WAREHOUSE.prices[line.product_id].inventory_cost or 0)
            * quantity(line)
            for line in trip.lines
        )
        return trip.margin, cost, trip.margin - cost, till_margin(trip.lines)

    for tier, rank, items, freq in REFERENCE_WAREHOUSE.bundles:
        allocations = [
            [share * float(a) for a in compute_amounts(t)]
            for t, share in REFERENCE_WAREHOUSE.shares(tier, items, freq)
        ]
        yield tier, rank, *map(sum, zip(*allocations))


@register_definition(
    bundles.bundle_monthly_values,
    "card_tier rank month_start basket_count gross_margin",
)
def monthly_values():
    for tier, rank, items, freq in REFERENCE_WAREHOUSE.bundles:
        dated = [
            pair
            for pair in REFERENCE_WAREHOUSE.shares(tier, items, freq)
            if pair[0].date
        ]
        for month, pairs in grouped(
            dated, lambda pair: pair[0].date.replace(day=1)
        ).items():
            yield tier, rank, month, len(pairs), sum(
                share * float(t.margin) for t, share in pairs
            )


@register_definition(
    bundles.bundle_promotion_split,
    "card_tier rank promoted_baskets plain_baskets promoted_margin plain_margin",
)
def promotion_split():
    for tier, rank, items, _ in REFERENCE_WAREHOUSE.bundles:
        groups = [], []
        for trip in holders(REFERENCE_WAREHOUSE.tiers[tier], items):
            promoted_items = REFERENCE_WAREHOUSE.items(
                line for line in trip.lines if line.promotion_id
            )
            groups[promoted_items.isdisjoint(items)].append(trip)
        margins = (
            till_margin([line for trip in group for line in trip.lines])
            for group in groups
        )
        yield tier, rank, *map(len, groups), *margins


@register_definition(
    bundles.bundle_holdout_check,
    "card_tier rank items test_freq test_support test_all_confidence",
)
def holdout():
    for tier, trips in REFERENCE_WAREHOUSE.tiers.items():
        halves = grouped(
            (trip for trip in trips if trip.date), lambda t: t.date >= SECOND_HALF_START
        )
        train, test = halves[False], halves[True]
        for rank, items, *_ in rank_top_bundles(train):
            freq = len(holders(test, items))
            score = compute_all_confidence(test, items)
            confidence = None if score is None else float(score)
            yield tier, rank, text(items), freq, freq / len(test), confidence


@register_definition(
    bundles.promoted_categories,
    "category_id bundle_count tier_count qualifying_baskets",
)
def promoted():
    promoted_items = {
        item for bundle in REFERENCE_WAREHOUSE.bundles for item in bundle[2]
    }
    for item in promoted_items:
        tiers = [
            tier for tier, _, items, _ in REFERENCE_WAREHOUSE.bundles if item in items
        ]
        trips = [
            trip
            for trip in holders(REFERENCE_WAREHOUSE.baskets, [item])
            if len(trip.items & promoted_items) > 1
        ]
        yield item, len(tiers), len(set(tiers)), len(trips)


@register_definition(
    segments.segment_summary,
    "segment_id customer_count basket_count margin mean_similarity",
)
def summaries():
    for segment, customers in REFERENCE_WAREHOUSE.segments.items():
        trips, centroid = sum(customers, []), REFERENCE_WAREHOUSE.centroids[segment]
        mean_similarity = mean(
            brute_force.tanimoto(profile(customer_trips), centroid)
            for customer_trips in customers
        )
        yield segment, len(customers), len(trips), sum(t.margin for t in trips), float(
            mean_similarity
        )


@register_definition(
    segments.segment_signature_categories, "segment_id rank category_id freq lift"
)
def signatures():
    overall_support = profile(REFERENCE_WAREHOUSE.baskets)
    for segment, customers in REFERENCE_WAREHOUSE.segments.items():
        trips = sum(customers, [])
        scored = sorted(
            (-Fraction(freq, len(trips)) / overall_support[item], -freq, item)
            for (item,), freq in find_frequent_itemsets(trips, longest=1).items()
        )
        for rank, (neg_lift, neg_freq, item) in enumerate(scored[:10], 1):
            yield segment, rank, item, -neg_freq, float(-neg_lift)


@register_definition(
    segments.segment_migration, "from_segment to_segment customer_count share"
)
def migrations():
    transitions = Counter()
    for trips in REFERENCE_WAREHOUSE.customers.values():
        halves = grouped(
            (trip for trip in trips if trip.date), lambda t: t.date >= SECOND_HALF_START
        )
        if halves:
            transitions[
                REFERENCE_WAREHOUSE.segment(halves[False]),
                REFERENCE_WAREHOUSE.segment(halves[True]),
            ] += 1
    for (source, target), count in transitions.items():
        yield source, target, count, count / sum(
            n for pair, n in transitions.items() if pair[0] == source
        )


@register_definition(
    catalog.taxonomy_label_reach,
    "level_name label line_count basket_count customer_count margin",
)
def label_reach():
    labels = {row[0]: row[1:] for row in REFERENCE_WAREHOUSE.rows["product_classes"]}
    classes = dict(REFERENCE_WAREHOUSE.rows["products"])
    lines_by_label = defaultdict(list)
    for line in (line for trip in REFERENCE_WAREHOUSE.baskets for line in trip.lines):
        names = labels.get(classes.get(line.product_id), ())
        for key in zip(("subcategory", "category", "department", "family"), names):
            lines_by_label[key].append(line)
    for (level, label), lines in lines_by_label.items():
        if label:
            counts = (
                len(lines),
                len({line[1:3] for line in lines}),
                len({line.customer_id for line in lines}),
            )
            yield level, label, *counts, sum(
                (REFERENCE_WAREHOUSE.margin(line) or 0 for line in lines), Decimal()
            )


@register_definition(
    catalog.price_outlier_lines,
    "product_id time_id customer_id unit_price median_unit_price",
)
def outliers():
    priced = [
        line
        for line in REFERENCE_WAREHOUSE.rows["sales_fact"]
        if line.unit_sales and line.store_sales is not None
    ]
    for lines in grouped(priced, lambda line: line.product_id).values():
        prices = [line.store_sales / line.unit_sales for line in lines]
        median_price = median(prices)
        for line, price in zip(lines, prices):
            if median_price > 0 and not median_price / 4 <= price <= 4 * median_price:
                yield *line[:3], price, median_price


@register_definition(
    similarity.product_audience_similarity,
    "product_id rank other_product_id dot_product similarity",
)
def audiences():
    return brute_force.find_audience_partners(REFERENCE_WAREHOUSE.rows["sales_fact"])


@register_definition(
    similarity.product_pair_affinity, "product_id rank partner_id freq all_confidence"
)
def affinities():
    return brute_force.find_basket_partners(REFERENCE_WAREHOUSE.rows["sales_fact"])


@register_definition(
    ingest.margin_reconciliation,
    "store_id month_start line_count compared_lines list_margin till_margin gap",
)
def reconciliation():
    dated = [
        line
        for line in REFERENCE_WAREHOUSE.rows["sales_fact"]
        if line.time_id in REFERENCE_WAREHOUSE.dates
    ]
    store_months = grouped(
        dated,
        lambda line: (
            line.store_id,
            REFERENCE_WAREHOUSE.dates[line.time_id].replace(day=1),
        ),
    )
    for key, lines in store_months.items():
        comparable = [
            line
            for line in lines
            if None
            not in (REFERENCE_WAREHOUSE.margin(line), line.store_sales, line.store_cost)
        ]
        list_total = sum(map(REFERENCE_WAREHOUSE.margin, comparable), Decimal())
        till_total = till_margin(comparable)
        yield *key, len(lines), len(
            comparable
        ), list_total, till_total, till_total - list_total


@register_definition(
    ingest.input_integrity_report, "check_name failing_rows total_rows"
)
def integrity():
    sales, products, prices = (
        REFERENCE_WAREHOUSE.rows[name]
        for name in ("sales_fact", "products", "price_list")
    )
    class_ids = {row[0] for row in REFERENCE_WAREHOUSE.rows["product_classes"]}
    sold_product_ids = {line[0] for line in sales}
    checks = {
        "no_customer": [line.customer_id is None for line in sales],
        "unknown_product": [line.product_id not in dict(products) for line in sales],
        "unlisted_product": [
            line.product_id not in REFERENCE_WAREHOUSE.prices for line in sales
        ],
        "no_units": [not line.unit_sales for line in sales],
        "negative_units": [(line.unit_sales or 0) < 0 for line in sales],
        "fractional_units": [(line.unit_sales or 0) % 1 > 0 for line in sales],
        "no_amount": [None in (line.store_sales, line.store_cost) for line in sales],
        "repeated_line": [sales.index(line) < i for i, line in enumerate(sales)],
        "no_class": [row.product_class_id not in class_ids for row in products],
        "never_sold": [row.product_id not in sold_product_ids for row in products],
        "no_categories": [not row.categories for row in prices],
        "no_price": [None in (row.srp, row.wholesale_price) for row in prices],
    }
    return [
        (name, sum(failure_flags), len(failure_flags))
        for name, failure_flags in checks.items()
    ]


@register_definition(
    ingest.promotion_line_audit, "store_id offer_id status line_count revenue"
)
def audit():
    def classify_line(line):
        day = REFERENCE_WAREHOUSE.dates.get(line.time_id)
        applied_id = line.promotion_id
        items = (
            REFERENCE_WAREHOUSE.items([line])
            if line.product_id in REFERENCE_WAREHOUSE.prices and day
            else ()
        )
        eligible_offers = [
            (-offer.discount_pct, offer.promotion_id)
            for offer in REFERENCE_WAREHOUSE.rows["promotions"]
            if None not in offer
            and offer.store_id == line.store_id
            and offer.category_id in items
            if offer.first_day <= day <= offer.last_day
        ]
        offer_id = min(eligible_offers)[1] if eligible_offers else applied_id or 0
        if not items or applied_id is None:
            return line.store_id, offer_id, "unchecked"
        if not eligible_offers:
            return line.store_id, offer_id, "not_due" if applied_id else "plain"
        return (
            line.store_id,
            offer_id,
            {0: "missed", offer_id: "applied"}.get(applied_id, "other_offer"),
        )

    for key, lines in grouped(
        REFERENCE_WAREHOUSE.rows["pickup_sales"], classify_line
    ).items():
        yield *key, len(lines), sum(
            Decimal(str(line.store_sales or 0)) for line in lines
        )


@register_definition(
    habits.next_trip_rules, "antecedent consequent freq confidence lift mean_gap_days"
)
def trip_rules():
    dated = sorted(
        (trip for trip in REFERENCE_WAREHOUSE.baskets if trip.date),
        key=lambda trip: trip.date,
    )
    transitions = [
        transition
        for trips in grouped(dated, lambda t: t.customer_id).values()
        for transition in pairwise(trips)
    ]
    prev_trips, next_trips = zip(*transitions)
    for a, b in {
        pair
        for prev_trip, next_trip in transitions
        for pair in product(prev_trip.items, next_trip.items)
    }:
        gaps = [
            (y.date - x.date).days
            for x, y in transitions
            if a in x.items and b in y.items
        ]
        if 50 * len(gaps) >= len(transitions):
            confidence = len(gaps) / len(holders(prev_trips, [a]))
            lift = confidence * len(transitions) / len(holders(next_trips, [b]))
            yield a, b, len(gaps), confidence, lift, float(mean(gaps))


@register_definition(
    habits.repurchase_cycles,
    "customer_id product_id purchase_count last_date cycle_days",
)
def cycles():
    purchases = [
        line
        for lines in REFERENCE_WAREHOUSE.trips.values()
        for line in lines
        if (line.unit_sales or 0) > 0
    ]
    for key, lines in grouped(
        purchases, lambda line: (line.customer_id, line.product_id)
    ).items():
        days = sorted(
            {
                REFERENCE_WAREHOUSE.dates[line.time_id]
                for line in lines
                if line.time_id in REFERENCE_WAREHOUSE.dates
            }
        )
        if len(days) >= 3:
            yield *key, len(days), days[-1], float(
                median((b - a).days for a, b in pairwise(days))
            )


@register_definition(
    bundles.cross_branch_bundles, "card_tier rank items freq all_confidence"
)
def unrelated_bundles():
    category_lists = (
        sorted(REFERENCE_WAREHOUSE.items([row]))
        for row in REFERENCE_WAREHOUSE.prices.values()
    )
    related_pairs = {
        pair for items in category_lists for pair in combinations(items, 2)
    }
    for tier, trips in REFERENCE_WAREHOUSE.tiers.items():
        for rank, items, freq, score in rank_top_bundles(trips, related_pairs):
            yield tier, rank, text(items), freq, float(score)


def group_by_home_store(rows: Iterable, get_customer_id: Callable) -> dict:
    home_stores = {
        row.customer_id: row.home_store_id
        for row in REFERENCE_WAREHOUSE.rows["shoppers"]
    }
    groups = grouped(rows, lambda row: home_stores.get(get_customer_id(row)))
    return {store: group for store, group in groups.items() if store is not None}


@register_definition(
    bundles.store_top_bundles, "home_store_id rank items freq all_confidence"
)
def store_bundles():
    for store, trips in group_by_home_store(
        REFERENCE_WAREHOUSE.baskets, lambda trip: trip.customer_id
    ).items():
        for rank, items, freq, score in rank_top_bundles(trips):
            yield store, rank, text(items), freq, float(score)


@register_definition(
    similarity.store_category_mix, "home_store_id category_id mean_weight peak_weight"
)
def store_mixes():
    for store, customers in group_by_home_store(
        REFERENCE_WAREHOUSE.customers, lambda customer: customer
    ).items():
        sums = sum(
            (
                Counter(profile(REFERENCE_WAREHOUSE.customers[customer]))
                for customer in customers
            ),
            Counter(),
        )
        for item, total in sums.items():
            yield store, item, float(total / len(customers)), float(
                total / max(sums.values())
            )


@register_definition(
    similarity.lookalike_audience, "customer_id model_customer_id similarity"
)
def lookalikes():
    margins = {
        customer_id: sum(trip.margin for trip in trips)
        for customer_id, trips in REFERENCE_WAREHOUSE.customers.items()
    }
    ranked_ids = sorted(
        margins, key=lambda customer_id: (-margins[customer_id], customer_id)
    )
    model_profiles = {
        customer_id: profile(REFERENCE_WAREHOUSE.customers[customer_id])
        for customer_id in ranked_ids[:100]
    }
    for customer_id in ranked_ids[100:]:
        model_id = brute_force.nearest(
            vector := profile(REFERENCE_WAREHOUSE.customers[customer_id]),
            model_profiles,
        )
        yield customer_id, model_id, float(
            brute_force.tanimoto(vector, model_profiles[model_id])
        )


@register_definition(
    segments.segment_count_sweep,
    "k live_segments smallest_segment largest_segment mean_similarity",
)
def count_sweep():
    for k in range(2, 9):
        assignments, scores = assign_to_centroids(
            REFERENCE_WAREHOUSE.dense(REFERENCE_WAREHOUSE.customers.values()),
            REFERENCE_WAREHOUSE.fit(k),
        )
        sizes = Counter(assignments).values()
        yield k, len(sizes), min(sizes), max(sizes), float(scores.mean())


@register_definition(
    segments.segment_seed_stability, "seed live_segments mean_similarity agreement"
)
def seed_stability():
    profiles = REFERENCE_WAREHOUSE.dense(REFERENCE_WAREHOUSE.customers.values())
    same_segment = {}
    for seed in range(42, 47):
        assignments, scores = assign_to_centroids(
            profiles, REFERENCE_WAREHOUSE.fit(seed=seed)
        )
        same_segment[seed] = np.array([a == b for a, b in combinations(assignments, 2)])
        agreement = np.mean(same_segment[seed] == same_segment[42])
        yield seed, len(set(assignments)), float(scores.mean()), float(agreement)


@register_definition(
    ingest.bundle_report_refresh,
    "segment_id items old_rank old_freq old_gross_margin rank freq gross_margin",
)
def refreshed_report():
    def parse_line(line: str) -> tuple:
        numbers = [
            Decimal(n) if (n := field.strip(' "\r')) else None
            for field in line.split(",")
        ]
        return *(None if n is None else int(n) for n in numbers[:5]), *numbers[5:], None

    feed_lines = [
        line for *_, line in set(REFERENCE_WAREHOUSE.rows["sales_feed"]) if line
    ]
    late_sales = [
        parse_line(line)
        for line in feed_lines
        if warehouses.EDGE_CASE_FEED_LINES.get(line, "ok") == "ok"
    ]
    centroids = REFERENCE_WAREHOUSE.fit()
    null_metrics = (None,) * 3
    merged = ReferenceWarehouse(
        sales_fact=REFERENCE_WAREHOUSE.rows["sales_fact"] + late_sales
    )
    old = REFERENCE_WAREHOUSE.report(centroids)
    new = merged.report(centroids)
    for bundle in old.keys() | new.keys():
        yield *bundle, *old.get(bundle, null_metrics), *new.get(bundle, null_metrics)


@register_definition(
    ingest.return_matching,
    "customer_id product_id return_date match_no purchase_date units",
)
def matched_returns():
    lines = [
        (
            line.customer_id,
            line.product_id,
            REFERENCE_WAREHOUSE.dates.get(line.time_id),
            line.unit_sales,
        )
        for line in REFERENCE_WAREHOUSE.rows["sales_fact"]
    ]
    return brute_force.match_returns_lifo(lines)[0]


def derive_expected_catalog(
    settings: CatalogSettings,
) -> tuple[list[tuple], dict[str, int]]:
    """Derive the expected price list and category name-to-ID mapping from the raw tables."""
    classes = {row[0]: row[1:] for row in REFERENCE_WAREHOUSE.rows["product_classes"]}
    labels = {
        product_id: classes[class_id]
        for product_id, class_id in REFERENCE_WAREHOUSE.rows["products"]
        if class_id in classes
    }
    sales_by_product = grouped(
        REFERENCE_WAREHOUSE.rows["sales_fact"], lambda line: line.product_id
    )
    counts = Counter(
        labels[product_id][0]
        for product_id in labels
        for _ in sales_by_product.get(product_id, ())
    )
    dominant = {
        name
        for name, n in counts.items()
        if name and n >= (settings.threshold or np.inf)
    }
    names = {
        name for row in classes.values() for name in row[: settings.depth] if name
    } - dominant
    ids = {name: i for i, name in enumerate(sorted(names), not settings.zero_index)}

    def compute_unit_median(lines: list, column: str) -> float:
        valid_lines = [
            line
            for line in lines
            if line.unit_sales and getattr(line, column) is not None
        ]
        return median(
            [getattr(line, column) / line.unit_sales for line in valid_lines]
            or [np.nan]
        )

    rows = []
    for product_id in labels.keys() & sales_by_product.keys():
        product_labels = set(labels[product_id][: settings.depth])
        retained_labels = (
            set()
            if settings.skip_filtered and product_labels & dominant
            else product_labels & names
        )
        price, cost = (
            compute_unit_median(sales_by_product[product_id], column)
            for column in ("store_sales", "store_cost")
        )
        amounts = price, 0.8 * cost, cost - 0.8 * cost
        rounded_amounts = [
            None if np.isnan(x) else Decimal(round(x * 100)) / 100 for x in amounts
        ]
        rows.append(
            (product_id, text(ids[name] for name in retained_labels), *rounded_amounts)
        )
    return rows, ids


@pytest.mark.parametrize(
    "settings",
    [
        CatalogSettings(depth=3),
        CatalogSettings(depth=1, threshold=70),
        CatalogSettings(depth=2, threshold=70, zero_index=True, skip_filtered=True),
    ],
)
def test_csv_pipeline_matches_reference(spark, odd, tmp_path, settings):
    raw = RawFiles(*(f"{tmp_path}/{name}" for name in RawFiles._fields))
    for table, path in zip(("product_classes", "products", "sales_fact"), raw):
        csv_files.write_csv(spark.read.parquet(f"{odd}/{table}.parquet"), path)
    report, _ = run_pipeline(
        spark, raw, f"{tmp_path}/out", replace(settings, line_breaks=True)
    )
    prepared_paths = [
        f"{tmp_path}/out/prepared/{name}" for name in ("catalog", "dictionary")
    ]

    price_list, ids = derive_expected_catalog(settings)
    assert_rows(
        csv_files.read_dictionary(spark, prepared_paths[1]),
        [row[::-1] for row in ids.items()],
    )
    columns = (
        "product_id items srp wholesale_price inventory_cost category_names".split()
    )
    expected_catalog = [
        (
            *row,
            "|".join(
                name
                for name, category_id in ids.items()
                if str(category_id) in row[1].split("-")
            ),
        )
        for row in price_list
    ]
    assert_rows(
        inspect_catalog(spark, *prepared_paths).select(columns), expected_catalog
    )
    reference = ReferenceWarehouse(price_list=price_list)
    expected = [
        (*bundle, *metrics)
        for bundle, metrics in reference.report(reference.fit()).items()
    ]
    assert expected
    assert_rows(
        report.select("segment_id", "items", "rank", "freq", "gross_margin"), expected
    )


def _run(
    spark, warehouse: str, analysis: Callable, columns: str, definition: Callable
) -> int:
    expected = list(definition())
    assert_rows(analysis(spark, warehouse).select(columns.split()), expected)
    return len(expected)


@pytest.fixture(scope="module")
def outcomes(request):
    yield from run_cases_concurrently(request, _run)


@pytest.mark.parametrize(("analysis", "columns", "definition"), CASES)
@pytest.mark.parametrize("warehouse", ["odd"])
def test_analysis_matches_reference(
    request, outcomes, warehouse, analysis, columns, definition
):
    assert outcomes[request.node.name].result() > 0
