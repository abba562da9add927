"""Least-privilege role mining from observed access patterns."""

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    format_string,
    from_json,
    isnotnull,
    lit,
    size,
    transform,
    trunc,
    when,
)

from oddhours.functions.labels import is_action
from oddhours.operators.access import granted_categories, resource_categories
from oddhours.sources.scratch import materialize


def _bundles(roles: list[list[str]]) -> Column:
    return from_json(lit(json.dumps(roles)), "array<array<string>>")


def _eligible_roles(roles: list[list[str]]) -> Column:
    """Return the roles whose categories are a subset of the row's `needs`."""
    return F.filter(
        _bundles(roles), lambda grants: size(array_except(grants, "needs")) == 0
    )


def _uncovered_needs(roles: list[list[str]]) -> Column:
    """Return the `needs` not covered by any eligible role."""
    return array_except("needs", flatten(_eligible_roles(roles)))


def infer_user_needs(
    events: DataFrame, catalog: DataFrame, min_weeks: int
) -> DataFrame:
    """Infer each user's `needs`: the sorted categories they accessed in at least `min_weeks` distinct weeks.

    This excludes short bursts of exploratory access. To handle short histories, the threshold is capped at half
    the week count of the user's most regularly accessed category.
    """
    week_counts = (
        events.filter(isnotnull("date") & ~is_action("FAILED_LOGIN").eqNullSafe(True))
        .join(resource_categories(catalog), "resource_accessed")
        .groupBy("user_id", "category")
        .agg(count_distinct(trunc("date", "week")).alias("weeks"))
    )
    # The collected lists are bounded by the number of catalog categories.
    usage = week_counts.groupBy("user_id").agg(
        expr("sort_array(collect_list(struct(category, weeks))) AS usage")
    )
    regular_usage = f"filter(usage, used -> used.weeks >= least({min_weeks}, array_max(usage.weeks) / 2))"
    return usage.selectExpr("user_id", f"{regular_usage}.category AS needs")


def _count_category_demand(patterns: DataFrame, bundle: list[str]) -> list[Row]:
    """Count `users` and `unmet` needs per `category`, among users who need every category in `bundle`."""
    member_needs = patterns.filter(size(_eligible_roles([bundle])) > 0).withColumn(
        "category", explode("needs")
    )
    unmet_count = expr("sum(IF(array_contains(unmet, category), users, 0)) AS unmet")
    return sorted(
        member_needs.groupBy("category")
        .agg(F.sum("users").alias("users"), unmet_count)
        .collect()
    )


def _grow_role_bundle(patterns: DataFrame, seed_category: str) -> list[str] | None:
    """Greedily expand `seed_category` and return the bundle that saves the most grants, or None if none saves any.

    A role replaces its members' individual grants, and costs one assignment per member and one grant per category.
    Categories needed by all members are added immediately; otherwise the most promising candidate is tried next.
    """
    best_bundle, best_saving, bundle = None, 0, [seed_category]
    while True:
        demand = _count_category_demand(patterns, bundle)
        num_members = max(row.users for row in demand)
        shared_demand = [
            row
            for row in demand
            if row.users == num_members and (row.unmet or row.category in bundle)
        ]
        candidates = [row for row in demand if row.users < num_members and row.unmet]
        bundle, replaced_grants = [row.category for row in shared_demand], sum(
            row.unmet for row in shared_demand
        )
        if replaced_grants - num_members - len(bundle) > best_saving:
            best_bundle = bundle
            best_saving = replaced_grants - num_members - len(bundle)
        max_members = max((row.users for row in candidates), default=0)
        if (
            sum(min(row.unmet, max_members) for row in demand) - len(bundle)
            <= best_saving
        ):
            return best_bundle
        bundle = [
            *bundle,
            max(
                candidates,
                key=lambda row: row.users * (replaced_grants / num_members - 1)
                + row.unmet,
            ).category,
        ]


def choose_roles(needs: DataFrame, max_roles: int) -> list[list[str]]:
    """Greedily select the category bundles that save the most individual grants.

    Each bundle is seeded with the category that has the most unmet demand. Every step aggregates over all users'
    needs and collects at most one row per catalog category.
    """
    patterns = materialize(needs.groupBy("needs").agg(count("*").alias("users")))
    roles, rejected_seeds = [], set()
    while len(roles) < max_roles:
        patterns_with_unmet = patterns.withColumn("unmet", _uncovered_needs(roles))
        seeds = sorted(
            _count_category_demand(patterns_with_unmet, []), key=lambda row: -row.unmet
        )
        for seed_category in (
            row.category
            for row in seeds
            if row.unmet and row.category not in rejected_seeds
        ):
            if role := _grow_role_bundle(patterns_with_unmet, seed_category):
                roles.append(role)
                break
            rejected_seeds.add(seed_category)
        else:
            break
    return roles


def mine_roles(
    events: DataFrame,
    catalog: DataFrame,
    grants: DataFrame,
    max_roles: int = 12,
    min_weeks: int = 4,
) -> DataFrame:
    """Return one row per proposed role and member. Together, a user's roles grant exactly what the user needs.

    Up to `max_roles` roles bundle several categories; each remaining need gets a single-category role.
    `new_grants` counts the role's categories not already granted by the member's current roles.
    """
    needs = materialize(infer_user_needs(events, catalog, min_weeks))
    roles = choose_roles(needs, max_roles)
    singleton_roles = transform(
        _uncovered_needs(roles), lambda category: array(category)
    )
    role_number = array_position(_bundles(roles), col("categories"))
    role_name = when(
        role_number > 0, format_string("bundle-%02d", role_number)
    ).otherwise(expr("'only-' || categories[0]"))
    memberships = needs.select(
        "user_id",
        explode(concat(_eligible_roles(roles), singleton_roles)).alias("categories"),
    )
    memberships = memberships.withColumn("proposed_role", role_name)
    member_counts = memberships.groupBy("proposed_role").agg(
        count("*").alias("role_members")
    )
    current_grants = (
        events.select("user_id", "role")
        .distinct()
        .join(granted_categories(grants), "role")
        .groupBy("user_id")
        .agg(collect_set("category").alias("granted"))
    )
    return (
        memberships.join(member_counts, "proposed_role")
        .join(current_grants, "user_id", "left")
        .selectExpr(
            "proposed_role",
            "array_join(categories, ',') AS grants",
            "role_members",
            "user_id",
            "size(array_except(categories, coalesce(granted, array()))) AS new_grants",
        )
    )
