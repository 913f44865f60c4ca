"""Filters for building a subset of the features.

A model may use only 40 of the 800 features. Selecting just those prunes the other aggregates from the query plan,
along with any columns, joins and tables that are no longer needed.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

# Predicate that takes a feature name and returns whether to build it.
FeatureFilter = Callable[[str], bool]


def everything(feature: str) -> bool:
    return True


def make_feature_filter(features: Collection[str] | None) -> FeatureFilter:
    """Return a filter that accepts the given features, or all features if ``features`` is None."""
    return everything if features is None else frozenset(features).__contains__


def only(
    definitions: Mapping[str, str], feature_filter: FeatureFilter
) -> dict[str, str]:
    return {name: sql for name, sql in definitions.items() if feature_filter(name)}
