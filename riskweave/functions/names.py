"""Feature naming helpers. Names include category values verbatim, so they can contain any character."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

INDICATOR_SEPARATOR = "_OHE_"
NULL_CATEGORY = "nan"

_SPECIAL_CHARACTERS = re.compile(r"[^A-Za-z0-9_]")


def indicator_name(column: str, category: str) -> str:
    return f"{column}{INDICATOR_SEPARATOR}{category}"


def is_indicator(feature: str) -> bool:
    """Return whether the feature is a one-hot indicator or an aggregate of one."""
    return INDICATOR_SEPARATOR in feature


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sanitize_name(feature: str) -> str:
    """Keep only ASCII letters, digits and underscores, for tools that reject other characters."""
    return _SPECIAL_CHARACTERS.sub("", feature)


def collisions(names: Sequence[str]) -> list[bool]:
    """Return whether each name has a case-insensitive duplicate."""
    counts = Counter(name.lower() for name in names)
    return [counts[name.lower()] > 1 for name in names]


def disambiguate_names(names: Sequence[str]) -> list[str]:
    """Make column names unique for case-insensitive readers by suffixing later duplicates with ``~2``, ``~3``, etc."""
    reserved_names = {name.lower() for name in names}
    used_names: set[str] = set()
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used_names or (
            suffix > 1 and candidate.lower() in reserved_names
        ):
            suffix += 1
            candidate = f"{name}~{suffix}"
        used_names.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names
