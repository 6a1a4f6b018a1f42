"""Partition specs: which folder a job reads and which output partition it replaces.

A spec maps folder keys to string values.  It may be given as a mapping or as a
sequence of ``(key, value)`` pairs; key order never matters.  Values are compared
exactly: case, spaces and leading zeros count, so ``'9'`` never matches ``'09'``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.schemas import KEYS

# Characters a value may not hold: path separators, quotes and glob characters.
FORBIDDEN_CHARACTERS = "/\\\"'*?[]{}"


class SpecError(ValueError):
    """A spec that names no single, safe partition."""


SpecLike = Mapping[str, str] | Iterable[tuple[str, str]]


def _pairs(spec: SpecLike | None) -> list[tuple[str, str]]:
    if spec is None:
        return []
    if isinstance(spec, Mapping):
        return list(spec.items())
    return [tuple(p) for p in spec]


def spec_problem(spec: SpecLike | None, full: bool = True) -> str | None:
    """The first reason the spec is refused, or None when it is usable.

    Reasons, in order: ``unknown_key``, ``repeated_key``, ``missing_key`` (only when a
    full spec is needed) and ``bad_value``.
    """
    pairs = _pairs(spec)
    keys = [k for k, _ in pairs]
    if any(k not in KEYS for k in keys):
        return "unknown_key"
    if len(set(keys)) != len(keys):
        return "repeated_key"
    if full and len(keys) != len(KEYS):
        return "missing_key"
    for _, v in pairs:
        if not isinstance(v, str) or v in ("", "..") or any(c in v for c in FORBIDDEN_CHARACTERS):
            return "bad_value"
    return None


def normalize(spec: SpecLike | None, full: bool = True) -> dict[str, str]:
    """Validate a spec and return it as a dict in folder-key order; raise SpecError if refused."""
    problem = spec_problem(spec, full=full)
    if problem is not None:
        raise SpecError(f"refused spec {_pairs(spec)!r}: {problem}")
    given = dict(_pairs(spec))
    return {k: given[k] for k in KEYS if k in given}


def normalize_filter(spec: SpecLike | None) -> dict[str, str]:
    """Validate a partial spec used only as a row filter (any string values allowed)."""
    pairs = _pairs(spec)
    keys = [k for k, _ in pairs]
    unknown = [k for k in keys if k not in KEYS]
    if unknown:
        raise SpecError(f"unknown folder key(s) {unknown!r}")
    if len(set(keys)) != len(keys):
        raise SpecError(f"folder key given twice in {pairs!r}")
    if any(not isinstance(v, str) for _, v in pairs):
        raise SpecError("folder key values must be strings")
    given = dict(pairs)
    return {k: given[k] for k in KEYS if k in given}


def predicate(spec: SpecLike | None) -> Column:
    """AND of ``key = value`` over the spec; true for an empty spec.

    Used on partition columns, so the scan prunes folders instead of reading them.
    """
    cond = F.lit(True)
    for k, v in normalize_filter(spec).items():
        cond = cond & (F.col(k) == F.lit(v))
    return cond


def landing_folder(spec: SpecLike) -> str:
    """Positional landing folder of a full spec: ``brand/tracker/channel/year/month/day``."""
    s = normalize(spec)
    return "/".join(s[k] for k in KEYS)


def output_folder(spec: SpecLike) -> str:
    """Output partition folder of a full spec: ``brand=…/…/day=…``."""
    s = normalize(spec)
    return "/".join(f"{k}={s[k]}" for k in KEYS)


def distinct_specs(specs: Iterable[SpecLike]) -> list[dict[str, str]]:
    """Validate every spec first, then drop repeats, keeping first-seen order."""
    normalized = [normalize(s) for s in specs]
    seen: dict[tuple[str, ...], dict[str, str]] = {}
    for s in normalized:
        seen.setdefault(tuple(s[k] for k in KEYS), s)
    return list(seen.values())


# Joins folder-key values into one text; the separator cannot occur in a valid value.
_KEY_JOINER = "\u0001"


def partition_set_predicate(specs: Iterable[SpecLike]) -> Column:
    """True for rows of any of the given full specs.

    One ``IN`` test on the joined keys: it refers to partition columns only, so a partitioned
    scan still prunes folders, and Catalyst turns a long list into a hash-set lookup instead
    of an OR chain that grows with the number of partitions.
    """
    joined = [_KEY_JOINER.join(normalize(s)[k] for k in KEYS) for s in specs]
    if not joined:
        return F.lit(False)
    return F.concat_ws(_KEY_JOINER, *[F.col(k) for k in KEYS]).isin(joined)
