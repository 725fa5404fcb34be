"""Wikitext link rules as built-in column expressions.

The link rules, applied in this order:

1. every ``[[X]]`` where X is one or more characters other than ``[`` and
   ``]`` (so of nested links only the innermost matches, and X may span lines);
2. drop X if it contains ``:`` anywhere, label included;
3. keep what precedes the first ``|``;
4. remove duplicates within the text; sort by code point.

Targets are exact strings: no trimming, no case folding, ``#section`` kept,
and ``[[|x]]`` yields the empty string.  Null text yields no links.

Everything here runs in the JVM (regex plus higher-order array functions), so
no article text ever crosses into a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A [[...]] link whose body holds no square bracket; group 1 is the body.
LINK_PATTERN = r"\[\[([^\[\]]+)\]\]"
# The same match, taken whole with its brackets.
TOKEN_PATTERN = r"\[\[[^\[\]]+\]\]"

# Namespace names whose links are not article links (compared ignoring ASCII case).
NAMESPACE_PREFIXES = (
    "talk",
    "user",
    "project",
    "file",
    "image",
    "media",
    "template",
    "category",
    "help",
    "portal",
    "special",
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _bodies(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LINK_PATTERN), 1)


def link_targets(text: Column) -> Column:
    """Sorted distinct link targets of a wikitext column (empty array for null)."""
    kept = F.filter(_bodies(text), lambda body: ~body.contains(":"))
    targets = F.transform(kept, lambda body: F.substring_index(body, "|", 1))
    return F.array_sort(F.array_distinct(targets))


def link_tokens(text: Column) -> Column:
    """Every raw ``[[...]]`` token in text order, brackets and repeats kept."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def _ascii_lower(col: Column) -> Column:
    return F.translate(col, _UPPER, _LOWER)


def namespace_aware_targets(text: Column) -> Column:
    """Link targets that drop only namespace and interlanguage links.

    A target (cut before its first ``|``) is dropped when it has a colon and
    the part before the first colon is a namespace name (ignoring ASCII case)
    or two or three lower-case ASCII letters.  ``Alien: Covenant`` stays.
    """
    cut = F.transform(_bodies(text), lambda body: F.substring_index(body, "|", 1))

    def is_namespaced(target: Column) -> Column:
        prefix = F.substring_index(target, ":", 1)
        return target.contains(":") & (
            _ascii_lower(prefix).isin(*NAMESPACE_PREFIXES) | prefix.rlike("^[a-z]{2,3}$")
        )

    kept = F.filter(cut, lambda target: ~is_namespaced(target))
    return F.array_sort(F.array_distinct(kept))


def normalized_targets(text: Column) -> Column:
    """Link targets normalised the way titles are written, then deduplicated.

    Each exact target is cut before ``#``, ``_`` becomes a space, spaces are
    trimmed and collapsed, and the first character is upper-cased; empty
    results are dropped.
    """
    from linkgraph.functions.keys import normalized_link

    normalized = F.transform(link_targets(text), normalized_link)
    return F.array_sort(F.array_distinct(F.filter(normalized, lambda t: t != F.lit(""))))


# Category links: [[Category:Name]] or [[Category:Name|sort key]], prefix in any ASCII case.
CATEGORY_PATTERN = r"\[\[[ ]*[Cc][Aa][Tt][Ee][Gg][Oo][Rr][Yy][ ]*:([^\[\]|]+)(?:\|[^\[\]]*)?\]\]"


def category_names(text: Column) -> Column:
    """Sorted distinct category names of a wikitext column, trimmed of spaces."""
    names = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(CATEGORY_PATTERN), 1)
    trimmed = F.filter(F.transform(names, lambda n: F.trim(n)), lambda n: n != F.lit(""))
    return F.array_sort(F.array_distinct(trimmed))
