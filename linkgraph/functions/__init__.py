"""Column expressions shared by the operators; all are Spark built-ins."""
from linkgraph.functions.times import midnight_of, parse_wiki_time, strict_date
from linkgraph.functions.wikitext import (
    LINK_PATTERN,
    TOKEN_PATTERN,
    link_targets,
    link_tokens,
    namespace_aware_targets,
    normalized_targets,
)

__all__ = [
    "LINK_PATTERN",
    "TOKEN_PATTERN",
    "link_targets",
    "link_tokens",
    "midnight_of",
    "namespace_aware_targets",
    "normalized_targets",
    "parse_wiki_time",
    "strict_date",
]
