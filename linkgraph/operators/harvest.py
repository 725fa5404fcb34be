"""Shard manifests harvested from HTML directory listings of a dump mirror.

The listings are a table of pages (page_id, url, html) of any size; every
step is a regex column expression, so the work spreads over the listing rows.

1. anchor tags: ``<`` then ``a``/``A``, a space, non-``>`` characters, ``>``
   (line breaks inside the tag allowed);
2. every lower-case, double-quoted ``href="..."`` value inside each tag;
3. shard names matched anywhere inside an href (a feed file whose name
   contains a shard name yields that name);
4. distinct names, sorted, each prefixed with the mirror's base URL and
   mapped to a storage destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANCHOR_PATTERN = r"<[aA] [^>]+>"
HREF_PATTERN = r'href="([^"]+)"'
# Current-dump shard names; the '.' before bz2 matches any character, a line end too.
SHARD_PATTERN = r'(?s)lorawiki-[0-9]{8}-pages-meta-current[^/"]*.bz2'
MIRROR_BASE = "https://dumps.lorawiki.example/lorawiki/"
STORE_BASE = "store://wiki-current/"


def harvest_hrefs(listings: DataFrame) -> DataFrame:
    """(page_id, ordinal, href) in document order, repeats kept."""
    tags = F.regexp_extract_all(F.col("html"), F.lit(ANCHOR_PATTERN), 0)
    hrefs = F.flatten(F.transform(tags, lambda tag: F.regexp_extract_all(tag, F.lit(HREF_PATTERN), 1)))
    return listings.select("page_id", F.posexplode(hrefs).alias("pos", "href")).select(
        "page_id", (F.col("pos") + 1).cast("int").alias("ordinal"), "href"
    )


def match_resources(hrefs: DataFrame, pattern: str = SHARD_PATTERN) -> DataFrame:
    """(page_id, name) for every shard-name match inside every href."""
    return hrefs.select(
        "page_id", F.explode(F.regexp_extract_all(F.col("href"), F.lit(pattern), 0)).alias("name")
    )


def shard_url(name, base: str = MIRROR_BASE):
    """Mirror URL of a shard: base + dump date (the 8 digits after the prefix) + '/' + name."""
    return F.concat(F.lit(base), F.substring(name, 10, 8), F.lit("/"), name)


def build_manifest(names: DataFrame, base: str = MIRROR_BASE) -> DataFrame:
    """Distinct shard URLs, sorted ascending."""
    return names.select("name").distinct().select(shard_url(F.col("name"), base).alias("url")).orderBy("url")


def manifest_destinations(manifest: DataFrame, base: str = MIRROR_BASE, store: str = STORE_BASE) -> DataFrame:
    """(url, destination): the storage path is the URL without its mirror and dump prefix."""
    prefix = "^" + base.replace(".", r"\.") + r"([0-9]{8})/lorawiki-\1-pages-meta-"
    return manifest.select(
        "url", F.concat(F.lit(store), F.regexp_replace(F.col("url"), prefix, "")).alias("destination")
    )


def harvest_dump_manifest(listings: DataFrame, base: str = MIRROR_BASE, store: str = STORE_BASE) -> DataFrame:
    """(name, url, destination) per distinct shard name."""
    names = match_resources(harvest_hrefs(listings)).select("name").distinct()
    return names.select(
        "name",
        shard_url(F.col("name"), base).alias("url"),
        F.concat(F.lit(store), F.regexp_replace(F.col("name"), r"^lorawiki-[0-9]{8}-pages-meta-", "")).alias(
            "destination"
        ),
    )


# --- the same results in plain SQL (DuckDB) ----------------------------------

HREFS_SQL = r"""hrefs AS (
  SELECT page_id, CAST(generate_subscripts(h, 1) AS INTEGER) AS ordinal, unnest(h) AS href FROM (
    SELECT page_id, flatten(list_transform(regexp_extract_all(html, '<[aA] [^>]+>'),
      lambda t: regexp_extract_all(t, 'href="([^"]+)"', 1))) AS h FROM dump_index))"""
NAMES_SQL = (
    HREFS_SQL
    + r""",
names AS (SELECT page_id, unnest(regexp_extract_all(href, '(?s)lorawiki-[0-9]{8}-pages-meta-current[^/"]*.bz2')) AS name FROM hrefs)"""
)
HARVEST_HREFS_SQL = "WITH " + HREFS_SQL + "\nSELECT page_id, ordinal, href FROM hrefs"
MATCH_RESOURCES_SQL = "WITH " + NAMES_SQL + "\nSELECT page_id, name FROM names"
BUILD_MANIFEST_SQL = (
    "WITH "
    + NAMES_SQL
    + "\nSELECT DISTINCT 'https://dumps.lorawiki.example/lorawiki/' || substr(name, 10, 8) || '/' || name AS url FROM names ORDER BY url"
)
MANIFEST_DESTINATIONS_SQL = (
    "WITH "
    + NAMES_SQL
    + r"""
SELECT DISTINCT 'https://dumps.lorawiki.example/lorawiki/' || substr(name, 10, 8) || '/' || name AS url,
  'store://wiki-current/' || regexp_replace(name, '^lorawiki-[0-9]{8}-pages-meta-', '') AS destination FROM names"""
)
HARVEST_DUMP_MANIFEST_SQL = (
    "WITH "
    + NAMES_SQL
    + r"""
SELECT DISTINCT name, 'https://dumps.lorawiki.example/lorawiki/' || substr(name, 10, 8) || '/' || name AS url,
  'store://wiki-current/' || regexp_replace(name, '^lorawiki-[0-9]{8}-pages-meta-', '') AS destination FROM names"""
)
