"""Declared schemas for dump input.

Schemas are declared, never inferred: inference turns a title such as ``007``
into a number, reads ``text`` as a string or a struct depending on whether it
has attributes, and reads ``revision`` as a struct or an array depending on
the dump kind.  Declaring ``revision`` as an array reads current dumps (one
revision) and history dumps (many) alike.
"""

from pyspark.sql import types as T

TEXT = T.StructType(
    [
        T.StructField("_VALUE", T.StringType()),
        T.StructField("_deleted", T.StringType()),
    ]
)

REVISION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("text", TEXT),
    ]
)

# A revision of a history dump names the one before it.
HISTORY_REVISION = T.StructType(REVISION.fields + [T.StructField("parentid", T.LongType())])

REDIRECT = T.StructType([T.StructField("_title", T.StringType())])

# One row per <page> element, as parsed from XML.
PAGE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ns", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("redirect", REDIRECT),
        T.StructField("revision", T.ArrayType(REVISION)),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

# What a page element says about itself before its first revision.
PAGE_HEAD = T.StructType(PAGE.fields[:3])

# Page rows as stored after a load: the parsed page plus its provenance.
PAGE_ROW = T.StructType(
    PAGE.fields
    + [
        T.StructField("shard", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# One row per <revision> of a history dump, flattened with its page.
HISTORY_ROW = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("ns", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("revision_id", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("text", TEXT),
        T.StructField("shard", T.StringType()),
    ]
)
