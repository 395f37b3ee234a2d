"""Declared schemas of every table the library reads or writes.

All reads use these schemas; nothing is inferred.  Timestamps carry no zone
(``TIMESTAMP_NTZ``), so the session time zone never shifts a value.
"""

from pyspark.sql import types as T

# The registry: one row per short link.
LINKS = T.StructType(
    [
        T.StructField("entry", T.LongType()),
        T.StructField("long_link", T.StringType()),
        T.StructField("short_link_ID", T.StringType()),
        T.StructField("op_time", T.TimestampNTZType()),
        T.StructField("entry_source_ip", T.StringType()),
    ]
)
LINK_COLUMNS = [f.name for f in LINKS.fields]

# Declared length limits of the registry columns (characters).
MAX_LINK_LENGTH = 500
MAX_CODE_LENGTH = 6
MAX_IP_LENGTH = 15

# A text dump of a registry: the same five columns, all as text.
DUMP = T.StructType([T.StructField(f.name, T.StringType()) for f in LINKS.fields])

# Shorten-form submissions.
SUBMISSIONS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("url", T.StringType()),
    ]
)

# The resolver's request log.
REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("query_string", T.StringType()),
        T.StructField("is_https", T.BooleanType()),
    ]
)

# DNS answers: one row per answer, NULL when the lookup gave nothing.
HOSTS = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("ip", T.StringType()),
    ]
)

# Raw lines of a web server's log.
ACCESS_LOG = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())])

# Dated DNS answers: one row per answer, NULL when the lookup gave nothing.
HOST_LOOKUPS = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("asked_at", T.TimestampNTZType()),
        T.StructField("ip", T.StringType()),
    ]
)

# Owner and expiry of a link from ``set_at`` on, until the next row of the same entry.
LINK_TERMS = T.StructType(
    [
        T.StructField("entry", T.LongType()),
        T.StructField("set_at", T.TimestampNTZType()),
        T.StructField("owner", T.StringType()),
        T.StructField("expires_at", T.TimestampNTZType()),
    ]
)
