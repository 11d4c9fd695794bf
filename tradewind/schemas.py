"""Layouts shared by the jobs: access-log fields, stock rows, items and quotes."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 tab-separated fields of a CDN access-log data line, in file order,
# under the names used for them in this library.
LOG_FIELDS = [
    "date", "time", "edge_location", "sc_bytes", "client_ip", "method", "cs_host",
    "uri_stem", "status", "referer", "user_agent", "uri_query", "cookie",
    "result_type", "request_id", "host_header", "protocol", "cs_bytes",
    "time_taken", "forwarded_for", "ssl_protocol", "ssl_cipher",
    "response_result_type", "protocol_version",
]

# All fields that access logs may hold, as their '#Fields:' lines name them.
LOG_FIELD_NAMES = [
    "date", "time", "x-edge-location", "sc-bytes", "c-ip", "cs-method", "cs(Host)", "cs-uri-stem",
    "sc-status", "cs(Referer)", "cs(User-Agent)", "cs-uri-query", "cs(Cookie)", "x-edge-result-type",
    "x-edge-request-id", "x-host-header", "cs-protocol", "cs-bytes", "time-taken", "x-forwarded-for",
    "ssl-protocol", "ssl-cipher", "x-edge-response-result-type", "cs-protocol-version", "fle-status",
    "fle-encrypted-fields", "c-port", "time-to-first-byte", "x-edge-detailed-result-type",
    "sc-content-type", "sc-content-len", "sc-range-start", "sc-range-end",
]

# The 23 columns of a parsed access-log record (date and time joined into dateTime).
ACCESS_LOG_COLUMNS = [
    "dateTime", "xEdgeLocation", "scBytes", "cIp", "csMethod", "csHost", "csUriStem",
    "scStatus", "csReferer", "csUserAgent", "csUriQuery", "csCookie",
    "xEdgeResultType", "xEdgeRequestId", "xHostHeader", "csProtocol", "csBytes",
    "timeTaken", "xForwardedFor", "sslProtocol", "sslCipher",
    "xEdgeResponseResultType", "csProtocolVersion",
]

# Daily stock rows, in table order.
STOCK_COLUMNS = [
    "exchange", "stock_symbol", "date", "stock_price_open", "stock_price_high",
    "stock_price_low", "stock_price_close", "stock_volume", "stock_price_adj_close",
]
STOCK_NUMERIC = [
    "stock_price_open", "stock_price_high", "stock_price_low", "stock_price_close",
    "stock_volume", "stock_price_adj_close",
]
STOCK_PRICES = [c for c in STOCK_NUMERIC if c != "stock_volume"]

# The ten attributes of a stock item, in table order.
ITEM_STOCK_ATTRIBUTES = ["id"] + STOCK_COLUMNS

# One item of a key-value store export: attribute name -> typed value.
ATTRIBUTE_VALUE = T.StructType([
    T.StructField("S", T.StringType()),
    T.StructField("N", T.StringType()),
])
ITEM_MAP = T.MapType(T.StringType(), ATTRIBUTE_VALUE)
ITEM_ENVELOPE = T.StructType([T.StructField("Item", ITEM_MAP)])

# A relational quote row.
QUOTE_SCHEMA = T.StructType([
    T.StructField("quote_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("stock_price_open", T.DoubleType()),
    T.StructField("stock_price_high", T.DoubleType()),
    T.StructField("stock_price_low", T.DoubleType()),
    T.StructField("stock_price_close", T.DoubleType()),
    T.StructField("stock_volume", T.LongType()),
    T.StructField("stock_price_adj_close", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])
QUOTE_COLUMNS = [f.name for f in QUOTE_SCHEMA.fields]

# Card transactions: the 30 numeric features in table order, then the label.
CARD_FEATURES = ["seconds"] + [f"v{i}" for i in range(1, 29)] + ["amount"]
CARD_LABEL = "is_fraud"
CARD_KEY = "txn_id"
