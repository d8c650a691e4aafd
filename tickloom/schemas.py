"""Shared schema definitions for messages, quotes and stored tables."""

QUOTES_TOPIC = "quotes"
OTC_TOPIC = "quotes_otc"
PARTNER_TOPIC = "quotes_partner"

# Field names match the quote API's response.
QUOTE_SCHEMA = (
    "symbol STRING, name STRING, change DOUBLE, price DOUBLE, changesPercentage DOUBLE"
)
QUOTE_FIELDS = tuple(field.split()[0] for field in QUOTE_SCHEMA.split(","))
# Pruned schema for jobs that only need the symbol and price.
PRICE_SCHEMA = "symbol STRING, price DOUBLE"

# Common to all brokers: the columns of Spark's Kafka source, renamed to avoid SQL keywords.
MESSAGE_SCHEMA = (
    "msg_key BINARY, msg_value BINARY, topic STRING, msg_partition INT, msg_offset BIGINT, "
    "msg_timestamp TIMESTAMP, msg_timestamp_type INT"
)
PARTITION_KEYS = ("topic", "msg_partition")
MESSAGE_ID_COLUMNS = (*PARTITION_KEYS, "msg_offset")

# Sort keys that define "latest" and "first". Each is a total order, so results never depend on arrival order.
MESSAGE_ORDER = ("msg_timestamp", "msg_partition", "msg_offset")
LIVE_ORDER = (*MESSAGE_ORDER, "list_pos")
ARCHIVE_ORDER = ("snapshot_ts", "feed_id", "list_pos")

SNAPSHOT_KEYS = ("feed_id", "snapshot_ts")
ARCHIVE_KEYS = (*SNAPSHOT_KEYS, "list_pos")
ARCHIVE_FIELDS = ("symbol", "name", "change", "price", "changes_percentage")

RUN_KEYS = ("feed_id", "run_id")
REQUEST_KEYS = (*RUN_KEYS, "poll_no")

TABLE_SCHEMAS = {
    "feeds": "feed_id BIGINT, feed_name STRING, topic STRING, url STRING, api_key STRING, pause_seconds INT",
    "api_responses": (
        "response_id BIGINT, feed_id BIGINT, run_id BIGINT, poll_no INT, attempt INT, "
        "requested_at TIMESTAMP, elapsed_ms INT, status INT, body STRING"
    ),
    "topic_messages": MESSAGE_SCHEMA,
    "typed_files": "file_id BIGINT, file_name STRING, content STRING",
    "offset_commits": (
        "commit_id BIGINT, consumer_group STRING, topic STRING, msg_partition INT, "
        "next_offset BIGINT, committed_at TIMESTAMP"
    ),
    "quote_history": (
        "feed_id BIGINT, snapshot_ts TIMESTAMP, list_pos INT, symbol STRING, name STRING, "
        "change DOUBLE, price DOUBLE, changes_percentage DOUBLE, stored_at TIMESTAMP"
    ),
    "symbol_listings": "listing_id BIGINT, symbol STRING, valid_from TIMESTAMP, venue STRING, sector STRING",
    "alert_rules": (
        "rule_id BIGINT, symbol STRING, direction STRING, threshold DOUBLE, "
        "active_from TIMESTAMP, active_to TIMESTAMP"
    ),
}
