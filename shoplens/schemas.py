"""Fixed schemas of the shop's tables.

Inputs are bound to these by column name (``DataFrame.to``): a missing column
fails the read, extra columns are dropped and types are cast.  All fields are
nullable because the raw data may hold nulls anywhere but where a table
promises otherwise; checks for those promises live in ``operators.quality``.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


USER_VISIT_ACTION = _struct(
    ("date", StringType()),
    ("user_id", LongType()),
    ("session_id", StringType()),
    ("page_id", LongType()),
    ("action_time", StringType()),
    ("search_keyword", StringType()),
    ("click_category_id", LongType()),
    ("click_product_id", LongType()),
    ("order_category_ids", StringType()),
    ("order_product_ids", StringType()),
    ("pay_category_ids", StringType()),
    ("pay_product_ids", StringType()),
    ("city_id", LongType()),
)
ACTION_COLUMNS = USER_VISIT_ACTION.fieldNames()

USER_INFO = _struct(
    ("user_id", LongType()),
    ("username", StringType()),
    ("name", StringType()),
    ("age", IntegerType()),
    ("professional", StringType()),
    ("gender", StringType()),
)

CITY_INFO = _struct(
    ("city_id", LongType()),
    ("city_name", StringType()),
    ("area", StringType()),
)

PRODUCT_INFO = _struct(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("extend_info", StringType()),
)

AD_LINES = StructType(
    [
        StructField("value", StringType(), True),
        StructField("partition_no", IntegerType(), True),
        StructField("record_offset", LongType(), True),
        StructField("publish_ts", TimestampType(), True),
    ]
)

BLACKLIST = _struct(("user_id", StringType()))

BLACKLIST_REQUESTS = _struct(
    ("user_id", StringType()),
    ("requested_at", TimestampType()),
    ("reason", StringType()),
)

TRACKED_ACTIONS = _struct(
    ("session_id", LongType()),
    ("action_seq", LongType()),
    ("user_id", LongType()),
    ("action_time", TimestampType()),
    ("page_id", LongType()),
    ("action", StringType()),
    ("product_id", LongType()),
)

AD_RECORD = _struct(
    ("ts", LongType()),
    ("area", StringType()),
    ("city", StringType()),
    ("user_id", StringType()),
    ("ads_id", StringType()),
)

# Tables of the ad topic's archive.
AD_CLICKS = _struct(
    ("partition_no", IntegerType()),
    ("record_offset", LongType()),
    ("publish_ts", TimestampType()),
    ("ts", LongType()),
    ("area", StringType()),
    ("city", StringType()),
    ("user_id", StringType()),
    ("ads_id", StringType()),
    ("day", StringType()),
)
AD_QUARANTINE = _struct(
    ("partition_no", IntegerType()),
    ("record_offset", LongType()),
    ("publish_ts", TimestampType()),
    ("value", StringType()),
    ("problem", StringType()),
)

# Report tables written by the offline run.
CATEGORY_TOP10 = _struct(
    ("task_id", StringType()),
    ("category_id", StringType()),
    ("click_count", LongType()),
    ("order_count", LongType()),
    ("pay_count", LongType()),
)
CATEGORY_TOP10_SESSION_COUNT = _struct(
    ("task_id", StringType()),
    ("category_id", StringType()),
    ("session_id", StringType()),
    ("click_count", LongType()),
)
PAGE_CONVERSION_RATE = _struct(
    ("task_id", StringType()),
    ("page_jump", StringType()),
    ("conversion_rate", StringType()),
)
AREA_CLICK_TOP10 = _struct(
    ("area", StringType()),
    ("click_product_id", LongType()),
    ("click_count", LongType()),
    ("remark", StringType()),
    ("rank", IntegerType()),
)

TABLES = {
    "user_visit_action": USER_VISIT_ACTION,
    "user_info": USER_INFO,
    "city_info": CITY_INFO,
    "product_info": PRODUCT_INFO,
    "ad_lines": AD_LINES,
    "blacklist": BLACKLIST,
    "blacklist_requests": BLACKLIST_REQUESTS,
    "tracked_actions": TRACKED_ACTIONS,
}
