"""Declared schemas of the inputs and the stored tables.

Inputs are read with these schemas instead of inferring them from file
footers, so a drifting upstream file fails loudly or reads as nulls rather
than silently changing types.
"""

from pyspark.sql import types as T

EVENT_PAYLOAD = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("message_from", T.LongType()),
    T.StructField("message_to", T.LongType()),
    T.StructField("message_ts", T.StringType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("channel_id", T.LongType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("reaction_from", T.StringType()),
    T.StructField("reaction_type", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("subscription_channel", T.LongType()),
])

PAYLOAD_FIELDS = [f.name for f in EVENT_PAYLOAD.fields]

RAW_EVENTS = T.StructType([
    T.StructField("event", EVENT_PAYLOAD),
    T.StructField("event_type", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("date", T.DateType()),
])

# Staged files hold the raw columns except the two partition columns, which
# live in the directory names date=D/event_type=T.  A directory name cannot
# tell empty text from null, so the files keep the type as well.
STAGED_FILE = T.StructType([
    T.StructField("event", EVENT_PAYLOAD),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("given_type", T.StringType()),
])

CITIES = T.StructType([
    T.StructField("city_id", T.IntegerType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("rad_latitude", T.DoubleType()),
    T.StructField("rad_longitude", T.DoubleType()),
])

LOCATED_MESSAGES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("message_ts", T.TimestampNTZType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("city_id", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("event_type", T.StringType()),
])

USER_MART = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("act_city", T.StringType()),
    T.StructField("travel_array", T.ArrayType(T.StringType())),
    T.StructField("travel_count", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("home_city", T.StringType()),
    T.StructField("local_time", T.TimestampNTZType()),
])

ZONE_MART = T.StructType([
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("week", T.DateType()),
    T.StructField("month", T.DateType()),
    T.StructField("month_reaction", T.LongType()),
    T.StructField("week_reaction", T.LongType()),
    T.StructField("month_subscription", T.LongType()),
    T.StructField("week_subscription", T.LongType()),
    T.StructField("month_message", T.LongType()),
    T.StructField("week_message", T.LongType()),
    T.StructField("month_user", T.LongType()),
    T.StructField("week_user", T.LongType()),
])

RECOMMENDATIONS = T.StructType([
    T.StructField("user_left", T.LongType()),
    T.StructField("user_right", T.LongType()),
    T.StructField("processed_dttm", T.DateType()),
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("local_time", T.TimestampNTZType()),
])
