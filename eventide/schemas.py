"""Record schemas of the taxi, card, click, spend, cart, name and relay data."""

from pyspark.sql import types as T

RIDE_EVENT = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("is_start", T.BooleanType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("start_lon", T.FloatType()),
    T.StructField("start_lat", T.FloatType()),
    T.StructField("end_lon", T.FloatType()),
    T.StructField("end_lat", T.FloatType()),
    T.StructField("passenger_cnt", T.ShortType()),
    T.StructField("taxi_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("seq", T.LongType()),
])

RIDE_FARE = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("taxi_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("tip", T.FloatType()),
    T.StructField("tolls", T.FloatType()),
    T.StructField("total_fare", T.FloatType()),
    T.StructField("seq", T.LongType()),
])

CARD_PAYMENT = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])

# Kafka-shaped frame shared by every topic.
TOPIC_FRAME = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

SPEND_REPORT = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("log_ts", T.TimestampType()),
    T.StructField("amount", T.LongType()),
])

RELAY_MESSAGE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("msg_type", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("message", T.StringType()),
])

LANDMARK = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

CART_COMMAND = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
])
