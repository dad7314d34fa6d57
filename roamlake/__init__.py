"""roamlake: geo-social event analytics on Spark.

The library turns a raw log of geotagged messages, reactions and channel
subscriptions into a staged copy, located messages (each message matched to
its nearest city), and three marts: user mobility, zone activity and friend
recommendations.  Every step is a function from DataFrames to DataFrames
built from Spark's own operators; only ``sources`` and ``plans`` touch paths.
"""

__all__ = ["settings", "schemas"]
