"""flowlens: network-traffic analytics on Spark.

Packet captures, field exports, RTP exports, router flow records, 802.11
frames and player telemetry become typed DataFrames; every analysis is a
composable ``DataFrame -> DataFrame`` function computed for all captures,
conversations and streams at once.
"""

__version__ = "0.1.0"
