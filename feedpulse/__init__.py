"""feedpulse: Spark-native analytics for feeds of community posts and comments.

Decode topic logs of JSON messages, compute windowed metrics, and write them as
time-series points, in batch over stored logs or continuously with Structured
Streaming. Queries live in :mod:`feedpulse.plans`, each a function of a session
and a folder of tables; ``python -m feedpulse list`` names them.
"""

__version__ = "0.1.0"
